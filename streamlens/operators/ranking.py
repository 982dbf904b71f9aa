"""Top-K per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, k: int, by: Sequence[str], order: Sequence[Column],
          rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order``, numbered
    1..k without gaps or shared ranks.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group however large
    the group is.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (counts.withColumn(rank_col, F.row_number().over(w).cast("int"))
                  .where(F.col(rank_col) <= k))


def top_k_by_count(counts: DataFrame, k: int, by: Sequence[str], item: str = "tag",
                   cnt: str = "cnt", rank_col: str = "rnk") -> DataFrame:
    """Most frequent items per group: count descending, then item ascending."""
    return top_k(counts, k, by, [F.col(cnt).desc(), F.col(item).asc()], rank_col)
