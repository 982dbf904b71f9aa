"""Ordered scans that stay distributed: prior maxima, next values, ordinals
and running sums.

A window ordered over a whole table (or over one hot key) runs in a single
task. These helpers split the order column into blocks instead:

1. aggregate each block (one small row per key and block),
2. scan the block table, which is tiny next to the input,
3. scan rows inside each block with a window partitioned by key *and* block,
4. combine both parts with a join on (key, block).

Every input row keeps its own output row; nothing is sampled or capped. A key
holding a third of all rows is spread over as many tasks as it has blocks.
Block widths are parameters in the units of the order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_O = "__scan_order"
_B = "__scan_block"


def _prepare(df: DataFrame, order: Column | str, block: int) -> DataFrame:
    o = F.col(order) if isinstance(order, str) else order
    return (df.withColumn(_O, o.cast("bigint"))
              .withColumn(_B, F.floor(F.col(_O) / F.lit(block)).cast("bigint")))


def prior_max(df: DataFrame, order: Column | str, value: Column | str, out: str,
              keys: Sequence[str] = (), block: int = 60_000_000) -> DataFrame:
    """Add ``out`` = largest ``value`` among rows of the same ``keys`` whose
    ``order`` is strictly smaller (null when there is none).

    With ``order`` = arrival time and ``value`` = event time this is the
    watermark a stream has seen just before a row arrives.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    d = _prepare(df, order, block).withColumn("__scan_v", v)
    blocks = d.groupBy(*keys, _B).agg(F.max("__scan_v").alias("__blk"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, _B, F.max("__blk").over(before).alias("__scan_prev"))
    inside = Window.partitionBy(*keys, _B).orderBy(_O).rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__scan_in", F.max("__scan_v").over(inside))
    d = d.join(blocks, [*keys, _B], "left")
    return (d.withColumn(out, F.greatest("__scan_in", "__scan_prev"))
             .drop(_O, _B, "__scan_v", "__scan_in", "__scan_prev"))


def next_min(df: DataFrame, order: Column | str, value: Column | str, out: str,
             keys: Sequence[str] = (), block: int = 60_000_000) -> DataFrame:
    """Add ``out`` = smallest non-null ``value`` among rows of the same
    ``keys`` whose ``order`` is strictly larger (null when there is none).

    With ``value`` set only on rows of one kind, this finds the first such
    row after each row: the first ``b`` after an ``a``.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    d = _prepare(df, order, block).withColumn("__scan_v", v)
    blocks = d.groupBy(*keys, _B).agg(F.min("__scan_v").alias("__blk"))
    after = Window.partitionBy(*keys).orderBy(_B).rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.select(*keys, _B, F.min("__blk").over(after).alias("__scan_next"))
    inside = Window.partitionBy(*keys, _B).orderBy(_O).rangeBetween(1, Window.unboundedFollowing)
    d = d.withColumn("__scan_in", F.min("__scan_v").over(inside))
    d = d.join(blocks, [*keys, _B], "left")
    return (d.withColumn(out, F.least("__scan_in", "__scan_next"))
             .drop(_O, _B, "__scan_v", "__scan_in", "__scan_next"))


def ordinal(df: DataFrame, order: Column | str, out: str, keys: Sequence[str] = (),
            block: int = 1 << 16) -> DataFrame:
    """Add ``out`` = 0-based position of each row among rows of the same
    ``keys`` in ``order``. ``order`` must be unique within ``keys``."""
    keys = list(keys)
    d = _prepare(df, order, block)
    blocks = d.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__blk"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, _B,
                           F.coalesce(F.sum("__blk").over(before), F.lit(0)).alias("__scan_prev"))
    inside = Window.partitionBy(*keys, _B).orderBy(_O)
    d = d.withColumn("__scan_in", F.row_number().over(inside) - 1)
    d = d.join(blocks, [*keys, _B], "left")
    return (d.withColumn(out, (F.col("__scan_prev") + F.col("__scan_in")).cast("bigint"))
             .drop(_O, _B, "__scan_in", "__scan_prev"))


def running_sum_count(df: DataFrame, order: Column | str, value: Column | str,
                      sum_out: str, count_out: str, keys: Sequence[str] = (),
                      block: int = 1 << 16) -> DataFrame:
    """Add the 64-bit sum and the count of non-null ``value`` over rows of the
    same ``keys`` with ``order`` at most this row's (inclusive running
    totals). ``order`` must be unique within ``keys``."""
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    d = _prepare(df, order, block).withColumn("__scan_v", v.cast("bigint"))
    blocks = d.groupBy(*keys, _B).agg(F.sum("__scan_v").alias("__bs"),
                                       F.count("__scan_v").alias("__bc"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *keys, _B,
        F.coalesce(F.sum("__bs").over(before), F.lit(0)).alias("__ps"),
        F.coalesce(F.sum("__bc").over(before), F.lit(0)).alias("__pc"))
    inside = Window.partitionBy(*keys, _B).orderBy(_O).rowsBetween(Window.unboundedPreceding, 0)
    d = (d.withColumn("__is", F.coalesce(F.sum("__scan_v").over(inside), F.lit(0)))
          .withColumn("__ic", F.count("__scan_v").over(inside)))
    d = d.join(blocks, [*keys, _B], "left")
    return (d.withColumn(sum_out, (F.col("__ps") + F.col("__is")).cast("bigint"))
             .withColumn(count_out, (F.col("__pc") + F.col("__ic")).cast("bigint"))
             .drop(_O, _B, "__scan_v", "__ps", "__pc", "__is", "__ic"))
