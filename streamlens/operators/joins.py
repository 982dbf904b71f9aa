"""Joins: size-checked broadcast lookups and time-range joins.

Range conditions alone give Spark nothing to partition on, so a time-range
join would fall back to a nested loop. Here both sides get an equality key:
a time bucket (and optional extra keys). Each row of one side is copied into
every bucket a partner may sit in, and the other side is not copied, so every
matching pair meets in exactly one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.time import micros
from streamlens.session import LineageCutter

# Largest lookup side, in rows, that may be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unchanged, so the planner keeps a shuffle join for it.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def keep_listed(df: DataFrame, allowed: DataFrame, on: str,
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` whose ``on`` value appears in ``allowed`` (semi join)."""
    lookup = sized_broadcast(allowed.select(on).distinct(), max_rows)
    return df.join(lookup, on, "left_semi")


def bucket_copies(ts: Column, lo_us: int, hi_us: int, width_us: int) -> Column:
    """Buckets of width ``width_us`` that intersect [ts + lo, ts + hi]."""
    t = micros(ts)
    first = F.floor((t + F.lit(lo_us)) / F.lit(width_us)).cast("bigint")
    last = F.floor((t + F.lit(hi_us)) / F.lit(width_us)).cast("bigint")
    return F.sequence(first, last)


def time_range_join(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str,
                    lower_us: int, upper_us: int, keys: Sequence[str] = (),
                    how: str = "inner", lower_strict: bool = False,
                    upper_strict: bool = False, bucket_us: int | None = None,
                    extra: Column | None = None) -> DataFrame:
    """Join rows whose times satisfy
    ``left_ts + lower <= right_ts <= left_ts + upper`` (strict where asked)
    and whose ``keys`` are equal.

    ``left`` keeps one bucket per row; ``right`` rows are copied into the
    buckets their partners may occupy (two at most with the default width).
    ``how`` may be inner, left_semi or left_anti. Column names of the two
    sides must not clash apart from ``keys``.
    """
    keys = list(keys)
    width = bucket_us or max(upper_us - lower_us, 1)
    lb = F.floor(micros(F.col(left_ts)) / F.lit(width)).cast("bigint")
    l2 = left.withColumn("__jb", lb)
    # A partner of a right row at r lies in [r - upper, r - lower].
    r2 = right.withColumn("__jbr", F.explode(bucket_copies(F.col(right_ts), -upper_us,
                                                           -lower_us, width)))
    renamed = {k: f"__rk{i}" for i, k in enumerate(keys)}
    for k, alias in renamed.items():
        r2 = r2.withColumnRenamed(k, alias)
    lt, rt = micros(F.col(left_ts)), micros(F.col(right_ts))
    lo_ok = (rt > lt + F.lit(lower_us)) if lower_strict else (rt >= lt + F.lit(lower_us))
    hi_ok = (rt < lt + F.lit(upper_us)) if upper_strict else (rt <= lt + F.lit(upper_us))
    cond = F.col("__jb") == F.col("__jbr")
    for k, alias in renamed.items():
        cond = cond & (F.col(k) == F.col(alias))
    cond = cond & lo_ok & hi_ok
    if extra is not None:
        cond = cond & extra
    joined = l2.join(r2, cond, how)
    return joined.drop("__jb", "__jbr", *renamed.values())


# Combinations of rows that one piece of a group may have to form.
PIECE = 5_000_000


def even_pieces(first: DataFrame, others: Sequence[DataFrame], keys: Sequence[str],
                piece: int = PIECE) -> list[DataFrame]:
    """``first`` and ``others`` ready for an inner join on ``keys`` and the
    new column ``piece``, the same result as a join on ``keys`` alone.

    A group's combinations can outnumber its rows by far, which the sizes of
    the shuffled inputs do not show. They are counted here: the rows of
    ``first`` are dealt over as many pieces as a group needs, the others are
    copied to each, and there are enough partitions for all pieces.
    """
    keys = list(keys)
    groups = first.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("n"))
    size = F.col("n")
    for i, other in enumerate(others):
        groups = groups.join(other.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"n{i}")), keys)
        size = size * F.col(f"n{i}")
    groups = LineageCutter(first.sparkSession, "even-pieces")(
        groups.select(*keys, size.alias("size"), F.least("n", F.ceil(size / piece)).cast("int").alias("pieces")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    n = max(int(first.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(total // piece))
    pieces = groups.select(*keys, "pieces")
    dealt = first.join(pieces, keys).withColumn("piece", F.pmod(F.xxhash64(*first.columns), "pieces").cast("int"))
    copied = [other.join(pieces, keys).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              for other in others]
    return [df.drop("pieces").repartition(n, *keys, "piece") for df in (dealt, *copied)]
