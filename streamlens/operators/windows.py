"""Time windows over event time: tumbling and sliding aggregates, full
frequency lists per window, re-windowing and count windows.

Windows are epoch-aligned and half-open ``[start, end)``. Aggregates are
plain ``groupBy(window(...), keys)`` so Spark runs them as partial
aggregation before the shuffle; they work on batch and streaming DataFrames
alike (streams need a watermark for append mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.time import duration_us
from streamlens.operators import scans


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _flatten(grouped: DataFrame, keep: Sequence[str]) -> DataFrame:
    return grouped.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), *keep)


def window_agg(df: DataFrame, ts: Column | str, size: str, aggs: Sequence[Column],
               keys: Sequence[str] = (), slide: str | None = None) -> DataFrame:
    """Aggregate per window and ``keys``; returns window_start, window_end,
    the keys and the named aggregates.

    For a slide much finer than the window, rows are first pre-aggregated
    into slide-sized panes only when every aggregate is re-aggregable; the
    caller does that via :func:`sliding_sum`.
    """
    keys = list(keys)
    w = F.window(_col(ts), size, slide) if slide else F.window(_col(ts), size)
    grouped = df.groupBy(w.alias("window"), *keys).agg(*aggs)
    names = [c for c in grouped.columns if c != "window"]
    return _flatten(grouped, names)


def tumbling_sum(df: DataFrame, ts: Column | str, size: str, value: Column | str,
                 keys: Sequence[str] = (), out: str = "total") -> DataFrame:
    """64-bit sum of ``value`` per tumbling window and keys."""
    return window_agg(df, ts, size, [F.sum(_col(value).cast("bigint")).alias(out)], keys)


def tumbling_count(df: DataFrame, ts: Column | str, size: str,
                   keys: Sequence[str] = (), out: str = "cnt") -> DataFrame:
    """Rows per tumbling window and keys."""
    return window_agg(df, ts, size, [F.count(F.lit(1)).alias(out)], keys)


def tumbling_avg(df: DataFrame, ts: Column | str, size: str, value: Column | str,
                 keys: Sequence[str] = (), out: str = "avg") -> DataFrame:
    """Mean of non-null ``value`` per tumbling window and keys, with both
    window bounds (callers that stamp results with the window end select
    ``window_end``)."""
    return window_agg(df, ts, size, [F.avg(_col(value)).alias(out)], keys)


def tumbling_int_stats(df: DataFrame, ts: Column | str, size: str, value: Column | str,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Integer mean (sum div count, truncating toward zero) and count of
    non-null ``value`` per tumbling window: the mean of an integer column
    stays an integer."""
    v = _col(value)
    aggs = [F.sum(v.cast("bigint")).alias("__s"), F.count(v).alias("cnt_count")]
    out = window_agg(df, ts, size, aggs, keys)
    avg = F.expr("__s div nullif(cnt_count, 0)")
    return out.select("window_start", "window_end", *keys,
                      avg.cast("bigint").alias("avg_cnt"), "cnt_count")


def sliding_sum(df: DataFrame, ts: Column | str, size: str, slide: str,
                value: Column | str | None = None, keys: Sequence[str] = (),
                out: str = "total", count_out: str | None = None,
                panes: bool | None = None) -> DataFrame:
    """Sum (and optionally row count) per sliding window and keys.

    Each row belongs to ``size / slide`` windows. When that ratio is large
    (``panes`` None means: more than 8 windows per row) rows are first summed
    per slide-sized pane and only pane totals are copied into windows, which
    keeps the fan-out proportional to distinct (pane, key) pairs instead of
    input rows. Both ways give identical results.
    """
    keys = list(keys)
    size_us, slide_us = duration_us(size), duration_us(slide)
    v = F.lit(1).cast("bigint") if value is None else _col(value).cast("bigint")
    if panes is None:
        panes = size_us % slide_us == 0 and size_us // slide_us > 8
    aggs_first = [F.sum(v).alias(out)]
    if count_out:
        aggs_first.append(F.count(F.lit(1)).alias(count_out))
    if not panes:
        return window_agg(df, ts, size, aggs_first, keys, slide)
    pane = window_agg(df, ts, slide, aggs_first, keys)
    aggs_second = [F.sum(out).alias(out)]
    if count_out:
        aggs_second.append(F.sum(count_out).alias(count_out))
    return window_agg(pane, "window_start", size, aggs_second, keys, slide)


def window_frequencies(counts: DataFrame, tag: str = "tag", cnt: str = "cnt",
                       out: str = "tags") -> DataFrame:
    """One row per window with the full list of (tag, cnt), sorted by tag.

    ``counts`` is the long form (window_start, window_end, tag, cnt), e.g.
    from :func:`sliding_sum`. The list holds a window's whole vocabulary by
    definition; prefer the long form when vocabularies are unbounded.
    """
    pairs = F.struct(F.col(tag).alias("tag"), F.col(cnt).cast("bigint").alias("cnt"))
    return (counts.groupBy("window_start", "window_end")
                  .agg(F.array_sort(F.collect_list(pairs)).alias(out)))


def unroll_frequencies(lists: DataFrame, col: str = "tags") -> DataFrame:
    """Inverse of :func:`window_frequencies`: one row per window and tag."""
    return lists.select("window_start", "window_end", F.inline(col))


def rewindow_keys(windowed: DataFrame, size: str, key: str = "key",
                  out: str = "keys") -> DataFrame:
    """Distinct keys of windowed rows per tumbling window of ``size``.

    Each input window is placed by its last instant (end minus one
    microsecond), like Spark's ``window_time``.
    """
    last = F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")
    grouped = (windowed.groupBy(F.window(last, size).alias("window"))
                       .agg(F.array_sort(F.collect_set(F.col(key))).alias(out)))
    return _flatten(grouped, [out])


def count_window_sum(df: DataFrame, order: str, n: int, value: Column | str,
                     keys: Sequence[str] = (), block: int = 1 << 16) -> DataFrame:
    """Sum of ``value`` over each consecutive group of ``n`` rows in
    ``order`` (per ``keys``); an incomplete last group emits nothing.

    Row positions come from :func:`scans.ordinal`, so no task holds a whole
    key or the whole table.
    """
    keys = list(keys)
    numbered = scans.ordinal(df, order, "__pos", keys=keys, block=block)
    grp = F.floor(F.col("__pos") / F.lit(n)).cast("bigint")
    out = (numbered.groupBy(*keys, grp.alias("grp"))
                   .agg(F.count(F.lit(1)).alias("__n"),
                        F.min(order).alias("first_seq"), F.max(order).alias("last_seq"),
                        F.sum(_col(value).cast("bigint")).alias("total")))
    return out.where(F.col("__n") == n).drop("__n")


def running_avg(df: DataFrame, order: str, value: Column | str, keys: Sequence[str],
                out: str = "running_avg", block: int = 1 << 16) -> DataFrame:
    """For every row, the integer mean (sum div count, truncating toward
    zero) of its key's non-null values up to and including it in ``order``.

    Sums are 64-bit, so values near the 32-bit limit do not overflow. Null
    when no value has been seen yet.
    """
    totals = scans.running_sum_count(df, order, value, "__rs", "__rc", keys=keys, block=block)
    mean = F.expr("__rs div nullif(__rc, 0)")
    return totals.withColumn(out, mean.cast("bigint")).drop("__rs", "__rc")
