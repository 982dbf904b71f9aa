"""Late data: the watermark a stream would have seen when each row arrived.

A streaming job's watermark is the largest event time it has seen, minus a
delay. Replaying stored rows in arrival order, the watermark in force when a
row arrives is the largest event time among rows that arrived strictly
earlier. These batch operators compute that exactly for every row, so a job
can report, audit or replay what a stream drops as late, and choose delays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.time import micros
from streamlens.operators import scans

# Arrival-time block width for the distributed scan: one second.
ARRIVAL_BLOCK_US = 1_000_000


def with_seen_max(df: DataFrame, event_time: Column | str, arrived_at: Column | str,
                  out: str = "seen_max_us", block_us: int = ARRIVAL_BLOCK_US) -> DataFrame:
    """Add ``out``: the largest event time (epoch microseconds) among rows
    with a strictly smaller arrival time, or null for the earliest rows."""
    et = F.col(event_time) if isinstance(event_time, str) else event_time
    at = F.col(arrived_at) if isinstance(arrived_at, str) else arrived_at
    return scans.prior_max(df, micros(at), micros(et), out, block=block_us)


def window_is_late(window_end_us: Column, seen_max_us: Column, delay_us: int) -> Column:
    """A row whose window ends at or before (watermark - delay) is late."""
    return F.coalesce(window_end_us <= seen_max_us - F.lit(delay_us), F.lit(False))


def row_is_late(event_us: Column, seen_max_us: Column, delay_us: int) -> Column:
    """A row whose own event time is below (watermark - delay) is late."""
    return F.coalesce(event_us < seen_max_us - F.lit(delay_us), F.lit(False))


def tumbling_end_us(event_us: Column, size_us: int) -> Column:
    """End, in epoch microseconds, of the tumbling window holding the time."""
    return event_us - F.pmod(event_us, F.lit(size_us)) + F.lit(size_us)


def late_report(df: DataFrame, table_name: str, event_time: Column | str,
                arrived_at: Column | str, delays_s: list[int]) -> DataFrame:
    """Per delay: rows, rows that would be dropped as late, and the largest
    lag of any row behind the watermark in milliseconds (0 if none lags)."""
    et = F.col(event_time) if isinstance(event_time, str) else event_time
    seen = with_seen_max(df.select(et.alias("__et"), F.col(arrived_at).alias("__at")
                                   if isinstance(arrived_at, str) else arrived_at.alias("__at")),
                         "__et", "__at")
    ev = micros("__et")
    lag_ms = F.floor((F.col("seen_max_us") - ev) / F.lit(1000)).cast("bigint")
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.greatest(F.max(lag_ms), F.lit(0)), F.lit(0)).cast("bigint").alias("max_lag_ms")]
    for d in delays_s:
        aggs.append(F.sum(row_is_late(ev, F.col("seen_max_us"), d * 1_000_000).cast("bigint"))
                    .alias(f"late_{d}"))
    totals = seen.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(d).cast("int").alias("delay_s"),
                 F.coalesce(F.col(f"late_{d}"), F.lit(0)).cast("bigint").alias("late_rows"))
        for d in delays_s]))
    return totals.select(F.lit(table_name).alias("table_name"), stacked.alias("d"),
                         "rows", "max_lag_ms").select(
        "table_name", "d.delay_s", "rows", "d.late_rows", "max_lag_ms")
