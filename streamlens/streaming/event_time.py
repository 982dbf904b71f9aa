"""Event time, processing time and watermarked stream forms of the sensor,
click, de-duplication and absence-pattern jobs.

All of them run on streaming DataFrames in append mode: a window or a
pattern is emitted once, when the watermark shows it can no longer change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.time import as_utc, from_epoch_ms
from streamlens.operators import windows
from streamlens.plans.sensors import to_celsius
from streamlens.streaming.jobs import run_available


def with_event_time(df: DataFrame, ts: Column | str, delay: str | None = "0 seconds",
                    name: str = "ts") -> DataFrame:
    """Add event time ``name`` (local wall time is read as UTC) and, unless
    ``delay`` is None, a watermark that trails the largest time seen."""
    c = F.col(ts) if isinstance(ts, str) else ts
    out = df.withColumn(name, c.cast("timestamp"))
    return out.withWatermark(name, delay) if delay is not None else out


def with_processing_time(df: DataFrame, name: str = "pt") -> DataFrame:
    """Stamp rows with the time their micro-batch is processed."""
    return df.withColumn(name, F.current_timestamp())


def watch_table(spark: SparkSession, table: str) -> DataFrame:
    """Stream the rows appended to a catalog table."""
    return spark.readStream.table(table)


def start(df: DataFrame, fmt: str, checkpoint: str, output_mode: str = "append",
          trigger: str | None = None, path: str | None = None, **options: str) -> StreamingQuery:
    """Start ``df`` into a sink of format ``fmt`` with a durable checkpoint
    (``trigger`` such as ``"1 second"``; None runs what is available and
    stops)."""
    writer = (df.writeStream.format(fmt).outputMode(output_mode)
                .option("checkpointLocation", checkpoint).options(**options))
    if path:
        writer = writer.option("path", path)
    if trigger is None:
        return run_available(writer)
    return writer.trigger(processingTime=trigger).start()


def sensor_averages_stream(readings: DataFrame, size: str = "1 second",
                           delay: str = "5 seconds") -> DataFrame:
    """Mean Celsius per sensor and event-time window, stamped with the
    window end; readings for windows already closed are dropped and counted
    by Spark as ``numRowsDroppedByWatermark``."""
    timed = with_event_time(readings, from_epoch_ms("ts_ms"), delay)
    c = timed.select("sensor_id", "ts", to_celsius("temperature").alias("c"))
    avg = windows.tumbling_avg(c, "ts", size, "c", keys=["sensor_id"], out="avg_celsius")
    return avg.select("sensor_id", "window_end", "avg_celsius")


def click_stats_stream(clicks: DataFrame, size: str = "5 seconds",
                       delay: str = "3 seconds") -> DataFrame:
    """Integer mean and count of click tallies per window, watermarked."""
    timed = with_event_time(clicks, as_utc("ts"), delay)
    return windows.tumbling_int_stats(timed, "ts", size, "cnt")


def first_readings_stream(readings: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Drop re-sent sensor readings (same sensor, time and temperature);
    state for a reading is kept until the watermark passes it by ``delay``,
    which has to exceed the largest lateness: a reading that comes later is
    dropped and counted by Spark as ``numRowsDroppedByWatermark``."""
    timed = with_event_time(readings, from_epoch_ms("ts_ms"), delay)
    return (timed.dropDuplicatesWithinWatermark(["sensor_id", "ts_ms", "temperature"])
                 .select("sensor_id", "ts_ms", "temperature", "arrived_at"))


def absence_stream(events: DataFrame, first: str = "a", second: str = "b",
                   within: str = "2 minutes", within_us: int = 120_000_000,
                   keys: list[str] | None = None, delay: str = "30 minutes") -> DataFrame:
    """Events ``first`` with no ``second`` strictly inside (t, t + within),
    emitted once the watermark passes their deadline. ``delay`` has to cover
    how late events arrive: a later ``second`` no longer cancels its match, and
    a later ``first`` gives none.

    A watermarked left outer join keeps each ``first`` event until its
    deadline; rows whose right side stays empty are the matches. The join
    key is the source (``keys``) and a time bucket of width ``within``: each
    ``second`` event is also copied into the bucket before its own, so
    every candidate pair meets, and unkeyed streams still have an equality
    key.
    """
    keys = keys or []
    a = events.where(F.col("kind") == first).select(
        "event_id", "ts", "source_id", *[k for k in keys if k != "source_id"])
    a = a.withWatermark("ts", delay).withColumn(
        "a_bucket", F.floor(F.unix_micros("ts") / F.lit(within_us)).cast("bigint"))
    b = events.where(F.col("kind") == second).select(
        *[F.col(k).alias(f"b_{k}") for k in keys], F.col("ts").alias("b_ts"))
    b = b.withWatermark("b_ts", delay)
    b_bucket = F.floor(F.unix_micros("b_ts") / F.lit(within_us)).cast("bigint")
    b = b.withColumn("b_bucket", F.explode(F.array(b_bucket, b_bucket - F.lit(1))))
    cond = ((F.col("a_bucket") == F.col("b_bucket"))
            & (F.col("b_ts") > F.col("ts"))
            & (F.col("b_ts") < F.col("ts") + F.expr(f"INTERVAL {within}")))
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"b_{k}"))
    joined = a.join(b, cond, "leftOuter")
    return joined.where(F.col("b_ts").isNull()).select(
        "event_id", "ts", "source_id", (F.col("ts") + F.expr(f"INTERVAL {within}")).alias("deadline"))


def sliding_counts_stream(events: DataFrame, size: str = "60 seconds", slide: str = "10 seconds",
                          delay: str = "0 seconds") -> DataFrame:
    """Rows per key and sliding window with a monotonic watermark: a row
    counts only in those of its windows that are still open."""
    keyed = events.withWatermark("ts", delay).where(F.col("key").isNotNull())
    return windows.window_agg(keyed, "ts", size, [F.count(F.lit(1)).alias("cnt")], ["key"], slide)
