"""Jobs over keyed integer events and click tallies: sliding sums and
counts, re-windowed active keys, count windows, running averages and
integer window statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.time import as_utc, micros
from streamlens.operators import late, windows
from streamlens.sources.tables import read_table

MINUTE, SLIDE = "60 seconds", "10 seconds"


def sliding_value_sums_of(events: DataFrame, size: str = MINUTE, slide: str = SLIDE) -> DataFrame:
    """64-bit sum of values and row count per key and sliding window."""
    keyed = events.where(F.col("key").isNotNull())
    out = windows.sliding_sum(keyed, "ts", size, slide, value="value", keys=["key"],
                              out="total", count_out="events")
    return out.select("window_start", "window_end", "key", "total", "events")


def sliding_counts_with_watermark(events: DataFrame, size: str = MINUTE, slide: str = SLIDE,
                                  delay_us: int = 0) -> DataFrame:
    """Rows per key and sliding window, as a stream with a monotonic
    watermark counts them: a row counts in one of its windows only while
    that window is still open when the row arrives (window end later than
    the watermark minus ``delay_us``). Rows without a key are not counted, but
    their times move the watermark."""
    keyed = late.with_seen_max(events, "ts", "arrived_at").where(F.col("key").isNotNull())
    exploded = keyed.select(F.window("ts", size, slide).alias("window"), "key", "seen_max_us")
    open_ = (F.col("seen_max_us").isNull()
             | (micros("window.end") > F.col("seen_max_us") - F.lit(delay_us)))
    counts = exploded.where(open_).groupBy("window", "key").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "key", "cnt")


def active_keys(sliding_counts: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Distinct keys per tumbling window over sliding-window results."""
    return windows.rewindow_keys(sliding_counts, size, key="key")


def running_averages(events: DataFrame) -> DataFrame:
    """For every keyed event, the integer mean of its key's values so far
    in ``seq`` order."""
    keyed = events.where(F.col("key").isNotNull()).select("seq", "key", "value")
    return windows.running_avg(keyed, "seq", "value", ["key"]).select(
        "seq", "key", "value", "running_avg")


def count_window_totals(events: DataFrame, n: int = 10) -> DataFrame:
    """Sum of values over each full group of ``n`` events in ``seq`` order."""
    return windows.count_window_sum(events.select("seq", "value"), "seq", n, "value").select(
        "grp", "first_seq", "last_seq", "total")


def count_window_totals_per_key(events: DataFrame, n: int = 10) -> DataFrame:
    """Per key, sum of values over each full group of ``n`` of its events."""
    keyed = events.where(F.col("key").isNotNull()).select("seq", "key", "value")
    return windows.count_window_sum(keyed, "seq", n, "value", keys=["key"]).select(
        "key", "grp", "first_seq", "last_seq", "total")


def click_stats(clicks: DataFrame, size: str = "5 seconds", size_us: int = 5_000_000,
                delay_us: int = 3_000_000) -> DataFrame:
    """Integer mean and count of click tallies per tumbling window of local
    time read as UTC, dropping rows whose window had closed (3 s watermark)
    when they arrived."""
    timed = clicks.withColumn("ts", as_utc("ts"))
    marked = late.with_seen_max(timed, "ts", "arrived_at")
    end_us = late.tumbling_end_us(micros("ts"), size_us)
    kept = marked.where(~late.window_is_late(end_us, F.col("seen_max_us"), delay_us))
    return windows.tumbling_int_stats(kept, "ts", size, "cnt")


# -- jobs over stored tables -------------------------------------------------

def sliding_value_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    return sliding_value_sums_of(read_table(spark, base_dir, "int_events"))


def sliding_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sliding_counts_with_watermark(read_table(spark, base_dir, "int_events"))


def rewindowed_active_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_keys(sliding_key_counts(spark, base_dir))


def running_average_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_averages(read_table(spark, base_dir, "int_events"))


def count_window_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_window_totals(read_table(spark, base_dir, "int_events"))


def count_window_sums_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_window_totals_per_key(read_table(spark, base_dir, "int_events"))


def click_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_stats(read_table(spark, base_dir, "click_counts"))


# Jobs over a folder of stored tables, for the command line.
JOBS = (
    "sliding_value_sums",
    "sliding_key_counts",
    "rewindowed_active_keys",
    "running_average_per_key",
    "count_window_sums",
    "count_window_sums_per_key",
    "click_window_stats",
)


# -- reference SQL (DuckDB) over the same tables -----------------------------

SLIDING_VALUE_SUMS_SQL = """
SELECT ws AS window_start, ws + INTERVAL 60 SECOND AS window_end, key,
       sum(value)::BIGINT AS total, count(*)::BIGINT AS events
FROM (SELECT to_timestamp(floor(epoch_us(ts) / 10000000) * 10 - i * 10) AS ws, key, value
      FROM int_events, range(6) r(i) WHERE key IS NOT NULL)
GROUP BY 1, 2, 3
"""

_INT_SEEN_SQL = """
  SELECT *, max(epoch_us(ts)) OVER (ORDER BY arrived_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS w
  FROM int_events
"""

SLIDING_KEY_COUNTS_SQL = f"""
SELECT to_timestamp(ws / 1000000) AS window_start, to_timestamp(ws / 1000000 + 60) AS window_end,
       key, count(*)::BIGINT AS cnt
FROM (SELECT (floor(epoch_us(ts) / 10000000) * 10 - i * 10)::BIGINT * 1000000 AS ws, key, w
      FROM ({_INT_SEEN_SQL}) s, range(6) r(i) WHERE key IS NOT NULL)
WHERE w IS NULL OR ws + 60000000 > w
GROUP BY 1, 2, 3
"""

REWINDOWED_ACTIVE_KEYS_SQL = f"""
SELECT to_timestamp(floor((epoch_us(window_end) - 1) / 30000000) * 30) AS window_start,
       to_timestamp(floor((epoch_us(window_end) - 1) / 30000000) * 30 + 30) AS window_end,
       list(DISTINCT key ORDER BY key) AS keys
FROM ({SLIDING_KEY_COUNTS_SQL}) c
GROUP BY 1, 2
"""

RUNNING_AVERAGE_PER_KEY_SQL = """
SELECT seq, key, value,
       (sum(value) OVER w)::BIGINT // nullif(count(value) OVER w, 0) AS running_avg
FROM int_events WHERE key IS NOT NULL
WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COUNT_WINDOW_SUMS_SQL = """
SELECT (rn // 10)::BIGINT AS grp, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(value)::BIGINT AS total
FROM (SELECT seq, value, row_number() OVER (ORDER BY seq) - 1 AS rn FROM int_events)
GROUP BY 1 HAVING count(*) = 10
"""

COUNT_WINDOW_SUMS_PER_KEY_SQL = """
SELECT key, (rn // 10)::BIGINT AS grp, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(value)::BIGINT AS total
FROM (SELECT key, seq, value, row_number() OVER (PARTITION BY key ORDER BY seq) - 1 AS rn
      FROM int_events WHERE key IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) = 10
"""

CLICK_WINDOW_STATS_SQL = """
WITH s AS (
  SELECT *, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (ORDER BY arrived_at
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS w
  FROM click_counts)
SELECT to_timestamp(floor(t / 5000000) * 5) AS window_start,
       to_timestamp(floor(t / 5000000) * 5 + 5) AS window_end,
       (sum(cnt)::BIGINT // nullif(count(cnt), 0))::BIGINT AS avg_cnt, count(cnt)::BIGINT AS cnt_count
FROM s
WHERE w IS NULL OR (floor(t / 5000000) * 5 + 5) * 1000000 > w - 3000000
GROUP BY 1, 2
"""
