"""Streaming jobs over stored tables: each one watches a table's files as a
stream, runs the job on all that is there on a fresh checkpoint, and returns
what its sink holds. All folders are new ones below the shared work root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import word_tokens
from streamlens.functions.time import as_utc, from_epoch_ms
from streamlens.operators.ranking import top_k_by_count
from streamlens.plans import counters, geo, sensors
from streamlens.session import new_work_dir
from streamlens.sinks import tables as tb
from streamlens.sinks.files import set_aside
from streamlens.sources.tables import stream_table
from streamlens.streaming import jobs
from streamlens.streaming.arrival import ArrivalJob, ArrivalWindows, SignalFunnel
from streamlens.streaming.event_time import with_processing_time
from streamlens.streaming.summaries import HashtagHours, RunHistory


def stream_append_to_table(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Append int_events, arriving as a stream, to a new table exactly once."""
    work = new_work_dir(spark, "append")
    database = "stream_" + work.rsplit("/", 1)[-1][:12]
    tb.ensure_database(spark, database)
    stream = stream_table(spark, base_dir, "int_events")
    table = f"{database}.int_events_sink"
    jobs.append_to_table(stream, table, f"{work}/checkpoint", fmt)
    return spark.table(table).select("seq", "ts", "key", "value", "arrived_at")


def watched_table_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running row count of the text table watched as appended batches."""
    work = new_work_dir(spark, "row_count")
    database = "watch_" + work.rsplit("/", 1)[-1][:12]
    tb.ensure_database(spark, database)
    stream = stream_table(spark, base_dir, "text_records")
    result = f"{database}.row_count"
    jobs.running_row_count(stream, result, f"{work}/checkpoint")
    return spark.table(result)


def task_durations_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task durations maintained as log lines stream in."""
    work = new_work_dir(spark, "task_stream")
    stream = stream_table(spark, base_dir, "task_log")
    jobs.task_durations_stream(stream, f"{work}/durations", f"{work}/quarantine",
                               f"{work}/checkpoint")
    return jobs.current_task_durations(spark, f"{work}/durations")


def connected_components_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component labels recomputed per batch of streamed edge changes."""
    work = new_work_dir(spark, "components_stream")
    stream = stream_table(spark, base_dir, "edge_changes")
    jobs.components_stream(stream, f"{work}/state", f"{work}/labels", f"{work}/checkpoint")
    return jobs.current_components(spark, f"{work}/labels")


def deduplicated_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts with re-delivered copies removed, however late a copy came."""
    work = new_work_dir(spark, "dedup_tweets")
    stream = stream_table(spark, base_dir, "tweets")
    jobs.first_copies_stream(stream, "tweet_id", "arrived_at", f"{work}/out",
                             f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select(
        "tweet_id", "ts_ms", "user_id", "text", "location", "arrived_at")


def live_cab_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cabs per hexagonal cell, by each cab's latest streamed position."""
    work = new_work_dir(spark, "cab_map")
    jobs.positions_stream(stream_table(spark, base_dir, "cab_pings"), f"{work}/positions", f"{work}/checkpoint")
    return geo.cabs_per_cell(jobs.current_positions(spark, f"{work}/positions"))


def processing_time_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per five-second window of processing time, as lines of
    text_lines stream in. Each micro-batch is stamped with the time it is
    processed; totals over all windows equal the word total."""
    work = new_work_dir(spark, "proc_time_words")
    stream = stream_table(spark, base_dir, "text_lines")
    out_root = f"{work}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        words = with_processing_time(batch).select("pt", F.explode(word_tokens("line")).alias("word"))
        counts = (words.groupBy(F.window("pt", "5 seconds").alias("w"), "word")
                       .agg(F.count(F.lit(1)).alias("cnt")))
        counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "word", "cnt").write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")

    jobs.run_available(stream.writeStream.foreachBatch(write)
                       .option("checkpointLocation", f"{work}/checkpoint"))
    merged = spark.read.parquet(out_root).groupBy("window_start", "window_end", "word").agg(
        F.sum("cnt").cast("bigint").alias("cnt"))
    return merged


def top_words_job(k: int = 3, wait: str = "30 minutes") -> ArrivalWindows:
    """The ``k`` most frequent words of each sliding minute of posts (with
    event time ``ts``), written when the minute closes."""
    words = lambda posts: posts.select("first", "last", F.explode(word_tokens("text")).alias("tag"))
    top = lambda counts: top_k_by_count(counts, k, ["window_start"]).select(
        "window_start", "window_end", "rnk", "tag", "cnt")
    return ArrivalWindows("ts", "arrived_at", wait, "60 seconds", {"cnt": "1"}, ["tag"], "10 seconds", words, top)


def sensor_averages_job(delay: str = "5 seconds") -> ArrivalWindows:
    """Mean Celsius per sensor and second."""
    mean = F.try_divide("total", "readings").alias("avg_celsius")
    return ArrivalWindows("ts", "arrived_at", delay, "1 second", {"total": "celsius", "readings": "int(celsius IS NOT NULL)"},
                          ["sensor_id"], finish=lambda sums: sums.select("sensor_id", "window_end", mean))


def click_stats_job(delay: str = "3 seconds") -> ArrivalWindows:
    """Integer mean and number of click tallies per five seconds."""
    mean = F.expr("total div nullif(cnt_count, 0)").alias("avg_cnt")
    return ArrivalWindows("ts", "arrived_at", delay, "5 seconds", {"total": "bigint(cnt)", "cnt_count": "int(cnt IS NOT NULL)"},
                          finish=lambda sums: sums.select("window_start", "window_end", mean, "cnt_count"))


def _all_results(job: ArrivalJob, stream: DataFrame, name: str) -> DataFrame:
    """Run a job on a fresh checkpoint over all that the stream has now. The
    number of late rows it dropped is set aside as ``late_rows``."""
    spark = stream.sparkSession
    work = new_work_dir(spark, name)
    job.run(stream, f"{work}/results", f"{work}/checkpoint")
    set_aside(spark.createDataFrame([(job.late_rows(spark, f"{work}/results"),)], "late_rows long"), name, "late_rows")
    return job.finished(spark, f"{work}/results")


def trending_top_k_tags_stream(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Most frequent words of each closed sliding minute of streamed posts."""
    posts = stream_table(spark, base_dir, "tweets").withColumn("ts", from_epoch_ms("ts_ms"))
    return _all_results(top_words_job(k), posts, "trending_top_k_tags_stream")


def sensor_window_average_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor and closed second of streamed readings."""
    readings = stream_table(spark, base_dir, "sensor_readings").select(
        "sensor_id", from_epoch_ms("ts_ms").alias("ts"), sensors.to_celsius("temperature").alias("celsius"), "arrived_at")
    return _all_results(sensor_averages_job(), readings, "sensor_window_average_stream")


def click_window_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click statistics per closed five seconds of the watched table."""
    clicks = stream_table(spark, base_dir, "click_counts").withColumn("ts", as_utc("ts"))
    return _all_results(click_stats_job(), clicks, "click_window_stats_stream")


def signal_funnel_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, how many events a of a source led to a b and on to a c."""
    return _all_results(SignalFunnel(), stream_table(spark, base_dir, "signal_events"), "signal_funnel_hourly")


def run_against_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task durations of each run against those of all runs before it."""
    work = new_work_dir(spark, "run_history")
    history = RunHistory(spark, work)
    history.run(stream_table(spark, base_dir, "task_log"), f"{work}/checkpoint")
    return history.judged()


def trending_hashtags_last_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading hashtags of the last 24 hours, for every full hour."""
    work = new_work_dir(spark, "hashtag_hours")
    hours = HashtagHours(spark, f"{work}/hours")
    hours.run(stream_table(spark, base_dir, "tweets"), f"{work}/checkpoint")
    return hours.last_day()


# Jobs over a folder of stored tables, for the command line.
JOBS = (
    "stream_append_to_table",
    "watched_table_row_count",
    "task_durations_stream",
    "connected_components_stream",
    "deduplicated_tweets",
    "live_cab_map",
    "processing_time_word_count",
    "trending_top_k_tags_stream",
    "sensor_window_average_stream",
    "click_window_stats_stream",
    "signal_funnel_hourly",
    "run_against_history",
    "trending_hashtags_last_day",
)


# -- reference SQL (DuckDB) over the same tables -----------------------------

STREAM_APPEND_TO_TABLE_SQL = "SELECT seq, ts, key, value, arrived_at FROM int_events"

DEDUPLICATED_TWEETS_SQL = """
SELECT tweet_id, ts_ms, user_id, text, location, arrived_at
FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY arrived_at) = 1
"""

# The largest time (column t) of rows that arrived earlier.
_SEEN = """max(t) OVER (ORDER BY arrived_at
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

TRENDING_TOP_K_TAGS_STREAM_SQL = f"""
WITH s AS (SELECT text, t, {_SEEN} AS w FROM (SELECT *, ts_ms AS t FROM tweets)),
words AS (
  SELECT t // 10000 * 10000 - i * 10000 AS ws, w,
         unnest(list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]'), lambda x: x <> '')) AS tag
  FROM s, range(6) r(i)),
counts AS (
  SELECT ws, tag, count(*) AS cnt FROM words
  WHERE (w IS NULL OR ws + 60000 > w - 1800000) AND ws + 60000 <= (SELECT max(ts_ms) FROM tweets) - 1800000
  GROUP BY 1, 2)
SELECT to_timestamp(ws / 1000) AS window_start, to_timestamp(ws / 1000 + 60) AS window_end, rnk::INTEGER AS rnk, tag, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, tag) AS rnk FROM counts)
WHERE rnk <= 3
"""

SENSOR_WINDOW_AVERAGE_STREAM_SQL = f"""
SELECT * FROM ({sensors.SENSOR_WINDOW_AVERAGE_SQL})
WHERE epoch_ms(window_end) <= (SELECT max(ts_ms) FROM sensor_readings) - 5000
"""

CLICK_WINDOW_STATS_STREAM_SQL = f"""
SELECT * FROM ({counters.CLICK_WINDOW_STATS_SQL})
WHERE epoch_us(window_end) <= (SELECT max(epoch_us(ts)) FROM click_counts) - 3000000
"""

SIGNAL_FUNNEL_HOURLY_SQL = f"""
WITH e AS (
  SELECT source_id, kind, t FROM (SELECT *, {_SEEN} AS w FROM (SELECT *, epoch_us(ts) AS t FROM signal_events))
  WHERE w IS NULL OR t >= w - 1800000000),
b AS (SELECT DISTINCT b.source_id, b.t, min(c.t) AS c
      FROM e b LEFT JOIN e c ON c.kind = 'c' AND c.source_id = b.source_id AND c.t > b.t AND c.t < b.t + 120000000
      WHERE b.kind = 'b' GROUP BY ALL),
a AS (SELECT row_number() OVER () AS n, source_id, t FROM e
      WHERE kind = 'a' AND t + 120000000 <= (SELECT max(epoch_us(ts)) FROM signal_events)),
reached AS (SELECT n, a.t, count(b.t) > 0 AS b, coalesce(min(b.c) < a.t + 120000000, false) AS c
            FROM a LEFT JOIN b ON b.source_id = a.source_id AND b.t > a.t AND b.t < a.t + 120000000 GROUP BY n, a.t)
SELECT to_timestamp(t // 3600000000 * 3600) AS hour_start, count(*) AS started,
       count(*) FILTER (b) AS reached_b, count(*) FILTER (c) AS reached_c
FROM reached GROUP BY 1
"""
