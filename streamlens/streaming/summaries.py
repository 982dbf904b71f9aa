"""Jobs that answer from small stored summaries instead of old input.

Each micro-batch adds to a table of mergeable sketches, one per run or hour.
Sketches keep their error bound however often they are merged, so a question
about any span of runs or hours is answered from the summaries of that span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.windows import window_agg
from streamlens.plans import logs, tags
from streamlens.sinks.merged import MergedTable
from streamlens.streaming import jobs

# Size of a duration sketch: exact up to this many tasks, then a rank error of
# about 0.3 % of the tasks.
DURATION_K = 1024
# Hashtags followed per hour. An estimate is off by at most 0.05 % of all
# hashtags that went into it.
TAGS_TRACKED = 4096


# -- durations of runs ---------------------------------------------------------

class RunHistory:
    """Task durations of every run (application), one sketch per run and task
    type, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.times = MergedTable(spark, f"{self.root}/times", lambda parts: parts.groupBy(
            "application_id", "task_type", "task_id").agg(
                F.max("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")).sortWithinPartitions("application_id"))
        self.runs = MergedTable(spark, f"{self.root}/runs", self._newest)

    @staticmethod
    def _newest(parts: DataFrame) -> DataFrame:
        kept = F.struct("tasks", "last_end", "durations", "batch_id")
        return parts.groupBy("application_id", "task_type").agg(F.max_by(kept, "batch_id").alias("r")) \
            .select("application_id", "task_type", "r.*")

    def run(self, lines: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take in log lines as they arrive. A run's lines may be spread over
        any batches in any order: each batch summarises anew the runs that it
        names, from the stored times of their tasks. Bad lines are set aside
        in the folder ``quarantine``."""
        def write(batch: DataFrame, batch_id: int) -> None:
            valid, invalid = logs.split_lines(batch)
            invalid.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
            fresh = logs.task_times(valid).drop("start_lines", "end_lines").persist()
            try:
                self.times.add(fresh, batch_id)
                # Ids carry the start time of their cluster and a running number, so those of a batch
                # lie close together and the range skips most stored pages.
                first, last = fresh.agg(F.min("application_id"), F.max("application_id")).first()
                named = self.times.read().where(F.col("application_id").between(F.lit(first), F.lit(last))) \
                    .join(fresh.select("application_id").distinct(), "application_id", "left_semi")
                self.runs.add(self._summaries(named).withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
            finally:
                fresh.unpersist()

        return jobs.run_available(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))

    @staticmethod
    def _summaries(times: DataFrame) -> DataFrame:
        """Tasks, latest end and duration sketch per run and type. A type whose
        tasks all lack a start or end, or end before they start, has 0 tasks."""
        ms = F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1000)).cast("bigint")
        timed = times.withColumn("ms", F.when(ms >= 0, ms))
        return timed.groupBy("application_id", "task_type").agg(
            F.count("ms").alias("tasks"), F.max(F.when(F.col("ms").isNotNull(), F.col("end_ts"))).alias("last_end"),
            F.kll_sketch_agg_bigint("ms", DURATION_K).alias("durations"))

    def judged(self) -> DataFrame:
        """Median and 90th percentile of each run's durations beside those of
        all tasks of the type in earlier runs, by the time runs ended.

        The past of a run is the merged past of earlier days and that of
        earlier runs of its day, so no task goes through all runs of a type.
        """
        by_run = Window.partitionBy("application_id")
        runs = self.runs.read().where("tasks > 0").withColumn("run_end", F.max("last_end").over(by_run)) \
            .withColumn("day", F.date_trunc("day", "run_end"))
        days = runs.groupBy("task_type", "day").agg(
            F.sum("tasks").alias("tasks"), F.kll_merge_agg_bigint("durations").alias("durations"))

        def earlier(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
            before = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
            return rows.withColumn(f"{name}_tasks", F.coalesce(F.sum("tasks").over(before), F.lit(0))) \
                .withColumn(name, F.kll_merge_agg_bigint("durations").over(before))

        both = earlier(runs, ["task_type", "day"], ["run_end", "application_id"], "same_day").join(
            earlier(days, ["task_type"], ["day"], "past_days").drop("tasks", "durations"), ["task_type", "day"])
        today, older = F.col("same_day_tasks") > 0, F.col("past_days_tasks") > 0
        past = F.when(today & older, F.kll_sketch_merge_bigint("past_days", "same_day")) \
            .when(today, F.col("same_day")).when(older, F.col("past_days"))

        def quantile(sketch: str, q: float):
            return F.kll_sketch_get_quantile_bigint(sketch, F.lit(q))

        return both.withColumn("past", past).select(
            "application_id", "task_type", "tasks",
            quantile("durations", 0.5).alias("p50"), quantile("durations", 0.9).alias("p90"),
            (F.col("same_day_tasks") + F.col("past_days_tasks")).alias("past_tasks"),
            quantile("past", 0.5).alias("past_p50"), quantile("past", 0.9).alias("past_p90"))


# -- hashtags of hours -----------------------------------------------------------

class HashtagHours:
    """The leading hashtags of every hour, one sketch of bounded size each,
    below ``root``. Posts count in the hour they were written in, however late
    they arrive."""

    def __init__(self, spark: SparkSession, root: str):
        self.hours = MergedTable(spark, root, lambda parts: parts.groupBy("window_start", "window_end").agg(
            *self._merged()))

    @staticmethod
    def _merged() -> list:
        return [F.expr(f"approx_top_k_combine(leading, {TAGS_TRACKED})").alias("leading"), F.sum("total").alias("total")]

    def run(self, posts: DataFrame, checkpoint: str) -> StreamingQuery:
        """Add the hashtags of posts as they arrive."""
        def write(batch: DataFrame, batch_id: int) -> None:
            leading = F.expr(f"approx_top_k_accumulate(tag, {TAGS_TRACKED})").alias("leading")
            self.hours.add(window_agg(tags.tokens(batch, "hashtags"), "ts", "1 hour",
                                      [leading, F.count(F.lit(1)).alias("total")]), batch_id)

        return jobs.run_available(posts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))

    def last_day(self, share: float = 0.0075) -> DataFrame:
        """For every full hour, the hashtags that hold about ``share`` or more
        of all hashtags of the 24 hours before it, with estimated counts."""
        hours = self.hours.read()
        last = hours.agg(F.max(F.unix_micros("window_end"))).first()[0]
        days = window_agg(hours, "window_start", "24 hours", self._merged(), slide="1 hour") \
            .where(F.unix_micros("window_end") <= F.lit(last))
        most = min(TAGS_TRACKED, int(2 / share))  # no more tags can hold that share
        found = days.select("window_end", "total", F.inline(F.expr(f"approx_top_k_estimate(leading, {most})")))
        return found.where(F.col("count") >= F.lit(share) * F.col("total")).select(
            "window_end", F.col("item").alias("tag"), F.col("count").alias("est_cnt"), "total")
