"""Task-duration analysis from start and end logs of batch applications.

Raw lines are parsed into typed rows (bad lines set aside), each task's
latest start and end are paired, and durations are summarised per
application and task type. Every line counts, the first one included, and
durations are true milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.sinks.files import set_aside
from streamlens.sources.tables import read_table

# Shape of a task id: task_<cluster>_<app>_<m|r>_<n>.
TASK_ID_PATTERN = r"^task_(\d+)_(\d+)_([mr])_(\d+)$"
# Date and time of a log line, fields 0 and 1, and the zone added to them:
# logs are in UTC, whatever the session's time zone.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS X"


def _parsed_columns(line: str = "line"):
    f = F.col(line)
    stamp = F.concat_ws(" ", F.split_part(f, F.lit(" "), F.lit(1)),
                        F.split_part(f, F.lit(" "), F.lit(2)), F.lit("Z"))
    task = F.split_part(f, F.lit(" "), F.lit(8))
    ts = F.try_to_timestamp(stamp, F.lit(LOG_TIME_FORMAT))
    ok = ts.isNotNull() & task.rlike(TASK_ID_PATTERN)
    app = F.concat_ws("_", F.regexp_extract(task, TASK_ID_PATTERN, 1),
                      F.regexp_extract(task, TASK_ID_PATTERN, 2))
    kind = F.when(F.regexp_extract(task, TASK_ID_PATTERN, 3) == "m", "mapper").otherwise("reducer")
    return ts, task, app, kind, ok


def split_lines(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines; return (valid, invalid).

    Valid rows: file, line_no, log, ts, task_id, application_id, task_type.
    Invalid rows keep file, line_no, log and the raw line for quarantine.
    """
    ts, task, app, kind, ok = _parsed_columns()
    marked = log.select("file", "line_no", "log", "line", ts.alias("ts"), task.alias("task_id"),
                        app.alias("application_id"), kind.alias("task_type"), ok.alias("__ok"))
    valid = marked.where("__ok").select("file", "line_no", "log", "ts", "task_id",
                                        "application_id", "task_type")
    invalid = marked.where(~F.col("__ok")).select("file", "line_no", "log", "line")
    return valid, invalid


def parse(log: DataFrame) -> DataFrame:
    """Valid parsed lines only."""
    return split_lines(log)[0]


def task_times(valid: DataFrame) -> DataFrame:
    """One row per task: latest start, latest end and line counts, in a
    single aggregation (one shuffle on task id)."""
    is_start, is_end = F.col("log") == "start", F.col("log") == "end"
    return valid.groupBy("task_id", "application_id", "task_type").agg(
        F.max(F.when(is_start, F.col("ts"))).alias("start_ts"),
        F.max(F.when(is_end, F.col("ts"))).alias("end_ts"),
        F.count(F.when(is_start, 1)).alias("start_lines"),
        F.count(F.when(is_end, 1)).alias("end_lines"))


def _duration_ms(start: str = "start_ts", end: str = "end_ts"):
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1000)


def durations(valid: DataFrame) -> DataFrame:
    """Tasks with both a start and an end, with duration in milliseconds."""
    times = task_times(valid).where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    return times.select("task_id", "application_id", "task_type", "start_ts", "end_ts",
                        F.floor(_duration_ms()).cast("bigint").alias("duration_ms"))


def latest_starts(valid: DataFrame) -> DataFrame:
    """The last start time of each task and how many start lines it has."""
    return (valid.where(F.col("log") == "start").groupBy("task_id")
                 .agg(F.max("ts").alias("start_ts"), F.count(F.lit(1)).alias("start_lines")))


def matched_ends(valid: DataFrame) -> DataFrame:
    """End lines whose task also has a start line (semi join)."""
    starts = valid.where(F.col("log") == "start").select("task_id").distinct()
    ends = valid.where(F.col("log") == "end")
    return ends.join(starts, "task_id", "left_semi").select("file", "line_no", "task_id", "ts")


def orphan_ends(valid: DataFrame) -> DataFrame:
    """Tasks with end lines but no start line (anti join)."""
    starts = valid.where(F.col("log") == "start").select("task_id").distinct()
    ends = valid.where(F.col("log") == "end")
    return (ends.join(starts, "task_id", "left_anti")
                .groupBy("task_id", "application_id")
                .agg(F.count(F.lit(1)).alias("end_lines"), F.max("ts").alias("last_end_ts")))


def reconcile(valid: DataFrame) -> DataFrame:
    """Per application: distinct tasks started, matched, orphan ends and
    unfinished starts."""
    t = task_times(valid)
    has_s, has_e = F.col("start_lines") > 0, F.col("end_lines") > 0
    return t.groupBy("application_id").agg(
        F.count(F.when(has_s, 1)).alias("started"),
        F.count(F.when(has_s & has_e, 1)).alias("matched"),
        F.count(F.when(~has_s & has_e, 1)).alias("orphan_ends"),
        F.count(F.when(has_s & ~has_e, 1)).alias("unfinished"))


def run_spans(valid: DataFrame) -> DataFrame:
    """Per application: first start, last end (orphans included), elapsed
    milliseconds, and distinct started mappers and reducers."""
    is_start, is_end = F.col("log") == "start", F.col("log") == "end"
    spans = valid.groupBy("application_id").agg(
        F.min(F.when(is_start, F.col("ts"))).alias("first_start"),
        F.max(F.when(is_end, F.col("ts"))).alias("last_end"),
        F.count_distinct(F.when(is_start & (F.col("task_type") == "mapper"), F.col("task_id"))).alias("mappers"),
        F.count_distinct(F.when(is_start & (F.col("task_type") == "reducer"), F.col("task_id"))).alias("reducers"))
    spans = spans.where(F.col("first_start").isNotNull() & F.col("last_end").isNotNull())
    return spans.select("application_id", "first_start", "last_end",
                        F.floor(_duration_ms("first_start", "last_end")).cast("bigint").alias("span_ms"),
                        "mappers", "reducers")


def duration_report(valid: DataFrame) -> DataFrame:
    """Per application and task type with a matched task: counts and the
    minimum, maximum and mean duration, with the task holding each extreme
    (the smallest task id on ties)."""
    t = task_times(valid).withColumn(
        "duration_ms", F.floor(_duration_ms()).cast("bigint"))
    has_s, has_e = F.col("start_lines") > 0, F.col("end_lines") > 0
    matched = has_s & has_e
    d = F.when(matched, F.col("duration_ms"))
    out = t.groupBy("application_id", "task_type").agg(
        F.count(F.when(has_s, 1)).alias("started"),
        F.count(F.when(matched, 1)).alias("matched"),
        F.count(F.when(~has_s & has_e, 1)).alias("orphan_ends"),
        F.min(d).alias("min_ms"),
        F.min_by(F.when(matched, F.col("task_id")),
                 F.when(matched, F.struct(F.col("duration_ms"), F.col("task_id")))).alias("min_task"),
        F.max(d).alias("max_ms"),
        F.min_by(F.when(matched, F.col("task_id")),
                 F.when(matched, F.struct((-F.col("duration_ms")).alias("d"), F.col("task_id")))).alias("max_task"),
        F.avg(d.cast("double")).alias("mean_ms"))
    return out.where(F.col("matched") > 0)


def quantiles(durs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per
    application and task type (rank error at most n / accuracy)."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    out = durs.groupBy("application_id", "task_type").agg(F.count(F.lit(1)).alias("tasks"), q.alias("q"))
    return out.select("application_id", "task_type", "tasks", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def duration_histogram(durs: DataFrame, bucket_ms: int = 1000) -> DataFrame:
    """Matched tasks per application, task type and duration bucket of
    ``bucket_ms`` (floor), to compare the shape of good and bad runs."""
    bucket = (F.floor(F.col("duration_ms") / F.lit(bucket_ms)) * F.lit(bucket_ms)).cast("bigint")
    return (durs.groupBy("application_id", "task_type", bucket.alias("bucket_start_ms"))
                .agg(F.count(F.lit(1)).alias("tasks")))


def stragglers(durs: DataFrame, factor: float = 3.0) -> DataFrame:
    """Tasks that took over ``factor`` times the exact median of their
    application and task type. Tasks that end before they start are left out.

    The median comes from counts per distinct duration, so a large application
    is reduced before the shuffle and its sorted counts can spill.
    """
    timed = durs.where(F.col("duration_ms") >= 0)
    group = ["application_id", "task_type"]
    sized = timed.groupBy(*group, "duration_ms").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy(*group).orderBy("duration_ms")
    ranked = sized.select(*group, "duration_ms", F.sum("n").over(upto).alias("upto"),
                          F.sum("n").over(Window.partitionBy(*group)).alias("total"))

    def at(place: str):
        return F.min(F.when(F.col("upto") >= F.expr(place), F.col("duration_ms")))

    medians = ranked.groupBy(*group).agg(
        ((at("(total + 1) div 2") + at("(total + 2) div 2")) / F.lit(2.0)).alias("median_ms"))
    return (timed.join(medians, group).where(F.col("duration_ms") > F.lit(factor) * F.col("median_ms"))
                 .select("task_id", *group, "duration_ms", "median_ms"))


def running_per_minute(durs: DataFrame) -> DataFrame:
    """Mappers and reducers running in each minute of an application, from its
    first minute with a running task to its last.

    Each task adds one at its first minute and takes it away after its last;
    the running sums of these changes are the counts, however long tasks run.
    """
    minute = lambda ts: F.floor(F.unix_micros(ts) / F.lit(60_000_000)).cast("bigint")
    change = lambda at, by: F.struct(at.alias("minute"), F.lit(by).alias("by"))
    changes = (durs.where(F.col("end_ts") >= F.col("start_ts"))
                   .select("application_id", "task_type",
                           F.inline(F.array(change(minute("start_ts"), 1), change(minute("end_ts") + 1, -1)))))
    of_type = lambda kind: F.sum(F.when(F.col("task_type") == kind, F.col("by")).otherwise(0))
    sums = changes.groupBy("application_id", "minute").agg(
        of_type("mapper").alias("mappers"), of_type("reducer").alias("reducers"))
    w = Window.partitionBy("application_id").orderBy("minute")
    steps = sums.select("application_id", "minute", F.lead("minute").over(w).alias("until"),
                        F.sum("mappers").over(w).alias("mappers"), F.sum("reducers").over(w).alias("reducers"))
    minutes = steps.where(F.col("until").isNotNull()).select(
        "application_id", F.explode(F.sequence("minute", F.col("until") - 1)).alias("minute"), "mappers", "reducers")
    return minutes.select("application_id", F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"),
                          "mappers", "reducers")


def run_report(log: DataFrame, job: str = "task_duration_report") -> DataFrame:
    """The whole log job: the duration report per application and task type.
    Sets aside the lines that do not parse (``bad_lines``), their number
    (``bad_line_count``) and the tasks with an end but no start
    (``orphan_ends``), to be read with :func:`streamlens.sinks.files.read_aside`."""
    valid, invalid = split_lines(log)
    bad = set_aside(invalid, job, "bad_lines")
    set_aside(bad.agg(F.count(F.lit(1)).alias("bad_lines")), job, "bad_line_count")
    set_aside(orphan_ends(valid), job, "orphan_ends")
    return duration_report(valid)


# -- jobs over stored tables -------------------------------------------------

def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse(read_table(spark, base_dir, "task_log"))


def parsed_task_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the valid lines; the others are set aside as
    ``bad_lines``."""
    valid, invalid = split_lines(read_table(spark, base_dir, "task_log"))
    set_aside(invalid, "parsed_task_log", "bad_lines")
    return valid


def latest_start_per_task(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_starts(_valid(spark, base_dir))


def task_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return durations(_valid(spark, base_dir))


def matched_end_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return matched_ends(_valid(spark, base_dir))


def orphan_end_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_ends(_valid(spark, base_dir))


def task_reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile(_valid(spark, base_dir))


def application_run_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_spans(_valid(spark, base_dir))


def task_duration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_report(read_table(spark, base_dir, "task_log"))


def straggler_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return stragglers(durations(_valid(spark, base_dir)))


def running_tasks_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_per_minute(durations(_valid(spark, base_dir)))


def approx_task_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantiles(durations(_valid(spark, base_dir)))


def task_duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_histogram(durations(_valid(spark, base_dir)))


# Jobs over a folder of stored tables, for the command line.
JOBS = (
    "parsed_task_log",
    "latest_start_per_task",
    "task_durations",
    "matched_end_lines",
    "orphan_end_tasks",
    "task_reconcile_counts",
    "application_run_span",
    "task_duration_report",
    "approx_task_duration_quantiles",
    "task_duration_histogram",
    "straggler_tasks",
    "running_tasks_per_minute",
)


# -- reference SQL (DuckDB) over the same tables -----------------------------

PARSED_TASK_LOG_SQL = r"""
SELECT file, line_no, log,
       strptime(split_part(line, ' ', 1) || ' ' || split_part(line, ' ', 2), '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMPTZ AS ts,
       split_part(line, ' ', 8) AS task_id,
       split_part(split_part(line, ' ', 8), '_', 2) || '_' || split_part(split_part(line, ' ', 8), '_', 3) AS application_id,
       CASE split_part(split_part(line, ' ', 8), '_', 4) WHEN 'm' THEN 'mapper' ELSE 'reducer' END AS task_type
FROM task_log
WHERE regexp_matches(split_part(line, ' ', 8), '^task_[0-9]+_[0-9]+_[mr]_[0-9]+$')
  AND try_strptime(split_part(line, ' ', 1) || ' ' || split_part(line, ' ', 2), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL
"""

TASK_DURATIONS_SQL = f"""
SELECT task_id, application_id, task_type, start_ts, end_ts,
       (epoch_ms(end_ts) - epoch_ms(start_ts))::BIGINT AS duration_ms
FROM (SELECT task_id, application_id, task_type,
             max(ts) FILTER (WHERE log = 'start') AS start_ts, max(ts) FILTER (WHERE log = 'end') AS end_ts
      FROM ({PARSED_TASK_LOG_SQL}) p GROUP BY 1, 2, 3)
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
"""

LATEST_START_PER_TASK_SQL = f"""
SELECT task_id, max(ts) AS start_ts, count(*)::BIGINT AS start_lines
FROM ({PARSED_TASK_LOG_SQL}) p WHERE log = 'start' GROUP BY 1
"""

MATCHED_END_LINES_SQL = f"""
WITH p AS ({PARSED_TASK_LOG_SQL})
SELECT file, line_no, task_id, ts FROM p
WHERE log = 'end' AND task_id IN (SELECT task_id FROM p WHERE log = 'start')
"""

ORPHAN_END_TASKS_SQL = f"""
WITH p AS ({PARSED_TASK_LOG_SQL})
SELECT task_id, application_id, count(*)::BIGINT AS end_lines, max(ts) AS last_end_ts FROM p
WHERE log = 'end' AND task_id NOT IN (SELECT task_id FROM p WHERE log = 'start')
GROUP BY 1, 2
"""

TASK_RECONCILE_COUNTS_SQL = f"""
WITH t AS (SELECT application_id, task_id, bool_or(log = 'start') AS s, bool_or(log = 'end') AS e
           FROM ({PARSED_TASK_LOG_SQL}) p GROUP BY 1, 2)
SELECT application_id, count(*) FILTER (WHERE s)::BIGINT AS started,
       count(*) FILTER (WHERE s AND e)::BIGINT AS matched,
       count(*) FILTER (WHERE e AND NOT s)::BIGINT AS orphan_ends,
       count(*) FILTER (WHERE s AND NOT e)::BIGINT AS unfinished
FROM t GROUP BY 1
"""

APPLICATION_RUN_SPAN_SQL = f"""
SELECT application_id, min(ts) FILTER (WHERE log = 'start') AS first_start,
       max(ts) FILTER (WHERE log = 'end') AS last_end,
       (epoch_ms(max(ts) FILTER (WHERE log = 'end')) - epoch_ms(min(ts) FILTER (WHERE log = 'start')))::BIGINT AS span_ms,
       count(DISTINCT task_id) FILTER (WHERE log = 'start' AND task_type = 'mapper')::BIGINT AS mappers,
       count(DISTINCT task_id) FILTER (WHERE log = 'start' AND task_type = 'reducer')::BIGINT AS reducers
FROM ({PARSED_TASK_LOG_SQL}) p GROUP BY 1
HAVING count(*) FILTER (WHERE log = 'start') > 0 AND count(*) FILTER (WHERE log = 'end') > 0
"""

TASK_DURATION_REPORT_SQL = f"""
WITH t AS (SELECT application_id, task_type, task_id,
                  max(ts) FILTER (WHERE log = 'start') AS s, max(ts) FILTER (WHERE log = 'end') AS e
           FROM ({PARSED_TASK_LOG_SQL}) p GROUP BY 1, 2, 3),
d AS (SELECT *, (epoch_ms(e) - epoch_ms(s))::BIGINT AS ms FROM t)
SELECT application_id, task_type,
       count(s)::BIGINT AS started,
       count(ms)::BIGINT AS matched,
       count(*) FILTER (WHERE s IS NULL AND e IS NOT NULL)::BIGINT AS orphan_ends,
       min(ms) AS min_ms, arg_min(task_id, (ms, task_id)) FILTER (WHERE ms IS NOT NULL) AS min_task,
       max(ms) AS max_ms, arg_min(task_id, (-ms, task_id)) FILTER (WHERE ms IS NOT NULL) AS max_task,
       avg(ms) AS mean_ms
FROM d GROUP BY 1, 2 HAVING count(ms) > 0
"""

STRAGGLER_TASKS_SQL = f"""
WITH d AS (SELECT *, median(duration_ms) OVER (PARTITION BY application_id, task_type) AS median_ms
           FROM ({TASK_DURATIONS_SQL}) t WHERE duration_ms >= 0)
SELECT task_id, application_id, task_type, duration_ms, median_ms FROM d WHERE duration_ms > 3 * median_ms
"""

RUNNING_TASKS_PER_MINUTE_SQL = f"""
WITH d AS (SELECT application_id, task_type, floor(epoch_ms(start_ts) / 60000)::BIGINT AS lo,
                  floor(epoch_ms(end_ts) / 60000)::BIGINT AS hi
           FROM ({TASK_DURATIONS_SQL}) t WHERE end_ts >= start_ts),
m AS (SELECT application_id, unnest(range(min(lo), max(hi) + 1)) AS minute FROM d GROUP BY 1)
SELECT m.application_id, to_timestamp(minute * 60) AS minute_start,
       count(*) FILTER (WHERE task_type = 'mapper')::BIGINT AS mappers,
       count(*) FILTER (WHERE task_type = 'reducer')::BIGINT AS reducers
FROM m LEFT JOIN d ON d.application_id = m.application_id AND minute BETWEEN lo AND hi
GROUP BY 1, 2
"""

TASK_DURATION_HISTOGRAM_SQL = f"""
SELECT application_id, task_type, (floor(duration_ms / 1000) * 1000)::BIGINT AS bucket_start_ms,
       count(*)::BIGINT AS tasks
FROM ({TASK_DURATIONS_SQL}) d GROUP BY 1, 2, 3
"""
