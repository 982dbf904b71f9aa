import math

from pyspark.sql import functions as F

from streamlens.plans import logs, streams
from streamlens.session import new_work_dir
from streamlens.sources.tables import SCHEMAS, read_table
from streamlens.streaming import replay
from streamlens.streaming.summaries import HashtagHours, RunHistory
from tests.oracle import duck_rows

TAG_HOURS_SQL = r"""
SELECT ts_ms // 3600000 AS hour, tag, count(*) AS cnt
FROM (SELECT ts_ms, unnest(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1)) AS tag FROM tweets) GROUP BY ALL
"""


def near(value, durations, q):
    """Whether ``value`` is one of the sorted durations with about the rank of quantile q."""
    n, want = len(durations), math.ceil(q * len(durations))
    ranks = [i + 1 for i, d in enumerate(durations) if d == value]
    slack = max(1, 0.01 * n)
    return bool(ranks) and ranks[0] - slack <= want <= ranks[-1] + slack


def check_runs(rows, durations):
    tasks = [r for r in durations if r.duration_ms >= 0]
    ends = {}
    for r in tasks:
        ends[r.application_id] = max(ends.get(r.application_id, r.end_ts), r.end_ts)
    got = {(r.application_id, r.task_type): r for r in rows}
    assert len(got) == len(rows) and set(got) == {(r.application_id, r.task_type) for r in tasks}
    for (run, kind), r in got.items():
        own = sorted(t.duration_ms for t in tasks if (t.application_id, t.task_type) == (run, kind))
        past = sorted(t.duration_ms for t in tasks if t.task_type == kind
                      and (ends[t.application_id], t.application_id) < (ends[run], run))
        assert (r.tasks, r.past_tasks) == (len(own), len(past))
        assert near(r.p50, own, 0.5) and near(r.p90, own, 0.9)
        if past:
            assert near(r.past_p50, past, 0.5) and near(r.past_p90, past, 0.9)
        else:
            assert r.past_p50 is None and r.past_p90 is None


def test_runs_against_all_earlier_runs(spark, sf):
    check_runs(streams.run_against_history(spark, sf).collect(), logs.task_durations(spark, sf).collect())


def log_lines(spark, tasks):
    """Made-up start and end lines of (application, kind, task, start second, end second)."""
    rows = []
    for app, kind, task, start, end in tasks:
        for log, second in (("start", start), ("end", end)):
            stamp = f"2023-01-{1 + second // 86400:02d} {second // 3600 % 24:02d}:{second // 60 % 60:02d}:{second % 60:02d},000"
            rows.append((log, log, len(rows), f"{stamp} a b c d e task_1_{app}_{kind}_{task} x"))
    return spark.createDataFrame(rows, SCHEMAS["task_log"])


def test_lines_of_a_run_may_come_in_any_batches(spark):
    tasks = [(app, kind, n, app * 40000 + n, app * 40000 + 2 * n + app) for app in range(6) for kind in "mr" for n in range(5)]
    tasks += [(6, "m", 1, 500, 400)]  # ends before it starts
    lines = log_lines(spark, tasks)
    work = new_work_dir(spark, "test_runs")
    # Ends first, then starts; the job is restarted in between and afterwards.
    for log in ("end", "start", None):
        if log:
            lines.where(F.col("log") == log).repartition(5).write.mode("append").parquet(f"{work}/in")
        history = RunHistory(spark, f"{work}/out")
        history.run(replay.watch(spark, f"{work}/in", SCHEMAS["task_log"]), f"{work}/checkpoint")
    check_runs(history.judged().collect(), logs.durations(logs.parse(lines)).collect())


def check_days(rows, counts):
    got = {}
    for end, tag, estimate, total in rows:
        got.setdefault(end, {})[tag] = (estimate, total)
    hours = sorted({h for h, _, _ in counts})
    ends = range(hours[0] + 1, hours[-1] + 2)
    for end in ends:
        day = {}
        for hour, tag, n in counts:
            if end - 24 <= hour < end:
                day[tag] = day.get(tag, 0) + n
        total, found = sum(day.values()), got.pop(end, {})
        assert {t for t, n in day.items() if n >= 0.01 * total} <= set(found)
        for tag, (estimate, reported) in found.items():
            assert reported == total and day[tag] >= 0.005 * total and abs(estimate - day[tag]) <= 0.005 * total
    assert not got


def by_hour(days):
    return [tuple(r) for r in days.select((F.unix_micros("window_end") / 3600000000).cast("long"),
                                          "tag", "est_cnt", "total").collect()]


def test_hashtags_of_each_last_day(spark, sf):
    check_days(by_hour(streams.trending_hashtags_last_day(spark, sf)), duck_rows(TAG_HOURS_SQL, sf))


def test_late_posts_count_in_their_hour(spark):
    # Made-up posts: more tags than a sketch follows, a gap of two days, and each hour spread over all batches.
    posts = spark.range(60000).select(
        F.col("id").cast("string").alias("tweet_id"),
        ((F.col("id") % 30 + F.when(F.col("id") % 7 == 0, 80).otherwise(0)) * 3600000).alias("ts_ms"),
        F.lit(1).cast("long").alias("user_id"),
        F.concat(F.lit("#Rare"), "id", F.lit(" #top"), F.col("id") % 40).alias("text"))
    for field in SCHEMAS["tweets"]:
        if field.name not in posts.columns:
            posts = posts.withColumn(field.name, F.lit(None).cast(field.dataType))
    work = new_work_dir(spark, "test_tag_hours")
    posts.select(*SCHEMAS["tweets"].names).repartition(3).write.parquet(f"{work}/tweets.parquet")
    hours = HashtagHours(spark, f"{work}/hours")
    for _ in range(2):
        hours.run(replay.watch(spark, f"{work}/tweets.parquet", SCHEMAS["tweets"]), f"{work}/checkpoint")
    check_days(by_hour(hours.last_day()), duck_rows(TAG_HOURS_SQL.replace("FROM tweets", f"FROM '{work.removeprefix('file:')}/tweets.parquet/*.parquet'"), work))
