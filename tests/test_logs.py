from streamlens.plans import logs
from tests.oracle import assert_same


def test_parsed_matches_sql(spark, sf):
    assert_same(logs.parsed_task_log(spark, sf), logs.PARSED_TASK_LOG_SQL, sf)


def test_durations_match_sql(spark, sf):
    assert_same(logs.task_durations(spark, sf), logs.TASK_DURATIONS_SQL, sf)


def test_latest_starts_match_sql(spark, sf):
    assert_same(logs.latest_start_per_task(spark, sf), logs.LATEST_START_PER_TASK_SQL, sf)


def test_matched_and_orphans_match_sql(spark, sf):
    assert_same(logs.matched_end_lines(spark, sf), logs.MATCHED_END_LINES_SQL, sf)
    assert_same(logs.orphan_end_tasks(spark, sf), logs.ORPHAN_END_TASKS_SQL, sf)


def test_reconcile_and_spans_match_sql(spark, sf):
    assert_same(logs.task_reconcile_counts(spark, sf), logs.TASK_RECONCILE_COUNTS_SQL, sf)
    assert_same(logs.application_run_span(spark, sf), logs.APPLICATION_RUN_SPAN_SQL, sf)


def test_report_matches_sql(spark, sf):
    assert_same(logs.task_duration_report(spark, sf), logs.TASK_DURATION_REPORT_SQL, sf)


def _line(t, task, frm="RUNNING", to="SUCCEEDED"):
    return f"2024-01-01 {t} INFO [Central event dispatcher] app.sched.TaskKeeper: {task} Task Transitioned from {frm} to {to}"


def test_histogram_matches_sql(spark, sf):
    assert_same(logs.task_duration_histogram(spark, sf), logs.TASK_DURATION_HISTOGRAM_SQL, sf)


def test_stragglers_match_sql(spark, sf):
    assert_same(logs.straggler_tasks(spark, sf), logs.STRAGGLER_TASKS_SQL, sf)


def test_running_tasks_match_sql(spark, sf):
    assert_same(logs.running_tasks_per_minute(spark, sf), logs.RUNNING_TASKS_PER_MINUTE_SQL, sf)


def test_straggler_median_and_minutes(spark):
    rows = [(f"t{ms}", "1_1", "mapper", ms) for ms in (10, 20, 30, 100)] + [("back", "1_1", "mapper", -5)]
    durs = spark.createDataFrame(rows, "task_id string, application_id string, task_type string, duration_ms long")
    assert [(r.task_id, r.median_ms) for r in logs.stragglers(durs).collect()] == [("t100", 25.0)]
    times = spark.sql("""SELECT 'a' AS application_id, 'mapper' AS task_type, timestamp'2024-01-01 10:00:59' AS start_ts,
                                timestamp'2024-01-01 10:02:00' AS end_ts
                         UNION ALL SELECT 'a', 'reducer', timestamp'2024-01-01 10:04:00', timestamp'2024-01-01 10:04:00'""")
    got = [(r.minute_start.minute, r.mappers, r.reducers)
           for r in logs.running_per_minute(times).orderBy("minute_start").collect()]
    assert got == [(0, 1, 0), (1, 1, 0), (2, 1, 0), (3, 0, 0), (4, 0, 1)]


def test_log_times_are_utc_in_every_session(spark):
    df = spark.createDataFrame([("s", "start", 1, _line("02:30:00,250", "task_1_0001_m_000001"))],
                               "file string, log string, line_no long, line string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert logs.parse(df).selectExpr("unix_millis(ts)").first()[0] == 1704076200250
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
