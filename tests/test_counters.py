from pyspark.sql import functions as F

from streamlens.operators import windows
from streamlens.plans import counters, sensors
from tests.oracle import assert_same, duck_rows, normalize, spark_rows


def test_sliding_value_sums_matches_sql(spark, sf):
    assert_same(counters.sliding_value_sums(spark, sf), counters.SLIDING_VALUE_SUMS_SQL, sf)


def test_sliding_key_counts_matches_sql(spark, sf):
    assert_same(counters.sliding_key_counts(spark, sf), counters.SLIDING_KEY_COUNTS_SQL, sf)


def test_rewindowed_keys_matches_sql(spark, sf):
    assert_same(counters.rewindowed_active_keys(spark, sf), counters.REWINDOWED_ACTIVE_KEYS_SQL, sf)


def test_running_average_matches_sql(spark, sf):
    assert_same(counters.running_average_per_key(spark, sf), counters.RUNNING_AVERAGE_PER_KEY_SQL, sf)


def test_count_windows_match_sql(spark, sf):
    assert_same(counters.count_window_sums(spark, sf), counters.COUNT_WINDOW_SUMS_SQL, sf)
    assert_same(counters.count_window_sums_per_key(spark, sf),
                counters.COUNT_WINDOW_SUMS_PER_KEY_SQL, sf)


def test_click_stats_matches_sql(spark, sf):
    assert_same(counters.click_window_stats(spark, sf), counters.CLICK_WINDOW_STATS_SQL, sf)


def test_count_window_fixture_small_blocks(spark):
    df = spark.range(1, 26).select(F.col("id").alias("seq"), F.col("id").cast("int").alias("value"))
    out = windows.count_window_sum(df, "seq", 10, "value", block=4)
    assert sorted((r.grp, r.total) for r in out.collect()) == [(0, 55), (1, 155)]


def test_running_avg_truncates_toward_zero_across_blocks(spark):
    rows = [(1, 0, 1), (2, 0, 2), (3, 0, 6), (4, 1, -3), (5, 1, -4), (6, 1, None),
            (7, 2, 2147483647), (8, 2, 2147483647)]
    df = spark.createDataFrame(rows, "seq long, key int, value int")
    out = {r.seq: r.running_avg for r in windows.running_avg(df, "seq", "value", ["key"], block=2).collect()}
    assert out == {1: 1, 2: 1, 3: 3, 4: -3, 5: -3, 6: -3, 7: 2147483647, 8: 2147483647}


def test_rewindow_fixture(spark):
    df = spark.createDataFrame([("x", 101), ("y", 125)], "key string, t int") \
        .withColumn("ts", F.timestamp_seconds("t"))
    sl = windows.sliding_sum(df, "ts", "60 seconds", "10 seconds", keys=["key"], out="cnt")
    got = {int(r.window_start.timestamp()): r.keys for r in windows.rewindow_keys(sl, "30 seconds").collect()}
    assert got[90] == ["x"] and got[120] == ["x", "y"] and got[150] == ["x", "y"]


def test_late_report_consistent_with_sql(spark, sf):
    got = {(r.table_name, r.delay_s): (r.rows, r.late_rows, r.max_lag_ms)
           for r in sensors.event_time_late_report(spark, sf).collect()}
    rows = duck_rows("""
        WITH s AS (SELECT ts_ms * 1000 AS t, max(ts_ms * 1000) OVER (ORDER BY arrived_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS w
                   FROM sensor_readings)
        SELECT d, count(*), count(*) FILTER (WHERE t < w - d * 1000000)
        FROM s, (VALUES (0), (5), (60), (600)) v(d) GROUP BY d""", sf)
    for d, n, late_n in rows:
        assert got[("sensor_readings", d)][:2] == (n, late_n)
    assert len(got) == 12
