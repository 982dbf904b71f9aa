import math

from pyspark.sql import Observation
from pyspark.sql import functions as F

from streamlens.plans import sensors
from streamlens.session import new_work_dir
from streamlens.sources.tables import read_table
from tests.oracle import assert_same, duck_rows, normalize, spark_rows


def test_celsius_matches_sql(spark, sf):
    assert_same(sensors.celsius_readings(spark, sf), sensors.CELSIUS_READINGS_SQL, sf)


def test_hourly_average_matches_sql(spark, sf):
    assert_same(sensors.sensor_hourly_average(spark, sf), sensors.SENSOR_HOURLY_AVERAGE_SQL, sf)


def test_dedup_matches_sql(spark, sf):
    assert_same(sensors.deduplicated_sensor_readings(spark, sf),
                sensors.DEDUPLICATED_SENSOR_READINGS_SQL, sf)


def test_window_average_matches_sql(spark, sf):
    assert_same(sensors.sensor_window_average(spark, sf), sensors.SENSOR_WINDOW_AVERAGE_SQL, sf)


def test_late_readings_matches_sql(spark, sf):
    assert_same(sensors.late_sensor_readings(spark, sf), sensors.LATE_SENSOR_READINGS_SQL, sf)


def test_rendered_lines_matches_sql(spark, sf):
    assert_same(sensors.rendered_sensor_lines(spark, sf), sensors.RENDERED_SENSOR_LINES_SQL, sf)


def test_window_average_example_and_late_count(spark):
    rows = [("s1", 0, 32.0, 1), ("s1", 999, 212.0, 2), ("s1", 1000, 50.0, 3),
            ("s2", 500, -40.0, 4), ("s1", 20_000, 50.0, 5), ("s1", 100, 99.0, 6)]
    df = spark.createDataFrame(rows, "sensor_id string, ts_ms bigint, temperature double, a int") \
        .withColumn("arrived_at", F.timestamp_seconds("a")).drop("a")
    obs = Observation("late")
    got = {(r.sensor_id, int(r.window_end.timestamp() * 1000)): r.avg_celsius
           for r in sensors.window_averages(df, observation=obs).collect()}
    assert got == {("s1", 1000): 50.0, ("s1", 2000): 10.0, ("s2", 1000): -40.0, ("s1", 21000): 10.0}
    assert obs.get["late_dropped"] == 1


def test_quantiles_within_rank_error(spark, sf):
    got = sensors.approx_sensor_hourly_quantiles(spark, sf).collect()
    exact = duck_rows("""
        SELECT sensor_id, to_timestamp((floor(ts_ms / 3600000) * 3600)::BIGINT) AS ws,
               list((temperature - 32) * 5 / 9 ORDER BY (temperature - 32) * 5 / 9) AS vals
        FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY 1, 2""", sf)
    lists = {(s, w.timestamp()): v for s, w, v in exact}
    assert len(got) == len(lists)
    for r in got:
        vals = lists[(r.sensor_id, r.window_start.timestamp())]
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_render_double_matches_shortest_repr(spark):
    from streamlens.functions.text import render_double
    vals = [65.0, 71.438, -40.0, 0.0005, 0.00012, 1e-05, 1.5e-07, 12345678.0, 123456789.125,
            1e16, 1.5e16, 0.019, 169.858, 0.1, 1e-4, 9999999.0, 1e7, -0.00075]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    got = [r[0] for r in df.select(render_double("v")).collect()]
    assert got == [repr(v) for v in vals] + ["null"]


def test_late_readings_per_sensor_matches_sql(spark, sf):
    assert_same(sensors.late_readings_per_sensor(spark, sf), sensors.LATE_READINGS_PER_SENSOR_SQL, sf)


def test_silences_match_sql(spark, sf):
    assert_same(sensors.sensor_silences(spark, sf), sensors.SENSOR_SILENCES_SQL, sf)


def test_silences_at_the_limit(spark):
    rows = [("a", 0), ("a", 119_999), ("a", 239_999), ("a", 239_999), ("b", 1), ("b", 120_000), ("c", 300_000)]
    df = spark.createDataFrame(rows, "sensor_id string, ts_ms long")
    got = sorted((r.sensor_id, r.silent_ms, r.resumed_at is None) for r in sensors.silences(df).collect())
    assert got == [("a", 120_000, False), ("b", 180_000, True)]


def test_window_corrections_match_sql(spark, sf):
    assert_same(sensors.sensor_window_corrections(spark, sf), sensors.SENSOR_WINDOW_CORRECTIONS_SQL, sf)


def test_repaired_averages_hold_all_readings(spark, tiny):
    readings = read_table(spark, tiny, "sensor_readings")
    averages = sensors.StoredAverages(spark, f"{new_work_dir(spark, 'test_repair')}/averages")
    averages.publish(readings)
    for _ in range(2):
        averages.repair(sensors.window_corrections(readings))
        every = readings.where("temperature IS NOT NULL").groupBy(
            "sensor_id", F.timestamp_millis(F.expr("(ts_ms div 1000 + 1) * 1000")).alias("window_end")).agg(
                F.avg(sensors.to_celsius("temperature")))
        assert normalize(spark_rows(averages.read().where("avg_celsius IS NOT NULL"))) == normalize(spark_rows(every))
