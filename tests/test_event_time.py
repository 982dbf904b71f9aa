from pyspark.sql import functions as F

from streamlens.plans import counters, sensors
from streamlens.session import new_work_dir
from streamlens.sources.tables import SCHEMAS, read_table
from streamlens.streaming import event_time as et
from streamlens.streaming import jobs, replay
from tests.oracle import normalize, spark_rows


def _run(spark, stream, work):
    et.start(stream, "parquet", f"{work}/ckpt", path=f"{work}/out")
    return spark.read.parquet(f"{work}/out")


def _replay(spark, base, name, order, work, drops=6):
    replay.write_slices(read_table(spark, base, name), order, f"{work}/in", drops)
    return replay.watch(spark, f"{work}/in", SCHEMAS[name])


def test_sensor_stream_keeps_closed_windows_of_batch(spark, tiny):
    # Replayed in event-time order nothing is late, so every window the stream
    # closes equals the batch average over all readings.
    work = new_work_dir(spark, "t_sensor")
    got = _run(spark, et.sensor_averages_stream(_replay(spark, tiny, "sensor_readings", "ts_ms", work)), work)
    src = read_table(spark, tiny, "sensor_readings")
    last = src.agg(F.max("ts_ms")).first()[0]
    want = (sensors.celsius(src).groupBy("sensor_id", F.window("ts", "1 second").alias("w"))
            .agg(F.avg("celsius").alias("avg_celsius"))
            .select("sensor_id", F.col("w.end").alias("window_end"), "avg_celsius")
            .where(F.unix_millis("window_end") <= F.lit(last - 5000)))
    assert normalize(spark_rows(got)) == normalize(spark_rows(want))


def test_click_stream_matches_batch_on_ordered_replay(spark, tiny):
    work = new_work_dir(spark, "t_click")
    got = _run(spark, et.click_stats_stream(_replay(spark, tiny, "click_counts", "ts", work)), work)
    src = read_table(spark, tiny, "click_counts").withColumn("ts", F.col("ts").cast("timestamp"))
    from streamlens.operators import windows
    last = src.agg(F.max("ts")).first()[0]
    want = windows.tumbling_int_stats(src, "ts", "5 seconds", "cnt").where(
        F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 3 SECONDS"))
    assert normalize(spark_rows(got)) == normalize(spark_rows(want))


def test_dedup_readings_stream(spark, tiny):
    work = new_work_dir(spark, "t_dedup")
    got = _run(spark, et.first_readings_stream(_replay(spark, tiny, "sensor_readings", "arrived_at", work),
                                               delay="1 day"), work)
    want = sensors.deduplicated_sensor_readings(spark, tiny)
    assert normalize(spark_rows(got.select("sensor_id", "ts_ms", "temperature"))) == \
        normalize(spark_rows(want.select("sensor_id", "ts_ms", "temperature")))


def test_absence_stream_waits_for_late_events(spark):
    # Events made up for the test, one micro-batch per list; the b at second 60
    # comes 25 minutes late, and the last events close the watermark.
    drops = [[(1, 0, "a"), (2, 1560, "a")], [(3, 60, "b")], [(4, 20_000, "x")], [(5, 20_001, "a")], [(6, 20_002, "b")]]
    work = new_work_dir(spark, "t_absence_late")
    for rows in drops:
        spark.createDataFrame(rows, "event_id long, t long, kind string").selectExpr(
            "event_id", "timestamp_seconds(t) AS ts", "1 AS source_id", "kind").coalesce(1) \
            .write.mode("append").parquet(f"{work}/in")
    schema = spark.read.parquet(f"{work}/in").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    got = _run(spark, et.absence_stream(stream), work)
    assert [r.event_id for r in got.collect()] == [2]


def test_click_times_do_not_depend_on_the_session_zone(spark, tiny):
    def stats():
        return sorted(counters.click_window_stats(spark, tiny).selectExpr(
            "unix_micros(window_start)", "cnt_count").toPandas().itertuples(index=False, name=None))
    want = stats()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert stats() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sliding_counts_stream_matches_batch_on_ordered_replay(spark, tiny):
    work = new_work_dir(spark, "t_sliding")
    got = _run(spark, et.sliding_counts_stream(_replay(spark, tiny, "int_events", "ts", work)), work)
    src = read_table(spark, tiny, "int_events")
    last = src.agg(F.max("ts")).first()[0]
    want = counters.sliding_value_sums_of(src).select("window_start", "window_end", "key",
                                                      F.col("events").alias("cnt")) \
        .where(F.col("window_end") <= F.lit(last))
    assert normalize(spark_rows(got)) == normalize(spark_rows(want))


def test_stream_equals_batch_rule_with_one_batch_per_arrival(spark):
    # Readings made up for the test: late ones, repeats and a null temperature.
    import random
    rnd = random.Random(7)
    rows, t = [], 0
    for arrival in range(40):
        t += rnd.randint(0, 3000)
        for _ in range(rnd.randint(1, 3)):
            ts = t - (rnd.randint(6000, 20000) if rnd.random() < 0.2 else rnd.randint(0, 1500))
            temp = None if rnd.random() < 0.05 else float(rnd.randint(0, 100))
            rows.append((f"s{rnd.randint(0, 2)}", ts, temp, arrival))
    # The last arrival closes every window, so the stream emits all of them.
    rows.append(("s0", t + 60_000, 50.0, 40))
    df = spark.createDataFrame(rows, "sensor_id string, ts_ms long, temperature double, a int") \
        .withColumn("arrived_at", F.timestamp_seconds("a")).drop("a")
    work = new_work_dir(spark, "t_exact")
    # Spark applies a new watermark one micro-batch late, so an empty drop
    # after each arrival lets the watermark catch up before the next one.
    for a in range(41):
        df.where(F.col("arrived_at") == F.timestamp_seconds(F.lit(a))).coalesce(1) \
            .write.mode("append").parquet(f"{work}/in")
        df.limit(0).coalesce(1).write.mode("append").parquet(f"{work}/in")
    from streamlens.streaming import replay as rp
    stream = rp.watch(spark, f"{work}/in", SCHEMAS["sensor_readings"])
    got = _run(spark, et.sensor_averages_stream(stream), work)
    want = sensors.window_averages(df).where(F.unix_millis("window_end") <= F.lit(t + 60_000 - 5000))
    assert normalize(spark_rows(got)) == normalize(spark_rows(want))


def _drops_per_arrival(spark, df, arrivals, folder):
    for a in range(arrivals):
        df.where(F.col("arrived_at") == F.timestamp_seconds(F.lit(a))).coalesce(1) \
            .write.mode("append").parquet(folder)
        df.limit(0).coalesce(1).write.mode("append").parquet(folder)


def test_click_stream_equals_batch_rule(spark):
    # Click tallies made up for the test, with late rows and null counts.
    import datetime as dt
    import random
    rnd = random.Random(11)
    rows, t = [], 0
    for arrival in range(20):
        t += rnd.randint(0, 4000)
        for _ in range(rnd.randint(1, 3)):
            ts = t - (rnd.randint(4000, 15000) if rnd.random() < 0.25 else rnd.randint(0, 1000))
            cnt = None if rnd.random() < 0.1 else rnd.randint(-1, 9)
            rows.append((cnt, dt.datetime(2025, 6, 2) + dt.timedelta(milliseconds=ts), arrival))
    rows.append((1, dt.datetime(2025, 6, 2) + dt.timedelta(milliseconds=t + 60_000), 20))
    df = spark.createDataFrame(rows, "cnt int, ts timestamp_ntz, a int") \
        .withColumn("arrived_at", F.timestamp_seconds("a")).drop("a")
    work = new_work_dir(spark, "t_click_exact")
    _drops_per_arrival(spark, df, 21, f"{work}/in")
    got = _run(spark, et.click_stats_stream(replay.watch(spark, f"{work}/in", SCHEMAS["click_counts"])), work)
    last = dt.datetime(2025, 6, 2) + dt.timedelta(milliseconds=t + 60_000 - 3000)
    want = counters.click_stats(df).where(F.col("window_end") <= F.lit(last).cast("timestamp"))
    assert normalize(spark_rows(got)) == normalize(spark_rows(want))


def test_sliding_key_stream_equals_batch_rule(spark):
    # Keyed events made up for the test, with late rows.
    import random
    rnd = random.Random(13)
    rows, t, seq = [], 0, 0
    for arrival in range(20):
        t += rnd.randint(0, 15000)
        for _ in range(rnd.randint(1, 3)):
            seq += 1
            ts = t - (rnd.randint(10000, 70000) if rnd.random() < 0.25 else 0)
            rows.append((seq, ts, rnd.randint(0, 2), 1, arrival))
    seq += 1
    rows.append((seq, t + 200_000, 0, 1, 20))
    df = spark.createDataFrame(rows, "seq long, t long, key int, value int, a int") \
        .withColumn("ts", F.timestamp_millis("t")).withColumn("arrived_at", F.timestamp_seconds("a")) \
        .select("seq", "ts", "key", "value", "arrived_at")
    work = new_work_dir(spark, "t_sliding_exact")
    _drops_per_arrival(spark, df, 21, f"{work}/in")
    got = _run(spark, et.sliding_counts_stream(replay.watch(spark, f"{work}/in", SCHEMAS["int_events"])), work)
    want = counters.sliding_counts_with_watermark(df).where(
        F.unix_millis("window_end") <= F.lit(t + 200_000))
    assert normalize(spark_rows(got)) == normalize(spark_rows(want))
