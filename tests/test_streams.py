import os
import uuid

from pyspark.sql import functions as F

from streamlens.plans import geo, graph, logs, streams, tags
from streamlens.session import new_work_dir
from streamlens.sources.tables import SCHEMAS, read_table
from streamlens.streaming import jobs, replay
from tests.oracle import assert_same, normalize, spark_rows


def _same(a, b):
    assert normalize(spark_rows(a)) == normalize(spark_rows(b))


def test_registered_append_and_count(spark, tiny):
    _same(streams.stream_append_to_table(spark, tiny), read_table(spark, tiny, "int_events"))
    n = read_table(spark, tiny, "text_records").count()
    assert [tuple(r) for r in streams.watched_table_row_count(spark, tiny).collect()] == [(n,)]


def test_task_durations_stream_equals_batch(spark, sf):
    _same(streams.task_durations_stream(spark, sf), logs.task_durations(spark, sf))


def test_components_stream_equals_batch(spark, tiny):
    _same(streams.connected_components_stream(spark, tiny), graph.connected_components(spark, tiny))


def test_dedup_stream_keeps_first_arrival(spark, sf):
    got = streams.deduplicated_tweets(spark, sf)
    src = read_table(spark, sf, "tweets")
    want = src.groupBy("tweet_id").agg(F.min("arrived_at").alias("arrived_at"))
    assert got.count() == want.count() == got.select("tweet_id").distinct().count()
    _same(got.select("tweet_id", "arrived_at"), want)


def test_running_average_stream_equals_batch(spark, tiny):
    from streamlens.plans import counters
    work = new_work_dir(spark, "test_avg")
    src = read_table(spark, tiny, "int_events")
    replay.write_slices(src, "seq", f"{work}/in", 4)
    stream = replay.watch(spark, f"{work}/in", SCHEMAS["int_events"])
    out = jobs.running_average_stream(stream)
    jobs.run_available(out.writeStream.format("parquet").option("path", f"{work}/out")
                       .option("checkpointLocation", f"{work}/ckpt"))
    _same(spark.read.parquet(f"{work}/out"), counters.running_average_per_key(spark, tiny))


def test_processing_time_counts_conserve_words(spark, tiny):
    got = streams.processing_time_word_count(spark, tiny).agg(F.sum("cnt")).first()[0]
    lines = read_table(spark, tiny, "text_lines")
    want = lines.select(F.explode(F.regexp_extract_all(F.lower("line"), F.lit("[a-z0-9_]+"), 0))).count()
    assert got == want


def test_late_rows_dropped_by_stream(spark):
    # Each bracket is one micro-batch: 10 s windows, 5 s watermark delay.
    from pyspark.sql.types import StructType, StructField, LongType, TimestampType
    schema = StructType([StructField("ts", TimestampType()), StructField("value", LongType())])
    for batches, want in (
            ([[(101, 1)], [(120, 1)], [(121, 1)], [(102, 100), (111, 10)], [(500, 0)]],
             {100: 1, 110: 10, 120: 2}),
            ([[(101, 1)], [(120, 1)], [(102, 100)], [(500, 0)]], {100: 101, 120: 1})):
        work = new_work_dir(spark, "test_late")
        for rows in batches:
            df = spark.createDataFrame(rows, "t long, value long").select(
                F.timestamp_seconds("t").alias("ts"), "value")
            df.coalesce(1).write.mode("append").parquet(f"{work}/in")
        stream = replay.watch(spark, f"{work}/in", schema)
        sums = jobs.windowed_sums(stream, "ts", "10 seconds", "5 seconds", "value")
        jobs.run_available(sums.writeStream.format("parquet").option("path", f"{work}/out")
                           .option("checkpointLocation", f"{work}/ckpt"))
        got = {int(r.window_start.timestamp()): r.total for r in spark.read.parquet(f"{work}/out").collect()}
        assert got == want


def test_closed_window_top_k_equals_batch(spark, tiny):
    work = new_work_dir(spark, "test_topk")
    src = read_table(spark, tiny, "tweets")
    replay.write_slices(src, "ts_ms", f"{work}/in", 4)
    stream = replay.watch(spark, f"{work}/in", SCHEMAS["tweets"])
    toks = stream.select(F.timestamp_millis("ts_ms").alias("ts"),
                         F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z0-9_]+"), 0)).alias("tag"))
    jobs.closed_window_top_k(toks, "ts", "60 seconds", "10 seconds", "0 seconds", "tag", 3,
                             f"{work}/out", f"{work}/ckpt")
    got = spark.read.parquet(f"{work}/out").drop("batch")
    # A stream holds back windows that have not closed at the end of input.
    last_end = src.agg(F.max("ts_ms")).first()[0]
    want = tags.trending_top_k_tags(spark, tiny).where(
        F.unix_millis("window_end") <= F.lit(last_end))
    _same(got, want)


def test_count_windows_stream_equals_batch(spark, tiny):
    from streamlens.plans import counters
    work = new_work_dir(spark, "test_cw")
    src = read_table(spark, tiny, "int_events")
    replay.write_slices(src, "seq", f"{work}/in", 4)
    out = jobs.count_windows_stream(replay.watch(spark, f"{work}/in", SCHEMAS["int_events"]))
    jobs.run_available(out.writeStream.format("parquet").option("path", f"{work}/out")
                       .option("checkpointLocation", f"{work}/ckpt"))
    _same(spark.read.parquet(f"{work}/out"), counters.count_window_sums_per_key(spark, tiny))


def test_window_lists_reach_callback_once(spark, tiny):
    work = new_work_dir(spark, "test_lists")
    src = read_table(spark, tiny, "tweets")
    replay.write_slices(src, "ts_ms", f"{work}/in", 3)
    stream = replay.watch(spark, f"{work}/in", SCHEMAS["tweets"])
    toks = stream.select(F.timestamp_millis("ts_ms").alias("ts"),
                         F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z0-9_]+"), 0)).alias("tag"))
    seen = spark.sparkContext.accumulator(0)

    def callback(batch_id, row):
        seen.add(row.cnt)

    jobs.window_lists_to_callback(toks, "ts", "60 seconds", "10 seconds", "0 seconds", callback,
                                  f"{work}/ckpt")
    last = src.agg(F.max("ts_ms")).first()[0]
    want = tags.sliding_token_counts(src).where(F.unix_millis("window_end") <= F.lit(last)) \
        .agg(F.sum("cnt")).first()[0]
    assert seen.value == want


def test_count_windows_stream_small_batches(spark):
    # Values made up for the test: nulls, a key spanning many micro-batches.
    work = new_work_dir(spark, "test_cw_small")
    from pyspark.sql.types import StructType, StructField, LongType, IntegerType
    schema = StructType([StructField("seq", LongType()), StructField("key", IntegerType()),
                         StructField("value", IntegerType())])
    rows = [(i, i % 2, None if i % 7 == 0 else i) for i in range(1, 58)]
    for lo in range(0, len(rows), 6):
        spark.createDataFrame(rows[lo:lo + 6], schema).coalesce(1).write.mode("append").parquet(f"{work}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    jobs.run_available(jobs.count_windows_stream(stream, size=4).writeStream.format("parquet")
                       .option("path", f"{work}/out").option("checkpointLocation", f"{work}/ckpt"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").select(
        "key", "grp", "first_seq", "last_seq", "total").collect())
    want = []
    for k in (0, 1):
        mine = [(s, v) for s, kk, v in rows if kk == k]
        for g in range(len(mine) // 4):
            part = mine[g * 4:(g + 1) * 4]
            vals = [v for _, v in part if v is not None]
            want.append((k, g, part[0][0], part[-1][0], sum(vals) if vals else None))
    assert got == sorted(want)


def _two_phase(spark, src, order, folder, run):
    """Feed half the drops, run, then the rest, and run again on the same checkpoint."""
    cut = src.agg(F.percentile_approx(replay.order_value(src, order), 0.5)).first()[0]
    ordered = replay.order_value(src, order)
    replay.write_slices(src.where(ordered < cut), order, folder, 2)
    run()
    replay.write_slices(src.where(ordered >= cut), order, folder, 2)
    run()
    run()


def test_dedup_restart_emits_no_id_twice(spark, tiny):
    work = new_work_dir(spark, "restart_dedup")
    src = read_table(spark, tiny, "tweets")

    def run():
        stream = replay.watch(spark, f"{work}/in", SCHEMAS["tweets"])
        jobs.first_copies_stream(stream, "tweet_id", "arrived_at", f"{work}/out", f"{work}/ckpt")

    _two_phase(spark, src, "arrived_at", f"{work}/in", run)
    got = spark.read.parquet(f"{work}/out")
    assert got.count() == got.select("tweet_id").distinct().count() == src.select("tweet_id").distinct().count()


def test_task_durations_restart(spark, tiny):
    work = new_work_dir(spark, "restart_tasks")
    src = read_table(spark, tiny, "task_log")

    def run():
        stream = replay.watch(spark, f"{work}/in", SCHEMAS["task_log"])
        jobs.task_durations_stream(stream, f"{work}/out", f"{work}/bad", f"{work}/ckpt")

    _two_phase(spark, src, "line_no", f"{work}/in", run)
    _same(jobs.current_task_durations(spark, f"{work}/out"), logs.task_durations(spark, tiny))


def test_live_cab_map_matches_sql_and_restarts(spark, tiny, sf):
    assert_same(streams.live_cab_map(spark, sf), geo.LIVE_CAB_MAP_SQL, sf)
    work = new_work_dir(spark, "restart_cabs")
    src = read_table(spark, tiny, "cab_pings")

    def run():
        stream = replay.watch(spark, f"{work}/in", SCHEMAS["cab_pings"])
        jobs.positions_stream(stream, f"{work}/out", f"{work}/ckpt")

    _two_phase(spark, src, "ts", f"{work}/in", run)
    _same(jobs.current_positions(spark, f"{work}/out"), geo.latest_cab_position(spark, tiny))


def test_running_average_restart_keeps_state(spark, tiny):
    from streamlens.plans import counters
    work = new_work_dir(spark, "restart_avg")

    def run():
        stream = replay.watch(spark, f"{work}/in", SCHEMAS["int_events"])
        jobs.run_available(jobs.running_average_stream(stream).writeStream.format("parquet")
                           .option("path", f"{work}/out").option("checkpointLocation", f"{work}/ckpt"))

    _two_phase(spark, read_table(spark, tiny, "int_events"), "seq", f"{work}/in", run)
    _same(spark.read.parquet(f"{work}/out"), counters.running_average_per_key(spark, tiny))


def test_components_restart_keeps_edge_state(spark, tiny):
    work = new_work_dir(spark, "restart_cc")
    src = read_table(spark, tiny, "edge_changes")

    def run():
        stream = replay.watch(spark, f"{work}/in", SCHEMAS["edge_changes"])
        jobs.components_stream(stream, f"{work}/state", f"{work}/labels", f"{work}/ckpt")

    _two_phase(spark, src, "ts", f"{work}/in", run)
    _same(jobs.current_components(spark, f"{work}/labels"), graph.connected_components(spark, tiny))
