"""Streams with the exact late rule give the same rows however they are cut."""

import pytest
from pyspark.sql import functions as F

from streamlens.plans import streams
from streamlens.session import new_work_dir
from streamlens.sources.tables import read_table
from streamlens.streaming import replay
from streamlens.streaming.arrival import SignalFunnel
from tests.oracle import assert_same

JOBS = {
    "trending_top_k_tags_stream": streams.TRENDING_TOP_K_TAGS_STREAM_SQL,
    "sensor_window_average_stream": streams.SENSOR_WINDOW_AVERAGE_STREAM_SQL,
    "click_window_stats_stream": streams.CLICK_WINDOW_STATS_STREAM_SQL,
    "signal_funnel_hourly": streams.SIGNAL_FUNNEL_HOURLY_SQL,
}


@pytest.mark.parametrize("name", JOBS)
def test_one_batch_matches_sql(spark, sf, name):
    assert_same(getattr(streams, name)(spark, sf), JOBS[name], sf)


@pytest.mark.parametrize("cuts", [5, 50])
def test_cuts_and_a_restart_change_nothing(spark, tiny, cuts):
    table = read_table(spark, tiny, "click_counts")
    work = new_work_dir(spark, "t_cuts")
    job = streams.click_stats_job()
    clicks = lambda: replay.watch(spark, f"{work}/in", table.schema).withColumn("ts", streams.as_utc("ts"))
    replay.write_slices(table.where("arrived_at < timestamp'2025-06-02 12:00:00'"), "arrived_at", f"{work}/in", cuts // 2)
    job.run(clicks(), f"{work}/out", f"{work}/checkpoint")
    replay.write_slices(table.where("arrived_at >= timestamp'2025-06-02 12:00:00'"), "arrived_at", f"{work}/in", cuts - cuts // 2)
    job.run(clicks(), f"{work}/out", f"{work}/checkpoint")
    assert_same(job.finished(spark, f"{work}/out"), JOBS["click_window_stats_stream"], tiny)


def test_funnel_of_several_batches(spark, tiny):
    table = read_table(spark, tiny, "signal_events")
    work = new_work_dir(spark, "t_funnel")
    replay.write_slices(table, "arrived_at", f"{work}/in", 4)
    job = SignalFunnel()
    job.run(replay.watch(spark, f"{work}/in", table.schema), f"{work}/out", f"{work}/checkpoint")
    assert_same(job.finished(spark, f"{work}/out"), JOBS["signal_funnel_hourly"], tiny)


def test_rows_of_one_instant_in_two_batches(spark):
    # Clicks made up for the test: event second, tally, arrival second. The second batch starts with rows
    # that arrived together with the last one of the first batch, so that one does not make them late.
    batches = [[(0, 1, 0), (4, 3, 1), (100, 5, 2)], [(3, 8, 2), (99, 1, 2), (3, 100, 3)], []]
    work = new_work_dir(spark, "t_instant")
    schema = "ts timestamp, cnt int, arrived_at timestamp"
    for rows in batches:
        frame = spark.createDataFrame(rows, "ts long, cnt int, arrived_at long")
        frame.select(*(F.col(c).cast("timestamp") if c != "cnt" else "cnt" for c in frame.columns)) \
             .coalesce(1).write.mode("append").parquet(f"{work}/in")
    job = streams.click_stats_job()
    job.run(replay.watch(spark, f"{work}/in", schema), f"{work}/out", f"{work}/checkpoint")
    found = job.finished(spark, f"{work}/out").select(F.unix_seconds("window_start"), "avg_cnt", "cnt_count")
    assert set(map(tuple, found.collect())) == {(0, 4, 3)}
    assert job.late_rows(spark, f"{work}/out") == 1
