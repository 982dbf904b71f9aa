"""Results do not depend on how input rows are partitioned; sliding windows
count every row size / slide times; hot keys are spread over blocks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamlens.operators import windows
from streamlens.plans import counters, tags
from tests.oracle import normalize, plan_text, spark_rows

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(parts=st.integers(1, 9))
def test_top_k_independent_of_partitioning(spark, tiny, parts):
    tweets = spark.read.parquet(f"{tiny}/tweets.parquet")
    a = tags.top_k_words(tweets.repartition(parts))
    b = tags.top_k_words(tweets.coalesce(1))
    assert normalize(spark_rows(a)) == normalize(spark_rows(b))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 500)), min_size=1, max_size=60),
       slide=st.sampled_from([5, 10, 20]), ratio=st.integers(1, 12))
def test_sliding_counts_every_row_size_over_slide_times(spark, rows, slide, ratio):
    df = spark.createDataFrame(rows, "k int, t long").withColumn("ts", F.timestamp_seconds("t"))
    out = windows.sliding_sum(df, "ts", f"{slide * ratio} seconds", f"{slide} seconds", keys=["k"],
                              out="cnt")
    assert out.agg(F.sum("cnt")).first()[0] == ratio * len(rows)


def test_running_average_window_is_partitioned_by_key_and_block(spark, tiny):
    import re
    df = counters.running_average_per_key(spark, tiny)
    plan = plan_text(df)
    # The window over input rows is partitioned by key and block, never by key alone.
    row_windows = re.findall(r"windowspecdefinition\(([^)]*__scan_order[^)]*)\)", plan)
    assert row_windows
    for spec in row_windows:
        assert re.match(r"key#\d+, __scan_block#\d+L, __scan_order", spec), spec
