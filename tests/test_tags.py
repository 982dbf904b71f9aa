from pyspark.sql import functions as F

from streamlens.plans import tags
from streamlens.sources.tables import spread
from tests.oracle import assert_same


def test_trending_top_k_matches_sql(spark, sf):
    assert_same(tags.trending_top_k_tags(spark, sf), tags.TRENDING_TOP_K_TAGS_SQL, sf)


def test_trending_frequencies_matches_sql(spark, sf):
    assert_same(tags.trending_tag_frequencies(spark, sf), tags.TRENDING_TAG_FREQUENCIES_SQL, sf)


def test_rendered_frequencies_matches_sql(spark, sf):
    assert_same(tags.rendered_tag_frequencies(spark, sf), tags.RENDERED_TAG_FREQUENCIES_SQL, sf)


def test_tumbling_counts_matches_sql(spark, sf):
    assert_same(tags.tumbling_tag_counts(spark, sf), tags.TUMBLING_TAG_COUNTS_SQL, sf)


def test_hashtags_top_k_matches_sql(spark, sf):
    assert_same(tags.trending_hashtags_top_k(spark, sf), tags.TRENDING_HASHTAGS_TOP_K_SQL, sf)


def test_tags_by_location_matches_sql(spark, sf):
    assert_same(tags.trending_tags_by_location(spark, sf), tags.TRENDING_TAGS_BY_LOCATION_SQL, sf)


def test_hashtag_tokens_matches_sql(spark, sf):
    assert_same(tags.hashtag_tokens(spark, sf), tags.HASHTAG_TOKENS_SQL, sf)


def test_valid_hashtag_counts_matches_sql(spark, sf):
    assert_same(tags.valid_hashtag_counts_job(spark, sf), tags.VALID_HASHTAG_COUNTS_SQL, sf)


def test_per_tweet_term_counts_matches_sql(spark, sf):
    assert_same(tags.per_tweet_term_counts(spark, sf), tags.PER_TWEET_TERM_COUNTS_SQL, sf)


def test_per_post_counts_keep_no_table_of_tokens(spark, sf):
    for job in (tags.char_tokens, tags.per_tweet_term_counts):
        assert "Aggregate" not in job(spark, sf)._jdf.queryExecution().executedPlan().toString()


def test_rows_are_spread_evenly_without_a_sort(spark):
    rows = spark.range(0, 4000, 1, 1).select(F.lit("same").alias("text"))
    dealt = spread(rows)
    slots = spark.sparkContext.defaultParallelism
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) == slots and max(sizes) < 2 * 4000 / slots
    assert dealt.columns == ["text"]
    assert "RoundRobin" not in dealt._jdf.queryExecution().executedPlan().toString()


def test_char_tokens_example(spark):
    df = spark.createDataFrame([("1", 0, "Ab a"), ("2", 0, ""), ("3", 0, None)],
                               "tweet_id string, ts_ms bigint, text string")
    got = sorted((r.tweet_id, r.token, r.cnt) for r in tags.per_post_counts(df, "chars", "token").collect())
    assert got == [("1", " ", 1), ("1", "a", 2), ("1", "b", 1), ("2", "", 1)]


def test_sliding_counts_fixture(spark):
    # Posts at 105 s, 115 s and 165 s; 60 s windows sliding by 10 s; k = 2.
    df = spark.createDataFrame([("1", 105_000, "a b a"), ("2", 115_000, "b c b"), ("3", 165_000, "c")],
                               "tweet_id string, ts_ms bigint, text string")
    top = tags.top_k_words(df, k=2)
    rows = {(r.window_start.timestamp(), r.rnk): (r.tag, r.cnt) for r in top.collect()}
    assert len(rows) == 19
    assert rows[(50, 1)] == ("a", 2) and rows[(50, 2)] == ("b", 1)
    assert rows[(110, 1)] == ("b", 2) and rows[(110, 2)] == ("c", 2)
    assert rows[(160, 1)] == ("c", 1) and (160, 2) not in rows


def test_sliding_panes_equal_direct(spark, sf):
    from streamlens.operators import windows
    toks = tags.tokens(spark.read.parquet(f"{sf}/tweets.parquet"))
    a = windows.sliding_sum(toks, "ts", "60 seconds", "10 seconds", keys=["tag"], out="cnt", panes=False)
    b = windows.sliding_sum(toks, "ts", "60 seconds", "10 seconds", keys=["tag"], out="cnt", panes=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    total = toks.count()
    assert a.agg(F.sum("cnt")).first()[0] == 6 * total


def test_hourly_trend_matches_sql(spark, sf):
    assert_same(tags.hashtag_hourly_trend(spark, sf), tags.HASHTAG_HOURLY_TREND_SQL, sf)
