"""Trending tags over posts: tokenizing, windowed counts, top-K and the
per-window frequency lists the tags job delivers.

Every function here takes DataFrames and returns a DataFrame; the
``(spark, base_dir)`` wrappers at the bottom read the stored tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions import text as tx
from streamlens.functions.hashing import hash_bucket
from streamlens.functions.time import from_epoch_ms
from streamlens.operators import joins, ranking, windows
from streamlens.sources.tables import read_table, spread

MINUTE, SLIDE = "60 seconds", "10 seconds"
# Rows of per-post counts that leave a task at once.
ROWS_PER_BATCH = 50_000


def tokens(tweets: DataFrame, mode: str = "words", name: str = "tag") -> DataFrame:
    """One row per token occurrence with the post's event time ``ts``."""
    return tweets.select(from_epoch_ms("ts_ms").alias("ts"),
                         F.explode(tx.tokenize("text", mode)).alias(name))


def sliding_token_counts(tweets: DataFrame, mode: str = "words", size: str = MINUTE,
                         slide: str = SLIDE, name: str = "tag") -> DataFrame:
    """Occurrences of each token per sliding window (long form)."""
    return windows.sliding_sum(tokens(tweets, mode, name), "ts", size, slide,
                               keys=[name], out="cnt")


def trending_frequencies(tweets: DataFrame, mode: str = "words", size: str = MINUTE,
                         slide: str = SLIDE) -> DataFrame:
    """Each window's full list of (tag, cnt), sorted by tag."""
    return windows.window_frequencies(sliding_token_counts(tweets, mode, size, slide))


def top_k_words(tweets: DataFrame, k: int = 3, size: str = MINUTE, slide: str = SLIDE,
                mode: str = "words") -> DataFrame:
    """The ``k`` most frequent tokens of each sliding window, ranked."""
    counts = sliding_token_counts(tweets, mode, size, slide)
    top = ranking.top_k_by_count(counts, k, ["window_start"])
    return top.select("window_start", "window_end", "rnk", "tag", "cnt")


def top_k_hashtags(tweets: DataFrame, allowed: DataFrame | None, k: int = 3,
                   size: str = MINUTE, slide: str = SLIDE) -> DataFrame:
    """Top ``k`` hashtags per sliding window, only tags in ``allowed``."""
    tags = tokens(tweets, "hashtags")
    if allowed is not None:
        tags = joins.keep_listed(tags, allowed, "tag")
    counts = windows.sliding_sum(tags, "ts", size, slide, keys=["tag"], out="cnt")
    top = ranking.top_k_by_count(counts, k, ["window_start"])
    return top.select("window_start", "window_end", "rnk", "tag", "cnt")


def top_k_hashtags_by_cell(tweets: DataFrame, k: int = 3, cell_km: float = 5.0,
                           size: str = MINUTE, slide: str = SLIDE) -> DataFrame:
    """Top ``k`` hashtags per sliding window and square location cell."""
    located = tweets.where(F.col("location.x").isNotNull() & F.col("location.y").isNotNull())
    tags = located.select(
        from_epoch_ms("ts_ms").alias("ts"),
        F.floor(F.col("location.x") / F.lit(cell_km)).cast("bigint").alias("cell_x"),
        F.floor(F.col("location.y") / F.lit(cell_km)).cast("bigint").alias("cell_y"),
        F.explode(tx.hashtags("text")).alias("tag"))
    counts = windows.sliding_sum(tags, "ts", size, slide, keys=["cell_x", "cell_y", "tag"],
                                 out="cnt")
    top = ranking.top_k_by_count(counts, k, ["window_start", "cell_x", "cell_y"])
    return top.select("window_start", "window_end", "cell_x", "cell_y", "rnk", "tag", "cnt")


def char_frequencies(tweets: DataFrame, size: str = MINUTE, slide: str = SLIDE) -> DataFrame:
    """Character counts per sliding window (the character tokenizer)."""
    counts = sliding_token_counts(tweets, "chars", size, slide, name="token")
    return counts.select("window_start", "window_end", "token", "cnt")


def tumbling_word_counts(tweets: DataFrame, size: str = MINUTE) -> DataFrame:
    """Occurrences of each word per tumbling window."""
    return windows.tumbling_count(tokens(tweets), "ts", size, keys=["tag"], out="cnt")


def per_post_counts(tweets: DataFrame, mode: str = "words", name: str = "tag") -> DataFrame:
    """For each post row, each distinct token with its count and the post's
    time; repeated rows stay separate. Posts are counted where they are read,
    a batch at a time, so no task holds more than one batch's tokens."""
    posts = spread(tweets.select("tweet_id", "ts_ms", "text"))
    schema = posts.select("tweet_id", "ts_ms").schema.add(name, "string").add("cnt", "long")

    def count(batches):
        for batch in batches:
            tokens = batch.column("tokens")
            sizes = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            found = tokens.flatten().dictionary_encode()
            n = max(len(found.dictionary), 1)
            # A number for each pair of post and token.
            pairs = np.repeat(np.arange(len(batch)), sizes) * n + found.indices.to_numpy(zero_copy_only=False)
            pairs, counts = np.unique(pairs, return_counts=True)
            for at in range(0, len(pairs), ROWS_PER_BATCH):
                part, cnt = pairs[at:at + ROWS_PER_BATCH], counts[at:at + ROWS_PER_BATCH]
                post = pa.array(part // n)
                yield pa.record_batch([batch.column("tweet_id").take(post), batch.column("ts_ms").take(post),
                                       found.dictionary.take(pa.array(part % n)), pa.array(cnt, pa.int64())],
                                      names=["tweet_id", "ts_ms", name, "cnt"])

    return posts.select("tweet_id", "ts_ms", tx.tokenize("text", mode).alias("tokens")).mapInArrow(count, schema)


def hashtag_occurrences(tweets: DataFrame) -> DataFrame:
    """One row per hashtag occurrence with its position among the post's tags."""
    return tweets.select("tweet_id", "ts_ms", "user_id",
                         F.posexplode(tx.hashtags("text")).alias("pos", "tag")
                         ).withColumn("pos", F.col("pos").cast("int"))


def valid_hashtag_counts(tweets: DataFrame, allowed: DataFrame, size: str = "1 hour") -> DataFrame:
    """Hourly counts of listed hashtags with the tag's category."""
    tags = tokens(tweets, "hashtags")
    lookup = joins.sized_broadcast(allowed.select("tag", "category"))
    counts = windows.tumbling_count(tags.join(lookup, "tag"), "ts", size,
                                    keys=["tag", "category"], out="cnt")
    return counts.select("window_start", "window_end", "tag", "category", "cnt")


def post_buckets(tweets: DataFrame, n: int = 10) -> DataFrame:
    """Bucket of each post by a hash of its id, to spread work evenly."""
    return tweets.select("tweet_id", hash_bucket("tweet_id", n).alias("bucket"))


def rendered_frequencies(lists: DataFrame) -> DataFrame:
    """Unroll frequency lists into text lines ``<tag,count>``."""
    flat = windows.unroll_frequencies(lists)
    return flat.select("window_start", "tag", tx.render_pair("tag", "cnt").alias("line"))


def heavy_hitters(tweets: DataFrame, size: str = "1 hour", share: float = 0.01) -> DataFrame:
    """Hashtags holding at least ``share`` of their window's hashtag
    occurrences, with their count.

    Counts per (window, tag) come from one partial-then-final aggregation
    (a hot tag is combined map-side); the window total is a second, tiny
    aggregate joined back on the window. The reported count is exact, which
    is within any error bound a sketch would allow.
    """
    tags = tokens(tweets, "hashtags")
    counts = windows.tumbling_count(tags, "ts", size, keys=["tag"], out="est_cnt")
    totals = counts.groupBy("window_start").agg(F.sum("est_cnt").alias("__n"))
    hot = counts.join(totals, "window_start").where(
        F.col("est_cnt") >= F.lit(share) * F.col("__n"))
    return hot.select("window_start", "window_end", "tag", "est_cnt")


def hourly_tag_trend(tweets: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per hashtag and hour with at least one use: the count, the count of
    the same tag in the hour before (0 if none) and the change, to spot tags
    that take off. The look-back is a window per tag over its hourly counts
    (one row per hour), so a hot tag adds hours, not rows."""
    counts = windows.tumbling_count(tokens(tweets, "hashtags"), "ts", size, keys=["tag"], out="cnt")
    w = Window.partitionBy("tag").orderBy("window_start")
    prev_start = F.lag("window_start").over(w)
    prev_cnt = F.lag("cnt").over(w)
    hour = F.expr(f"INTERVAL {size}")
    before = F.when(prev_start == F.col("window_start") - hour, prev_cnt).otherwise(F.lit(0))
    return counts.select("window_start", "window_end", "tag", "cnt",
                         before.cast("bigint").alias("prev_cnt")).withColumn(
        "change", F.col("cnt") - F.col("prev_cnt"))


# Sketch precision for distinct users: 2^14 registers, about 0.8% error, and
# exact in list mode for small counts.
HLL_LG_K = 14


def distinct_users_per_tag(tweets: DataFrame, size: str = "1 hour") -> DataFrame:
    """Sketched distinct users per hashtag and window (HLL, mergeable)."""
    tags = tweets.select(from_epoch_ms("ts_ms").alias("ts"), "user_id",
                         F.explode(tx.hashtags("text")).alias("tag"))
    est = F.round(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K))).cast("bigint")
    out = windows.window_agg(tags, "ts", size, [est.alias("est_users")], keys=["tag"])
    return out.select("window_start", "window_end", "tag", "est_users")


# -- jobs over stored tables -------------------------------------------------

def trending_tag_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending_frequencies(read_table(spark, base_dir, "tweets", spread_rows=True))


def trending_top_k_tags(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return top_k_words(read_table(spark, base_dir, "tweets", spread_rows=True), k)


def trending_hashtags_top_k(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return top_k_hashtags(read_table(spark, base_dir, "tweets", spread_rows=True),
                          read_table(spark, base_dir, "allowed_tags"), k)


def trending_tags_by_location(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return top_k_hashtags_by_cell(read_table(spark, base_dir, "tweets", spread_rows=True), k)


def trending_char_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return char_frequencies(read_table(spark, base_dir, "tweets", spread_rows=True))


def tumbling_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tumbling_word_counts(read_table(spark, base_dir, "tweets", spread_rows=True))


def char_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_post_counts(read_table(spark, base_dir, "tweets"), "chars", "token")


def per_tweet_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_post_counts(read_table(spark, base_dir, "tweets"), "words", "tag")


def hashtag_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_occurrences(read_table(spark, base_dir, "tweets", spread_rows=True))


def valid_hashtag_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_hashtag_counts(read_table(spark, base_dir, "tweets", spread_rows=True),
                                read_table(spark, base_dir, "allowed_tags"))


def tweet_hash_buckets(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return post_buckets(read_table(spark, base_dir, "tweets", spread_rows=True), n)


def rendered_tag_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rendered_frequencies(trending_tag_frequencies(spark, base_dir))


def hashtag_hourly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_tag_trend(read_table(spark, base_dir, "tweets", spread_rows=True))


def approx_heavy_hitter_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitters(read_table(spark, base_dir, "tweets", spread_rows=True))


def approx_distinct_users_per_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_users_per_tag(read_table(spark, base_dir, "tweets", spread_rows=True))


# Jobs over a folder of stored tables, for the command line.
JOBS = (
    "trending_tag_frequencies",
    "trending_top_k_tags",
    "trending_hashtags_top_k",
    "trending_tags_by_location",
    "trending_char_frequencies",
    "tumbling_tag_counts",
    "char_tokens",
    "per_tweet_term_counts",
    "hashtag_tokens",
    "valid_hashtag_counts_job",
    "tweet_hash_buckets",
    "rendered_tag_frequencies",
    "approx_heavy_hitter_tags",
    "approx_distinct_users_per_tag",
    "hashtag_hourly_trend",
)


# -- reference SQL (DuckDB) over the same tables -----------------------------

_WORDS_SQL = """
  SELECT ts_ms, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS tag FROM tweets
"""

_SLIDING_WORD_COUNTS_SQL = f"""
  SELECT to_timestamp((floor(ts_ms / 10000) * 10 - i * 10)::BIGINT) AS window_start,
         tag, count(*)::BIGINT AS cnt
  FROM ({_WORDS_SQL}) w, range(6) r(i)
  GROUP BY 1, 2
"""

TRENDING_TOP_K_TAGS_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       rnk::INTEGER AS rnk, tag, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, tag) AS rnk
      FROM ({_SLIDING_WORD_COUNTS_SQL}) c)
WHERE rnk <= 3
"""

TRENDING_TAG_FREQUENCIES_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       list({{'tag': tag, 'cnt': cnt}} ORDER BY tag) AS tags
FROM ({_SLIDING_WORD_COUNTS_SQL}) c
GROUP BY window_start
"""

RENDERED_TAG_FREQUENCIES_SQL = f"""
SELECT window_start, tag, '<' || tag || ',' || cnt::VARCHAR || '>' AS line
FROM ({_SLIDING_WORD_COUNTS_SQL}) c
"""

TUMBLING_TAG_COUNTS_SQL = f"""
SELECT to_timestamp((floor(ts_ms / 60000) * 60)::BIGINT) AS window_start,
       to_timestamp((floor(ts_ms / 60000) * 60 + 60)::BIGINT) AS window_end,
       tag, count(*)::BIGINT AS cnt
FROM ({_WORDS_SQL}) w
GROUP BY 1, 2, 3
"""

_HASHTAGS_SQL = r"""
  SELECT tweet_id, ts_ms, user_id, location,
         unnest(list_transform(regexp_extract_all(text, '#([\pL\pN_]+)', 1), lambda t: lower(t))) AS tag
  FROM tweets
"""

TRENDING_HASHTAGS_TOP_K_SQL = f"""
WITH h AS ({_HASHTAGS_SQL}),
c AS (
  SELECT to_timestamp((floor(ts_ms / 10000) * 10 - i * 10)::BIGINT) AS window_start,
         tag, count(*)::BIGINT AS cnt
  FROM h, range(6) r(i)
  WHERE tag IN (SELECT tag FROM allowed_tags)
  GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       rnk::INTEGER AS rnk, tag, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, tag) AS rnk
      FROM c)
WHERE rnk <= 3
"""

TRENDING_TAGS_BY_LOCATION_SQL = f"""
WITH h AS ({_HASHTAGS_SQL}),
c AS (
  SELECT to_timestamp((floor(ts_ms / 10000) * 10 - i * 10)::BIGINT) AS window_start,
         floor(location.x / 5)::BIGINT AS cell_x, floor(location.y / 5)::BIGINT AS cell_y,
         tag, count(*)::BIGINT AS cnt
  FROM h, range(6) r(i)
  WHERE location.x IS NOT NULL AND location.y IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, cell_x, cell_y,
       rnk::INTEGER AS rnk, tag, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, cell_x, cell_y
                                   ORDER BY cnt DESC, tag) AS rnk FROM c)
WHERE rnk <= 3
"""

HASHTAG_TOKENS_SQL = r"""
SELECT tweet_id, ts_ms, user_id, (p - 1)::INTEGER AS pos, lower(tags[p]) AS tag
FROM (SELECT *, regexp_extract_all(text, '#([\pL\pN_]+)', 1) AS tags FROM tweets) t,
     LATERAL (SELECT unnest(range(1, len(t.tags) + 1)) AS p)
"""

VALID_HASHTAG_COUNTS_SQL = f"""
WITH h AS ({_HASHTAGS_SQL})
SELECT to_timestamp((floor(ts_ms / 3600000) * 3600)::BIGINT) AS window_start,
       to_timestamp((floor(ts_ms / 3600000) * 3600 + 3600)::BIGINT) AS window_end,
       h.tag, a.category, count(*)::BIGINT AS cnt
FROM h JOIN allowed_tags a ON a.tag = h.tag
GROUP BY 1, 2, 3, 4
"""

PER_TWEET_TERM_COUNTS_SQL = """
SELECT tweet_id, ts_ms, tag, count(*)::BIGINT AS cnt
FROM (SELECT row_number() OVER () AS rid, tweet_id, ts_ms,
             unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS tag FROM tweets)
GROUP BY rid, tweet_id, ts_ms, tag
"""

HASHTAG_HOURLY_TREND_SQL = f"""
WITH c AS (
  SELECT to_timestamp((floor(ts_ms / 3600000) * 3600)::BIGINT) AS window_start, tag, count(*)::BIGINT AS cnt
  FROM ({_HASHTAGS_SQL}) h GROUP BY 1, 2)
SELECT c.window_start, c.window_start + INTERVAL 1 HOUR AS window_end, c.tag, c.cnt,
       coalesce(p.cnt, 0)::BIGINT AS prev_cnt, (c.cnt - coalesce(p.cnt, 0))::BIGINT AS change
FROM c LEFT JOIN c p ON p.tag = c.tag AND p.window_start = c.window_start - INTERVAL 1 HOUR
"""
