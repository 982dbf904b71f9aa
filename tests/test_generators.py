from pyspark.sql import functions as F

from streamlens.plans import tags


def test_hash_buckets_balanced(spark, sf):
    b = tags.tweet_hash_buckets(spark, sf)
    per_id = b.groupBy("tweet_id").agg(F.countDistinct("bucket").alias("n"))
    assert per_id.where("n > 1").count() == 0
    dist = b.distinct().groupBy("bucket").count().collect()
    total = sum(r["count"] for r in dist)
    assert all(0 <= r.bucket < 10 for r in dist)
    if total >= 10_000:
        assert all(0.05 <= r["count"] / total <= 0.15 for r in dist)
