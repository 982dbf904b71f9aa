"""Cab positions on the city plane: latest position per cab, hexagonal
density per window, distinct-cab sketches, and posts near cabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.geo import distance, grid_cell, hex_cell
from streamlens.functions.time import from_epoch_ms, micros
from streamlens.operators import windows
from streamlens.sources.tables import read_table

HEX_SIZE_KM = 0.5
# Sketch precision for distinct counts: 2^14 registers, about 0.8% error,
# and exact in list mode for small counts.
HLL_LG_K = 14


def _located(pings: DataFrame) -> DataFrame:
    return pings.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def latest_positions(pings: DataFrame) -> DataFrame:
    """Most recent located ping per cab by event time; the larger ping id,
    then x, then y wins a tie. One aggregation, combined map-side."""
    order = F.struct("ts", "ping_id", "x", "y")
    latest = _located(pings).groupBy("cab_id").agg(
        F.max_by(F.struct("ping_id", "ts", "x", "y"), order).alias("p"))
    return latest.select("cab_id", "p.ping_id", "p.ts", "p.x", "p.y")


def with_hex(pings: DataFrame, size: float = HEX_SIZE_KM) -> DataFrame:
    q, r = hex_cell("x", "y", size)
    return _located(pings).withColumn("q", q).withColumn("r", r)


def hex_density(pings: DataFrame, window: str = "60 seconds",
                size: float = HEX_SIZE_KM) -> DataFrame:
    """Pings and exact distinct cabs per hexagonal cell and window."""
    out = windows.window_agg(with_hex(pings, size), "ts", window, [
        F.count(F.lit(1)).alias("pings"), F.count_distinct("cab_id").alias("cabs")],
        keys=["q", "r"])
    return out.select("window_start", "window_end", "q", "r", "pings", "cabs")


def cabs_per_cell(positions: DataFrame, size: float = HEX_SIZE_KM) -> DataFrame:
    """Cabs standing in each hexagonal cell, for one position per cab, and the
    time of the newest of these positions."""
    return with_hex(positions, size).groupBy("q", "r").agg(
        F.count(F.lit(1)).alias("cabs"), F.max("ts").alias("last_seen"))


def approx_cab_density(pings: DataFrame, window: str = "1 hour",
                       size: float = HEX_SIZE_KM) -> DataFrame:
    """Exact pings and sketched distinct cabs per hexagonal cell and hour.

    HLL sketches are mergeable, so cells of a busy centre are combined
    map-side and the state per group stays a few kilobytes.
    """
    est = F.round(F.hll_sketch_estimate(F.hll_sketch_agg("cab_id", HLL_LG_K))).cast("bigint")
    out = windows.window_agg(with_hex(pings, size), "ts", window, [
        F.count(F.lit(1)).alias("pings"), est.alias("est_cabs")], keys=["q", "r"])
    return out.select("window_start", "q", "r", "pings", "est_cabs")


def posts_near_cabs(tweets: DataFrame, pings: DataFrame, max_km: float = 1.0,
                    max_dt_us: int = 30_000_000) -> DataFrame:
    """Pairs of a post and a cab ping within ``max_km`` and ``max_dt_us``;
    ``dt_ms`` is whole milliseconds from post to ping, truncated toward zero.

    Both sides get a (time bucket, grid cell) key: a post keeps its own
    bucket and cell, a ping is copied into every bucket and cell within
    reach (at most 2 x 2 x 2 copies with buckets twice the reach), so each
    pair meets exactly once and no nested-loop join is needed.
    """
    cell = 2.0 * max_km
    width = 2 * max_dt_us
    posts = tweets.where(F.col("location.x").isNotNull() & F.col("location.y").isNotNull()).select(
        "tweet_id", from_epoch_ms("ts_ms").alias("post_ts"),
        F.col("location.x").alias("px"), F.col("location.y").alias("py"))
    posts = posts.select(
        "*", F.floor(micros("post_ts") / F.lit(width)).cast("bigint").alias("tb"),
        grid_cell("px", cell).alias("cx"), grid_cell("py", cell).alias("cy"))

    def span(lo, hi):
        return F.sequence(lo, hi)

    t = micros("ts")
    cabs = _located(pings).select("ping_id", "cab_id", "ts", "x", "y").select(
        "*",
        F.explode(span(F.floor((t - F.lit(max_dt_us)) / F.lit(width)).cast("bigint"),
                       F.floor((t + F.lit(max_dt_us)) / F.lit(width)).cast("bigint"))).alias("tb"))
    cabs = cabs.select("*", F.explode(span(grid_cell(F.col("x") - F.lit(max_km), cell),
                                           grid_cell(F.col("x") + F.lit(max_km), cell))).alias("cx"))
    cabs = cabs.select("*", F.explode(span(grid_cell(F.col("y") - F.lit(max_km), cell),
                                           grid_cell(F.col("y") + F.lit(max_km), cell))).alias("cy"))
    dist = distance("px", "py", "x", "y")
    dt_us = micros("ts") - micros("post_ts")
    pairs = posts.join(cabs, ["tb", "cx", "cy"]).where(
        (F.abs(dt_us) <= F.lit(max_dt_us)) & (dist <= F.lit(max_km)))
    return pairs.select("tweet_id", "ping_id", "cab_id",
                        F.timestamp_diff("MILLISECOND", "post_ts", "ts").alias("dt_ms"),
                        dist.alias("dist_km"))


# -- jobs over stored tables -------------------------------------------------

def latest_cab_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_positions(read_table(spark, base_dir, "cab_pings"))


def cab_hex_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return hex_density(read_table(spark, base_dir, "cab_pings"))


def approx_distinct_cabs_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_cab_density(read_table(spark, base_dir, "cab_pings"))


def tweets_near_cabs(spark: SparkSession, base_dir: str) -> DataFrame:
    return posts_near_cabs(read_table(spark, base_dir, "tweets"),
                           read_table(spark, base_dir, "cab_pings"))


# Jobs over a folder of stored tables, for the command line.
JOBS = (
    "latest_cab_position",
    "cab_hex_density",
    "approx_distinct_cabs_per_cell",
    "tweets_near_cabs",
)


# -- reference SQL (DuckDB) over the same tables -----------------------------

LATEST_CAB_POSITION_SQL = """
SELECT cab_id, arg_max(ping_id, (ts, ping_id)) AS ping_id, max(ts) AS ts,
       arg_max(x, (ts, ping_id)) AS x, arg_max(y, (ts, ping_id)) AS y
FROM cab_pings WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY cab_id
"""

_HEX_SQL = """
  SELECT *, CASE WHEN dq > dr AND dq > ds THEN -rr - rs ELSE rq END::BIGINT AS q,
            CASE WHEN dq > dr AND dq > ds THEN rr WHEN dr > ds THEN -rq - rs ELSE rr END::BIGINT AS r
  FROM (SELECT *, abs(rq - qf) AS dq, abs(rr - rf) AS dr, abs(rs - (-qf - rf)) AS ds
        FROM (SELECT *, round_even(qf, 0) AS rq, round_even(rf, 0) AS rr, round_even(-qf - rf, 0) AS rs
              FROM (SELECT *, (sqrt(3) / 3 * x - y / 3) / 0.5 AS qf, (2.0 / 3 * y) / 0.5 AS rf
                    FROM cab_pings WHERE x IS NOT NULL AND y IS NOT NULL)))
"""

LIVE_CAB_MAP_SQL = f"""
SELECT q, r, count(*)::BIGINT AS cabs, max(ts) AS last_seen
FROM (SELECT * FROM ({_HEX_SQL}) h
      QUALIFY row_number() OVER (PARTITION BY cab_id ORDER BY ts DESC, ping_id DESC, x DESC, y DESC) = 1)
GROUP BY 1, 2
"""

CAB_HEX_DENSITY_SQL = f"""
SELECT to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 60000000) * 60 + 60) AS window_end,
       q, r, count(*)::BIGINT AS pings, count(DISTINCT cab_id)::BIGINT AS cabs
FROM ({_HEX_SQL}) h GROUP BY 1, 2, 3, 4
"""

TWEETS_NEAR_CABS_SQL = """
SELECT t.tweet_id, p.ping_id, p.cab_id, trunc((epoch_us(p.ts) - t.ts_ms * 1000) / 1000)::BIGINT AS dt_ms,
       sqrt(pow(t.location.x - p.x, 2) + pow(t.location.y - p.y, 2)) AS dist_km
FROM tweets t JOIN cab_pings p
  ON abs(epoch_us(p.ts) - t.ts_ms * 1000) <= 30000000
 AND sqrt(pow(t.location.x - p.x, 2) + pow(t.location.y - p.y, 2)) <= 1.0
WHERE t.location.x IS NOT NULL AND t.location.y IS NOT NULL AND p.x IS NOT NULL AND p.y IS NOT NULL
"""
