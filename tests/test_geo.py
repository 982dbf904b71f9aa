from streamlens.plans import geo, tags
from tests.oracle import assert_same, duck_rows


def test_latest_position_matches_sql(spark, sf):
    assert_same(geo.latest_cab_position(spark, sf), geo.LATEST_CAB_POSITION_SQL, sf)


def test_hex_density_matches_sql(spark, sf):
    assert_same(geo.cab_hex_density(spark, sf), geo.CAB_HEX_DENSITY_SQL, sf)


def test_near_cabs_matches_sql(spark, sf):
    assert_same(geo.tweets_near_cabs(spark, sf), geo.TWEETS_NEAR_CABS_SQL, sf)


def test_hex_cell_centres(spark):
    import math
    from pyspark.sql import functions as F
    from streamlens.functions.geo import hex_cell
    # Centre of axial (q, r) for pointy-top size s: x = s*sqrt(3)*(q + r/2), y = 1.5*s*r.
    pts = [(q, r, 0.5 * math.sqrt(3) * (q + r / 2) + dx, 0.75 * r + dy)
           for q in range(-3, 4) for r in range(-3, 4) for dx, dy in ((0, 0), (0.1, -0.1), (-0.2, 0.15))]
    df = spark.createDataFrame(pts, "q long, r long, x double, y double")
    hq, hr = hex_cell("x", "y", 0.5)
    bad = df.where((hq != F.col("q")) | (hr != F.col("r"))).count()
    assert bad == 0


def test_approx_distinct_cabs_within_bounds(spark, sf):
    got = {(r.window_start.timestamp(), r.q, r.r): (r.pings, r.est_cabs)
           for r in geo.approx_distinct_cabs_per_cell(spark, sf).collect()}
    exact = duck_rows(f"""SELECT epoch(to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600)) AS w, q, r,
                             count(*), count(DISTINCT cab_id) FROM ({geo._HEX_SQL}) h GROUP BY 1, 2, 3""", sf)
    assert len(got) == len(exact)
    for w, q, r, n, d in exact:
        pings, est = got[(float(w), q, r)]
        assert pings == n
        assert est == d if d <= 10 else abs(est - d) <= 0.05 * d


def test_approx_distinct_users_within_bounds(spark, sf):
    got = {(r.window_start.timestamp(), r.tag): r.est_users
           for r in tags.approx_distinct_users_per_tag(spark, sf).collect()}
    exact = duck_rows(f"""SELECT epoch(to_timestamp(floor(ts_ms / 3600000) * 3600)), tag, count(DISTINCT user_id)
                          FROM ({tags._HASHTAGS_SQL}) h GROUP BY 1, 2""", sf)
    assert len(got) == len(exact)
    for w, tag, d in exact:
        est = got[(float(w), tag)]
        assert est == d if d <= 10 else abs(est - d) <= 0.05 * d


def test_heavy_hitters_within_bounds(spark, sf):
    got = {(r.window_start.timestamp(), r.tag): r.est_cnt
           for r in tags.approx_heavy_hitter_tags(spark, sf).collect()}
    exact = duck_rows(f"""SELECT w, tag, c, sum(c) OVER (PARTITION BY w) AS n
                          FROM (SELECT epoch(to_timestamp(floor(ts_ms / 3600000) * 3600)) AS w, tag,
                                       count(*) AS c
                                FROM ({tags._HASHTAGS_SQL}) h GROUP BY 1, 2)""", sf)
    for w, tag, c, n in exact:
        key = (float(w), tag)
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert key not in got
