import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank double"


def brute(rows, is_anchor, positives=5, negatives=3):
    whole = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        whole[vec_id] = min(whole.get(vec_id, row), row)
    found = set()
    for anchor, (label, vector) in whole.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label)
                        for i, (other, v) in whole.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            hard = [s for s in scored if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            found |= {(anchor, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(hard, 1)}
    return found


def clustered(n, seed, size=16, spread=0.25):
    """Vectors around a few centres, of very different lengths, with ties."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((8, size))
    v = centres[rng.integers(0, 8, n)] + spread * rng.standard_normal((n, size))
    v *= rng.choice([0.05, 0.2, 1.0], (n, 1))
    v[n // 2:n // 2 + n // 10] = v[0]
    return [(i, x.tolist(), int(label), "x", None) for i, (x, label) in enumerate(zip(v, rng.integers(0, 3, n)))]


@pytest.mark.parametrize("bucket, small_group", [(4096, 4096), (50, 100)])
def test_mined_like_brute_force(spark, monkeypatch, bucket, small_group):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    monkeypatch.setattr(hard_negatives, "SMALL_GROUP", small_group)
    rows = clustered(700, 1)
    odd = [(None, rows[0][1], 1), (900, None, 1), (901, rows[0][1], None), (902, [None] * 16, 1), (903, [math.nan] * 16, 1),
           (904, [math.inf] * 16, 1), (0, rows[0][1], 2), (910, [0.0] * 16, 1), (20, rows[20][1], rows[20][2])]
    rows += [(*row, None, 1.0) for row in odd]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = list(map(tuple, found.collect()))
    assert set(got) == brute(rows, lambda i: i % 10 == 0) and len(got) == len(set(got)) > 300


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 0.0], 1, None, None), (1, [1.0, 0.0], 1, None, None), (2, [0.8, 0.1], 2, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert set(map(tuple, hard_negatives.mine(table, F.col("vec_id") == 0).collect())) == brute(rows, lambda i: i == 0)
    assert hard_negatives.mine(table.where("false"), F.col("vec_id") == 0).collect() == []


def test_coordinate_ranges_keep_every_match_and_rule_out_most_rows():
    rng = np.random.default_rng(3)
    v = np.floor(256 * rng.standard_normal((4000, 8)))
    lengths = np.linalg.norm(v, axis=1)
    order = np.argsort(-lengths)
    bucket = hard_negatives.Bucket(np.arange(4000), np.zeros(4000), v[order], lengths[order])
    kept = 0
    for anchor in v[:200]:
        direction = anchor / np.linalg.norm(anchor)
        found = bucket.candidates(direction, 0.97)
        near = np.flatnonzero(bucket.directions @ direction >= 0.97)
        assert found is None or set(near) <= set(found.tolist())
        kept += 4000 if found is None else len(found)
    assert kept < 200 * 4000 * 0.1


def test_products_of_large_components_are_exact():
    a = np.array([[2.0 ** 30 - 1, 3.0]])
    assert hard_negatives.inner_products(a, a).tolist() == [[(2 ** 30 - 1) ** 2 + 9]]
