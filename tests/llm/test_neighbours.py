import numpy as np
from pyspark.sql import functions as F

from streamlens.llm import neighbours


def brute_force(rows, queries, k=5):
    ids = np.array([r[0] for r in rows])
    v = np.array([r[1] for r in rows], dtype=np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = np.round(v @ v[ids == q][0], 12)
        order = np.lexsort((ids, -scores))
        out[q] = [int(ids[i]) for i in order if ids[i] != q][:k]
    return out


def compare(table, spark):
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    expected = brute_force(rows, [i for i, _ in rows if i % 50 == 0])
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    return np.mean([len(set(found[q]) & set(e)) / len(e) for q, e in expected.items()]), expected, found


def test_recall(spark, data_dir):
    recall, expected, found = compare(spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet"), spark)
    assert recall >= 0.95
    assert all(len(found[q]) == len(e) for q, e in expected.items())


def test_narrow_walks_widen_until_recall_is_met(spark):
    """Random directions made up for the test, in more than one block."""
    v = np.random.default_rng(2).standard_normal((5000, 32))
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = brute_force(rows, range(0, 5000, 50))
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, size=4, width=2).collect()
    assert sum(r.vec_id in expected[r.query_id] for r in found) >= 0.9 * 5 * len(expected)


def test_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    one = rng.standard_normal(8).tolist()
    rows = [(i, one) for i in range(120)] + [(i, rng.standard_normal(8).tolist()) for i in range(120, 200)]
    odd = [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [None, *one[1:]]), (1200, [1.0]),
           (1250, [float("inf")] * 8), (0, one)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    expected = brute_force(rows, [0, 50, 100, 150])
    assert found == expected
    assert neighbours.nearest(table.where("false"), F.col("vec_id") % 50 == 0).count() == 0
    assert neighbours.nearest(table.where("vec_id = 150"), F.lit(True)).count() == 0


def test_neighbours_closer_than_half_precision(spark):
    """A vector and 60 slightly different ones, made up for the test."""
    rng = np.random.default_rng(3)
    one = rng.standard_normal(16)
    rows = [(i, (one + 0.002 * i / 60 * rng.standard_normal(16)).tolist()) for i in range(60)]
    rows += [(i, rng.standard_normal(16).tolist()) for i in range(60, 100)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("other"))
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == brute_force(rows, [0, 50])


def test_no_step_stores_a_row_for_each_pair_of_nodes(spark, monkeypatch):
    """Random directions made up for the test, in several shards."""
    stored = []

    class Counting(neighbours.LineageCutter):
        def __call__(self, df):
            out = super().__call__(df)
            stored.append(out.count())
            return out

    monkeypatch.setattr(neighbours, "LineageCutter", Counting)
    v = np.random.default_rng(4).standard_normal((3000, 32))
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = brute_force(rows, range(0, 3000, 50))
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    assert sum(r.vec_id in expected[r.query_id] for r in found) >= 0.9 * 5 * len(expected)
    assert max(stored) <= len(rows)
