import pytest
from pyspark.sql import functions as F

from streamlens.operators import graph as g
from streamlens.plans import graph
from tests.oracle import assert_same


def test_live_edges_match_sql(spark, sf):
    assert_same(graph.live_edges(spark, sf), graph.LIVE_EDGES_SQL, sf)


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_id long, t long, src long, dst long, op string") \
        .withColumn("ts", F.timestamp_seconds("t")).drop("t")


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    out = {}
    for members in comps.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


@pytest.mark.parametrize("small", [0, 500, g.SMALL])
def test_components_match_union_find(spark, sf, monkeypatch, small):
    monkeypatch.setattr(g, "SMALL", small)
    live = [(r.node_a, r.node_b) for r in graph.live_edges(spark, sf).collect()]
    want = _brute_components(live)
    got = {r.node_id: (r.component_id, r.component_size)
           for r in graph.connected_components(spark, sf).collect()}
    assert got == want


def test_removal_splits_component(spark):
    rows = [(1, 0, 1, 2, "add"), (2, 1, 2, 3, "add"), (3, 2, 3, 2, "remove"), (4, 3, 5, 5, "add"),
            (5, 3, 7, 8, "remove"), (6, 4, 4, 3, "add"), (6, 4, 4, 3, "add")]
    out = {r.node_id: (r.component_id, r.component_size)
           for r in graph.component_labels(_changes(spark, rows)).collect()}
    assert out == {1: (1, 2), 2: (1, 2), 3: (3, 2), 4: (3, 2), 5: (5, 1)}


@pytest.mark.parametrize("small", [0, g.SMALL])
def test_long_path_converges(spark, monkeypatch, small):
    monkeypatch.setattr(g, "SMALL", small)
    rows = [(i, i, i + 1, i, "add") for i in range(1, 200)]
    out = graph.component_labels(_changes(spark, rows))
    assert out.where("component_id != 1 or component_size != 200").count() == 0
    assert out.count() == 200


def test_lives_are_split_into_few_parts_of_the_time_range(spark):
    lives = spark.sql("SELECT a AS first, b AS last FROM range(64) x(a), range(64) y(b) WHERE a <= b")
    for first, last, parts in lives.select("first", "last", g._tree_nodes(3, 4)).collect():
        covered = [t for level, place in parts for t in range(place * 4 ** (3 - level), (place + 1) * 4 ** (3 - level))]
        assert sorted(covered) == list(range(first, last + 1))
        assert len(parts) <= 2 * 3 * 3


def test_counts_over_time_with_loops_and_groups(spark, monkeypatch):
    monkeypatch.setattr(g, "SMALL", 0)
    # Live from boundary 1 to 6: the loop at 1 becomes part of an edge, and 3 joins at times.
    spans = spark.createDataFrame([(1, 1, 1, 6), (1, 2, 3, 5), (2, 3, 4, 4), (7, 8, 2, 6), (2, 7, 5, 5)],
                                  "node_a long, node_b long, first long, last long")
    got = set(map(tuple, g.components_over_time(spans, 8, fan=2).collect()))
    assert got == {(1, 1, 1, 1), (2, 3, 2, 2), (3, 4, 2, 2), (4, 5, 2, 3), (5, 4, 1, 4), (6, 3, 2, 2)}


def test_hourly_counts_match_brute_force(spark, sf):
    changes = spark.read.parquet(f"{sf}/edge_changes.parquet")
    rows = sorted((r.ts, r.change_id, min(r.src, r.dst), max(r.src, r.dst), r.op)
                  for r in changes.collect())
    got = {r.snapshot_at: (r.live_edges, r.vertices, r.components, r.largest)
           for r in graph.hourly_component_counts(changes).collect()}
    import datetime as dt
    hours = sorted(got)
    first = min(r[0] for r in rows).replace(minute=0, second=0, microsecond=0)
    assert hours[0] == first.replace(tzinfo=None)
    for h in hours:
        state = {}
        for ts, _, a, b, op in rows:
            if ts.replace(tzinfo=None) < h:
                state[(a, b)] = op
        live = [e for e, op in state.items() if op == "add"]
        comps = _brute_components(live)
        sizes = {}
        for n, (c, s) in comps.items():
            sizes[c] = s
        want = (len(live), len(comps), len(sizes), max(sizes.values(), default=0))
        assert got[h] == want, (h, got[h], want)


def test_components_match_sql(spark, sf):
    assert_same(graph.connected_components(spark, sf), graph.CONNECTED_COMPONENTS_SQL, sf)
