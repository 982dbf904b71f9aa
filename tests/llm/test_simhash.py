import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from streamlens.llm import simhash


def plain_fingerprint(text):
    """The definition, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(prints, radius):
    ids = sorted(prints)
    part = {i: i for i in ids}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[:k]:
            if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= radius:
                low, high = sorted((root(a), root(b)))
                part[high] = low
    return {i: root(i) for i in ids}


def test_equals_pairwise_comparison(documents):
    docs = documents.where("doc_id < 400").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs}
    expected = plain_components(prints, 2)
    found = {r.doc_id: r for r in simhash.near_duplicates(documents.where("doc_id < 400")).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(expected)


def test_links_of_close_fingerprints(spark):
    """Chains, flips in every word and full tiles, against all pairs."""
    rng = random.Random(3)
    values = []
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.append(value)
            for _ in range(rng.randint(0, 3)):
                value ^= 1 << rng.randrange(64)
    signed = np.array(sorted(set(values)), dtype=np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    graph = {v: v for v in signed}

    def root(v):
        while graph[v] != v:
            v = graph[v]
        return v

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        graph[high] = low
    assert {v: root(v) for v in signed} == plain_components({v: v for v in signed}, 2)


def test_spanning_forest_of_a_dense_tile():
    base = 0xABCDEF
    tile = np.array([base ^ (1 << k) for k in range(60)], dtype=np.uint64)
    a, b = simhash.tile_links(tile, tile, 2, True)
    assert len(a) == 59 and len(set(a.tolist()) | set(b.tolist())) == 60


def test_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.doc_id in (0, 1, 2)} == {0}
    assert {r.component_id for r in found if r.doc_id in (5, 6)} == {5}
    kept = simhash.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {r.component_id for r in found}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_stays_of_repeated_and_unnamed_documents(spark):
    words = {c: " ".join(f"{c}{i}" for i in range(30)) for c in "abcd"}
    rows = [(1, words["a"]), (1, words["a"]), (1, words["b"]), (None, words["c"]), (None, words["c"]),
            (None, words["a"]), (3, words["d"]), (2, words["d"]), (5, None), (4, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, words["a"]), (1, words["b"]), (None, words["c"]), (2, words["d"]), (4, "")], key=str)


def test_full_cells_are_compared_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    rng = random.Random(5)
    # Two bits of each word: all values lie in one cell.
    values = {sum((1 << a | 1 << b) << 16 * k for k, (a, b) in enumerate(rng.sample(range(16), 2) for _ in range(4)))
              for _ in range(40)}
    values |= {v ^ (v & -v) ^ 1 for v in values if not v & 1}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    parts = {r.node_id: r.component_id for r in simhash.components(found).collect()}
    expected = plain_components({v: v for v in signed}, 2)
    groups = lambda part: {frozenset(v for v in signed if part(v) == p) for p in map(part, signed)}
    assert groups(lambda v: parts.get(v, v)) == groups(expected.get)
