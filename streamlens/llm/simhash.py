"""Near-duplicates by SimHash: fingerprints, tiled comparison, components.

Each text becomes a 64-bit fingerprint. Fingerprints are grouped into tiles by
the population counts of their four 16-bit words. Two fingerprints within
``radius`` bits have counts that differ by at most ``radius`` in total, so only
tiles whose counts are that close are compared, by exclusive-or and bit count
over whole tiles. No pair within the radius is missed and none beyond it is
linked. A tile pair hands on a spanning forest of its links, so a large group
of near copies costs as many links as it has members.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.batches import batched, rows
from streamlens.operators.graph import components
from streamlens.session import LineageCutter

# Fingerprints per tile; fuller cells are split into several tiles.
TILE = 2048
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    shingle of ``shingle`` words (the whole text if it has fewer) votes with
    the bits of its XXH64, seed 42. A bit is set if over half the shingles
    have it. A text without words, or a null one, gives zero.
    """
    from xxhash import xxh64_intdigest
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    span = min(shingle, len(words))
    hashes = [xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts, ends[span - 1:])]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = np.array(hashes[at:at + _CHUNK], dtype="<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def _text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_key (a hash of the text) and fingerprint (signed long) of
    every row."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("fingerprint", pa.int64())])

    def work(batches):
        yield from batched(((doc, key, fingerprint(text, shingle))
                            for doc, key, text in rows(batches, "doc_id", "text_key", "text")), schema, 10_000)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"),
                        F.col("text").cast("string").alias("text"))
                .mapInArrow(work, "doc_id long, text_key long, fingerprint long"))


def tile_links(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` bits between two tiles, or a spanning forest of
    them where there are more links than members."""
    i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
    if same:
        i, j = i[i < j], j[i < j]
    if len(i) <= len(a) + len(b):
        return a[i], b[j]
    node, right = (a, j) if same else (np.concatenate([a, b]), j + len(a))
    label = np.arange(len(node))
    while True:
        low, was = np.minimum(label[i], label[right]), label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == was).all():
            break
    own = np.flatnonzero(label != np.arange(len(node)))
    return node[own], node[label[own]]


def _near_cells(radius: int) -> list[int]:
    """Half of the steps between cells whose counts differ by ``radius`` at
    most; a cell's number has five bits for each count."""
    steps = (s for s in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius)
    return sorted({sum(d << 5 * k for k, d in enumerate(s)) for s in steps if s >= (0, 0, 0, 0)})


def fingerprint_links(found: DataFrame, radius: int = 2) -> DataFrame:
    """Links (node_a, node_b) that connect all distinct fingerprints within
    ``radius`` bits of each other, directly or through others."""
    word = lambda k: F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF)))
    cell = sum((F.shiftleft(word(k).cast("int"), 5 * k) for k in range(1, 4)), word(0).cast("int"))
    cells = found.select("fingerprint").distinct().withColumn("cell", cell)
    # At most 17 ** 4 rows, whatever the input: safe to send to every executor.
    tiles = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    tiled = (cells.join(F.broadcast(tiles), "cell")
                  .groupBy("cell", F.expr("pmod(xxhash64(fingerprint), tiles)").alias("tile"))
                  .agg(F.collect_list("fingerprint").alias("members")))
    tiled = LineageCutter(found.sparkSession, "simhash-tiles")(tiled)
    left = tiled.select("tile", F.col("members").alias("a"), F.col("cell").alias("own"),
                        F.explode(F.array(*map(F.lit, _near_cells(radius)))).alias("step"))
    left = left.select("tile", "a", "step", (F.col("own") + F.col("step")).alias("cell"))
    # Each tile names the tiles it is compared with, so that the pairs of a full
    # cell spread over as many tasks as it has tiles.
    last = tiled.groupBy("cell").agg(F.max("tile").alias("last"))
    left = left.join(F.broadcast(last), "cell").select(
        "tile", "a", "step", "cell", F.explode(F.expr("sequence(0L, last)")).alias("other"))
    right = tiled.select("cell", F.col("tile").alias("other"), F.col("members").alias("b"))
    pairs = left.where("step != 0 OR tile <= other").join(right, ["cell", "other"]).select(
        "a", "b", F.expr("step = 0 AND tile = other").alias("same"))
    schema = pa.schema([("node_a", pa.int64()), ("node_b", pa.int64())])

    def compare(batches):
        for batch in batches:
            a, b = batch.column("a"), batch.column("b")
            av, bv = (np.asarray(x.values).view(np.uint64) for x in (a, b))
            ao, bo = np.asarray(a.offsets), np.asarray(b.offsets)
            links = [tile_links(av[ao[k]:ao[k + 1]], bv[bo[k]:bo[k + 1]], radius, same)
                     for k, same in enumerate(batch.column("same").to_pylist())]
            if links:
                yield pa.record_batch([np.concatenate(side).view(np.int64) for side in zip(*links)], schema=schema)

    return pairs.mapInArrow(compare, "node_a long, node_b long").distinct()


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Every row's doc_id, text_key and fingerprint; part, a fingerprint that
    names its group; and component_id."""
    cut = LineageCutter(docs.sparkSession, "simhash")
    found = cut(fingerprints(docs, shingle))
    groups = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(fingerprint_links(found, radius))
    named = groups.join(linked.select(F.col("node_id").alias("fingerprint"), F.col("component_id").alias("part")),
                        "fingerprint", "left").withColumn("part", F.coalesce("part", "fingerprint"))
    named = cut(named)
    smallest = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = cut(named.join(smallest, "part").select("fingerprint", "part", "component_id"))
    return found.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every row.

    The component is the smallest doc_id reachable over links, the row's own
    included; documents without words share fingerprint zero and are linked
    like any other. Repeated rows come out repeated. A row without a doc_id
    keeps its fingerprint and can name no component of its own: it gets the
    smallest doc_id linked to it, or null.
    """
    return _grouped(docs, shingle, radius).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest
    doc_id. Rows without a doc_id come after all others. Repeated rows are
    near-duplicates like any other; rows that share a doc_id but not their text
    are told apart by the text."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    chosen = _grouped(docs, shingle, radius).groupBy("part").agg(F.min(order).alias("row")).select(
        F.coalesce(F.col("row.doc_id").cast("string"), F.lit("")).alias("__id"), F.col("row.text_key").alias("__text"))
    keyed = docs.withColumns({"__id": F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")),
                              "__text": _text_key()})
    return keyed.join(chosen, ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"]).select(*docs.columns)
