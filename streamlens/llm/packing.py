"""Packing documents into training windows by lexical retrieval.

Every text is encoded once. Each run of ``window`` ids is a sequence of its
own; what remains of a document shares a window with lexically close ones.
The remainders are ordered by a hash signature of their ids, in which rare ids
that documents share count most, so similar ones lie together, and cut into shards of ``shard`` remainders. Each shard has a
BM25 inverted index over token ids, weighted by document counts of the whole
corpus. A seed document asks it for its nearest unused neighbours, which fill
the seed's window in that order; the last one is cut, and its rest seeds the
next window. Open windows pass on to the next shard, and the last of a task is
cut into sequences whose lengths are powers of two. So no id is padding.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.batches import batched, rows
from streamlens.llm.tokens import encoder
from streamlens.session import LineageCutter

K1, B = 1.2, 0.75
# Documents per partition whose signatures tell where partitions end.
SAMPLED = 40
COMMON = 50
_PARTS = pa.schema([("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("full_crcs", pa.list_(pa.int64())),
                    ("rest", pa.binary()), ("counts", pa.binary())])
_PIECES = pa.schema([(n, pa.int64()) for n in
                     ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def id_orders(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Two random orders of the ids, as ranks, in which an id comes first in
    proportion to its weight. Ids of a single document bring no two together
    and come last."""
    x = np.arange(len(counts), dtype=np.uint64) + np.uint64(1)
    ranks = []
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        y = x * np.uint64(factor)
        y = (y ^ y >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        wait = -np.log(((y >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / np.maximum(weights, 1e-9)
        ranks.append(np.argsort(np.lexsort((wait, counts < 2))))
    return np.array(ranks)


def signature(ids: np.ndarray, orders: np.ndarray) -> int:
    """The first id in each order, the first one leading: documents that share
    rare words tend to get equal values."""
    first, second = orders[:, ids].min(axis=1)
    return int(first) << 31 | int(second)


def cut_documents(docs: DataFrame, definition: str, end_id: int, window: int) -> DataFrame:
    """Per document: its length, the crc32 of each full window, the ids that
    remain. One more row per task has no doc_tokens but,
    in ``counts``, in how many documents each id occurs."""
    def work(batches):
        code = encoder(definition)
        small = np.dtype("<u2") if max(code.vocabulary, end_id + 1) <= 1 << 16 else np.dtype("<u4")
        counts = np.zeros(max(code.vocabulary, end_id + 1), dtype=np.int64)
        latest = np.zeros(len(counts), dtype=np.int64)

        def cut():
            for doc_id, ids in code.rows(batches, "doc_id", "text"):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                place = np.arange(len(ids))
                latest[ids] = place  # one place stays for each different id
                counts[ids[latest[ids] == place]] += 1
                full = len(ids) // window * window
                rest = ids[full:]
                yield (doc_id, len(ids), [zlib.crc32(ids[a:a + window]) for a in range(0, full, window)],
                       rest.astype(small).tobytes(), None)
            yield None, None, None, None, counts.tobytes()

        yield from batched(cut(), _PARTS, 1000)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
               .mapInArrow(work, "doc_id long, doc_tokens long, full_crcs array<long>, rest binary, counts binary")


def _corpus_counts(parts: DataFrame) -> np.ndarray:
    """In how many documents each id occurs. Tasks add up the rows they read;
    one array per task, as long as the vocabulary, reaches the driver's sum."""
    def add(batches):
        total = None
        for (counts,) in rows(batches, "counts"):
            one = np.frombuffer(counts, dtype=np.int64)
            total = one.copy() if total is None else total + one
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    sums = parts.where("counts IS NOT NULL").select("counts").coalesce(8).mapInArrow(add, "counts binary")
    found = [np.frombuffer(r.counts, dtype=np.int64) for r in sums.toLocalIterator()]
    return sum(found) if found else np.zeros(0, dtype=np.int64)


class ShardIndex:
    """BM25 inverted index over the ids of one shard's documents. Ids that at
    least one in ``COMMON`` documents holds have their scores in a dense
    matrix instead, which is quicker to add up than long posting lists."""

    def __init__(self, docs: list[np.ndarray], weights: np.ndarray, mean_length: float):
        size = len(docs)
        lengths = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(size), lengths)
        keys, times = np.unique(np.concatenate(docs).astype(np.int64) * size + owner, return_counts=True)
        terms, owners = keys // size, keys % size
        scale = K1 * (1 - B + B * lengths / max(mean_length, 1))
        scores = weights[terms] * times * (K1 + 1) / (times + scale[owners])
        held = np.bincount(terms, minlength=len(weights))
        common = np.flatnonzero(held * COMMON >= size)
        self.row = np.full(len(weights), -1)
        self.row[common] = np.arange(len(common))
        dense = self.row[terms] >= 0
        self.matrix = np.zeros((len(common), size), dtype=np.float32)
        self.matrix[self.row[terms[dense]], owners[dense]] = scores[dense]
        self.docs, self.scores = owners[~dense], scores[~dense]
        held[common] = 0
        self.first = np.r_[0, np.cumsum(held)]
        self.unused = np.ones(size, dtype=bool)

    def neighbours(self, ids: np.ndarray) -> np.ndarray:
        """Unused documents, the best match first, ties in shard order."""
        row = self.row[ids]
        wanted = np.zeros(len(self.matrix), dtype=np.float32)
        wanted[row[row >= 0]] = 1
        query = np.unique(ids[row < 0])
        first, count = self.first[query], self.first[query + 1] - self.first[query]
        ends = np.cumsum(count)
        posting = np.arange(count.sum()) + np.repeat(first - ends + count, count)
        scores = np.bincount(self.docs[posting], self.scores[posting], len(self.unused)) + wanted @ self.matrix
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-scores[left], kind="stable")]


class WindowWriter:
    """Numbers sequences and gives out their pieces."""

    def __init__(self, first_sequence: int, window: int):
        self.sequence, self.window = first_sequence, window
        self.open: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, start, doc_tokens, ids
        self.filled = 0

    def full(self, doc_id, start, crc, doc_tokens):
        yield doc_id, start, self.window, crc, doc_tokens, self.sequence, 0
        self.sequence += 1

    def close(self):
        """The open window's pieces, cut where a power of two ends."""
        left, at = self.filled, 0
        size = 1 << left.bit_length() - 1 if left else 0
        for doc_id, start, doc_tokens, ids in self.open:
            while len(ids):
                part = ids[:size - at]
                yield doc_id, start, len(part), zlib.crc32(part.astype("<u4")), doc_tokens, self.sequence, at
                ids, start, at, left = ids[len(part):], start + len(part), at + len(part), left - len(part)
                if at == size:
                    self.sequence, at, size = self.sequence + 1, 0, 1 << left.bit_length() - 1 if left else 0
        self.open, self.filled = [], 0


def pack_shard(docs: list[tuple[int, int, int, np.ndarray]], out: WindowWriter, weights: np.ndarray,
               mean_length: float):
    """Pack remainders (doc_id, start, doc_tokens, ids) into windows."""
    index = ShardIndex([d[3] for d in docs], weights, mean_length)
    seed = out.open[-1][3] if out.open else None
    following = 0
    while index.unused.any():
        if seed is None:
            while not index.unused[following]:
                following += 1
            order, seed = [following], docs[following][3]
        else:
            order = []
        for k in chain(order, (x for x in index.neighbours(seed) if x not in order)):
            doc_id, start, doc_tokens, ids = docs[k]
            index.unused[k] = False
            room = out.window - out.filled
            out.open.append((doc_id, start, doc_tokens, ids[:room]))
            out.filled += min(room, len(ids))
            if out.filled == out.window:
                yield from out.close()
                rest = ids[room:]
                if len(rest):
                    out.open.append((doc_id, start + room, doc_tokens, rest))
                    out.filled = len(rest)
                seed = ids if len(rest) else None
                break


def pack_documents(docs: DataFrame, definition: str, end_id: int = 1, window: int = 2048,
                   shard: int = 1000) -> DataFrame:
    """One row per piece: doc_id, start (the document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id and offset in the sequence.

    Every id of every text, and the end id after it, lies in exactly one
    piece; a null or empty text is its end id alone. Repeated rows are packed
    once each, rows without a doc_id keep a null one. ``window`` should be a
    power of two. Memory of a task holds one shard.
    """
    parts = LineageCutter(docs.sparkSession, "packing")(cut_documents(docs, definition, end_id, window))
    counts = _corpus_counts(parts)
    rest = parts.where("doc_tokens IS NOT NULL")
    total, mean = rest.agg(F.count(F.lit(1)), F.avg(F.pmod("doc_tokens", F.lit(window)))).first()
    weights = np.log1p((total - counts + 0.5) / (counts + 0.5))
    wide = len(counts) > 1 << 16
    orders = id_orders(counts, weights)
    bounds: list[tuple[int, int]] = []

    def place(batches):
        for batch in batches:
            found = [np.frombuffer(ids, "<u4" if wide else "<u2") for ids in batch.column("rest").to_pylist()]
            near = [signature(ids, orders) if len(ids) else 0 for ids in found]
            part = [bisect_right(bounds, (x, doc_id or 0)) for x, doc_id in zip(near, batch.column("doc_id").to_pylist())]
            yield pa.record_batch([pa.array(near, pa.int64()), pa.array(part, pa.int32()), *batch.columns],
                                  names=["near", "part", *batch.schema.names])

    def work(batches):
        out, kept = WindowWriter(TaskContext.get().partitionId() << 36, window), []

        def pieces():
            nonlocal kept
            for doc_id, size, crcs, ids in rows(batches, "doc_id", "doc_tokens", "full_crcs", "rest"):
                for k, crc in enumerate(crcs):
                    yield from out.full(doc_id, k * window, crc, size)
                if ids:
                    kept.append((doc_id, len(crcs) * window, size, np.frombuffer(ids, "<u4" if wide else "<u2")))
                if len(kept) == shard:
                    yield from pack_shard(kept, out, weights, mean)
                    kept = []
            if kept:
                yield from pack_shard(kept, out, weights, mean)
            yield from out.close()

        yield from batched(pieces(), _PIECES, 10_000)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = rest.select("doc_id", "doc_tokens", "full_crcs", "rest")
    # The bounds between partitions come from a sample, every document from the whole table.
    sample = named.sample(min(1.0, SAMPLED * n / max(total, 1)), seed=1).mapInArrow(
        place, "near long, part int, doc_id long, doc_tokens long, full_crcs array<long>, rest binary")
    drawn = sorted((r.near or 0, r.doc_id or 0) for r in sample.select("near", "doc_id").toLocalIterator())
    bounds = [drawn[len(drawn) * k // n] for k in range(1, n)] if drawn else []
    near = named.mapInArrow(place, "near long, part int, doc_id long, doc_tokens long, full_crcs array<long>, rest binary")
    return (near.repartitionById(n, "part").sortWithinPartitions("near", "doc_id", "rest")
                .mapInArrow(work, ", ".join(f"{name} long" for name in _PIECES.names)))
