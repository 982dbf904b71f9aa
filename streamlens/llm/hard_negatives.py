"""Hard negatives: rows of another label that score just below a positive.

Vectors are compared by integer inner product of their components times 256,
rounded down. Rows are dealt into groups of bounded size, and all anchors
stream past each group. A group keeps its rows in buckets by length, and each
bucket has a sorted list of values per coordinate. For an anchor and the least
score that can still matter to it, the length of a bucket's longest row gives
the widest angle a match may have. On each of the anchor's largest coordinates
(its focus) that angle leaves a range of feasible values; rows within all the
ranges are candidates and are scored exactly. Where the ranges rule out little,
the whole bucket is scored at once. The result is exact either way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import LineageCutter

SCALE = 256
BUCKET = 4096
# Rows in a group at most, and at least where more groups keep all cores busy.
GROUP, SMALL_GROUP = 65_536, 4096
FOCUS = 3
# Anchors compared with a bucket at once.
BLOCK = 256
# Longer rows could have scores that no 64-bit integer holds.
LONGEST = 2.0 ** 31
_FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "want", "vec_id", "score")])


def whole_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """vec_id, label and vector (the components' floors as doubles), one row
    per vec_id: the smallest by label and vector where it repeats. Rows without
    an id or label, or with a null, non-finite or far too large component, are
    left out, and so are vectors of another length than most have."""
    v = F.col("vector")
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.when(
        F.abs(x) < LONGEST, F.floor(x * SCALE).cast("double")))
    found = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                         whole.alias("vector"))
    found = found.where(F.forall(v, lambda x: x.isNotNull()) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                        & (F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x) < LONGEST ** 2))
    sizes = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (found.where(F.size("vector") == (sizes.n if sizes else 0)).groupBy("vec_id")
                 .agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


@dataclass
class Anchors:
    """Anchors with their wanted ranges of scores, and the best found so far."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray   # (anchor, want): least score that counts
    high: np.ndarray  # (anchor, want): largest one
    k: int

    def __post_init__(self):
        self.need = self.low.copy()
        self.found = np.zeros((4, 0), dtype=np.int64)  # anchor's place, want, vec_id, score

    def offer(self, at: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the ``k`` best of each want among these and the earlier ones."""
        rows = [self.found]
        for want in range(self.low.shape[1]):
            fits = (scores >= self.need[at, want]) & (scores <= self.high[at, want])
            rows.append(np.array([at[fits], np.full(fits.sum(), want), vec_ids[fits], scores[fits]]))
        every = np.concatenate(rows, axis=1)
        every = every[:, np.lexsort((every[2], -every[3], every[1], every[0]))]
        group = every[0] * self.low.shape[1] + every[1]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        self.found = every[:, rank < self.k]
        last = every[:, rank == self.k - 1]
        self.need[last[0], last[1]] = last[3]


class Bucket:
    """Rows of similar length with a sorted list per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths[0]
        self.directions = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, 0)

    def candidates(self, direction: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows that may have this cosine or more, or None if most of them may.

        A row within the angle b of the anchor is between a - b and a + b away
        from an axis that is at the angle a from the anchor."""
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        away, turn = np.arccos(np.clip(direction[focus], -1, 1)), np.arccos(cosine)
        least = np.cos(np.minimum(away + turn, np.pi)) - 1e-9
        most = np.cos(np.maximum(away - turn, 0)) + 1e-9
        ends = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right"))
                for f, a, b in zip(focus, least, most)]
        best = min(range(len(focus)), key=lambda i: ends[i][1] - ends[i][0])
        if ends[best][1] - ends[best][0] > len(self.ids) // 4:
            return None
        rows = self.order[slice(*ends[best]), focus[best]]
        values = self.directions[np.ix_(rows, focus)]
        return rows[((values >= least) & (values <= most)).all(axis=1)]

    def search(self, anchors: Anchors, same_label: bool) -> None:
        """Offer the anchors all rows here that can matter to them."""
        need = anchors.need.min(axis=1)
        lengths = np.linalg.norm(anchors.vectors, axis=1)
        cosine = np.where(need > 0, need / np.maximum(lengths * self.longest, 1), -1.0) - 1e-9
        whole = []
        for at in np.flatnonzero(cosine <= 1):
            rows = self.candidates(anchors.vectors[at] / max(lengths[at], 1), cosine[at]) if cosine[at] > 0 else None
            if rows is None:
                whole.append(at)
                continue
            rows = rows[((self.labels[rows] == anchors.labels[at]) == same_label) & (self.ids[rows] != anchors.ids[at])]
            scores = inner_products(anchors.vectors[at][None], self.vectors[rows])[0]
            anchors.offer(np.full(len(rows), at), self.ids[rows], scores)
        if whole:
            whole = np.array(whole)
            scores = inner_products(anchors.vectors[whole], self.vectors)
            fits = ((scores >= need[whole, None]) & ((anchors.labels[whole, None] == self.labels) == same_label)
                    & (anchors.ids[whole, None] != self.ids))
            at, row = np.nonzero(fits)
            anchors.offer(whole[at], self.ids[row], scores[at, row])


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of integer vectors that are held as doubles."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), dtype=np.int64)
    bound = np.sqrt((a * a).sum(axis=1).max() * (b * b).sum(axis=1).max())
    if bound < 2.0 ** 52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def best_matches(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, want, vec_id, score): for each of an anchor's wanted score
    ranges (arrays ``low`` and ``high``) the ``k`` best rows whose label is, or
    is not, the anchor's. Ties go to the smaller vec_id."""
    count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    groups = max(-(-count // GROUP), min(cores, -(-count // SMALL_GROUP)), 1)
    none = F.lit(None).cast("array<long>")
    held = rows.select(F.expr(f"pmod(xxhash64(vec_id), {groups})").cast("int").alias("group"), F.lit(0).alias("turn"),
                       "vec_id", "label", "vector", none.alias("low"), none.alias("high"))
    passing = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(1).alias("turn"),
                             "vec_id", "label", "vector", "low", "high")

    def work(batches):
        group, kept, buckets = None, [], None

        def built():
            ids, labels, vectors = (np.concatenate(part) for part in zip(*kept))
            lengths = np.linalg.norm(vectors, axis=1)
            order = np.lexsort((ids, -lengths))
            return [Bucket(ids[part], labels[part], vectors[part], lengths[part])
                    for part in np.split(order, range(BUCKET, len(order), BUCKET))]

        for batch in batches:
            # A batch can hold the end of one group and the start of the next.
            keys = np.asarray(batch.column("group")) * 2 + np.asarray(batch.column("turn"))
            edges = sorted({*range(0, len(keys), BLOCK), *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)})
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                if keys[a] // 2 != group:
                    group, kept, buckets = keys[a] // 2, [], None
                ids, labels = (np.asarray(part.column(c)) for c in ("vec_id", "label"))
                if keys[a] % 2 == 0:
                    kept.append((ids, labels, _vectors(part.column("vector"))))
                elif kept:
                    buckets = buckets or built()
                    some = Anchors(ids, labels, _vectors(part.column("vector")), _vectors(part.column("low")),
                                   _vectors(part.column("high")), k)
                    for bucket in buckets:
                        bucket.search(some, same_label)
                    at, want, vec_ids, scores = some.found
                    yield pa.record_batch([ids[at], want, vec_ids, scores], schema=_FOUND)

    found = (held.unionByName(passing).repartition(groups, "group").sortWithinPartitions("group", "turn")
                 .mapInArrow(work, ", ".join(f"{name} long" for name in _FOUND.names)))
    order = Window.partitionBy("anchor_id", "want").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(table: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Anchors are the rows where ``is_anchor``, an expression over
    vec_id, holds. An anchor's positives are the best other rows of its label;
    the negatives of each are the best rows of other labels that score between
    ``least`` and ``most`` percent of it. Ties go to the smaller id. Anchors
    without a positive, and positives without a negative, give no row. Which
    rows take part is told at :func:`whole_vectors`."""
    cut = LineageCutter(table.sparkSession, "hard-negatives")
    rows = cut(whole_vectors(table, vec_id, vector, label))
    anchors = rows.where(is_anchor)
    any_score = anchors.withColumn("low", F.array(F.lit(-2 ** 63).cast("long"))) \
                       .withColumn("high", F.array(F.lit(2 ** 63 - 1).cast("long")))
    near = cut(best_matches(rows, any_score, positives, same_label=True)
               .select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                       F.col("score").alias("positive_score")))
    # Percent of a score as whole numbers; places without a positive want nothing.
    score = F.col("positive_score").cast("decimal(20,0)")
    ranges = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        "place", F.ceil(score * least / 100).cast("long").alias("low"),
        F.floor(score * most / 100).cast("long").alias("high")))).alias("wants"))
    fill = lambda side, value: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda n: F.coalesce(
        F.try_element_at(F.col("wants"), n)[side], F.lit(value).cast("long"))).alias(side)
    asked = anchors.join(ranges.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "vector", fill("low", 2 ** 63 - 1), fill("high", -2 ** 63))
    found = best_matches(rows, asked, negatives, same_label=False).withColumn("place", F.col("want") + 1)
    return found.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
