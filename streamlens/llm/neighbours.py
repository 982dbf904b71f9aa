"""Approximate nearest neighbours by cosine: NN-descent and greedy search.

Equal vectors become one node. The nodes are dealt over shards by a hash, and
each shard gets a graph of its own. A first neighbour list per node comes from
blocks of vectors that lie on the same side of random hyperplanes. NN-descent
then improves the lists: the neighbours of each node's neighbours are compared
with it, and the nearest are kept. A query walks the graph of every shard
greedily: it visits the neighbours of its best nodes until none of them is new.
How many of the true neighbours the walks find is measured on a sample of the
queries, compared with every vector; the walks widen until enough are found.
What was found is scored exactly, copies included.

Only queries and what they found cross between shards. Shards grow in number and
in size with the square root of the table, so a query's copies stay few and a
shard fits in a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import LineageCutter

# Vectors compared with each other in one block of a first list.
BLOCK = 512
# Queries compared with every vector to measure recall.
SAMPLE = 256
# Hyperplane orders of a shard: for its first lists, and for where walks start.
ORDERS = 2
# Queries that walk together, and nodes that each of them leaves in one step.
TOGETHER, AHEAD = 128, 64
_FOUND_DDL = "node long, near long, score float"
_GRAPH_DDL = "shard int, node long, sketch binary, links array<int>"


def _matrix(column: pa.Array, kind) -> np.ndarray:
    if not len(column):
        return np.zeros((0, 1), dtype=kind)
    if pa.types.is_binary(column.type):
        raw = b"".join(column.to_pylist())
        return np.frombuffer(raw, dtype=np.float16).astype(kind).reshape(len(column), -1)
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and vector (array of double) of the rows that have a direction:
    not null, no null or non-finite component, not all zero, and as long as
    most of the table's vectors are."""
    v = F.col("vector")
    found = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    found = found.where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(v, lambda x: x != 0) & F.col("vec_id").isNotNull())
    sizes = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("vector") == (sizes.n if sizes else 0))


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """node (smallest id), vector and the ``copies`` smallest ids of each
    distinct vector: no result needs more copies than that."""
    order = Window.partitionBy("hash", "vector").orderBy("vec_id")
    return (vectors.withColumn("hash", F.xxhash64("vector")).withColumn("n", F.dense_rank().over(order))
                   .where(F.col("n") <= copies).groupBy("hash", "vector")
                   .agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_set("vec_id")).alias("members"))
                   .drop("hash"))


def _sketches(nodes: DataFrame) -> DataFrame:
    """node and its direction in half precision, to build the graph with."""
    def work(batches):
        for batch in batches:
            v = _matrix(batch.column("vector"), np.float64)
            v /= np.abs(v).max(axis=1, keepdims=True)
            v = (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float16)
            yield pa.record_batch([batch.column("node"), pa.array([x.tobytes() for x in v], pa.binary())],
                                  names=["node", "sketch"])

    return nodes.select("node", "vector").mapInArrow(work, "node long, sketch binary")


# Scores of neighbour lists are compared in steps of 1 / STEPS. Which of several
# nodes on one step become neighbours is left to chance: if all nodes of a group
# of near copies chose the same few, no link would lead to the others.
STEPS = 512
# Rounding both vectors to half precision moves a score by up to 2**-10, and so
# the distance between two scores by up to twice that.
ROUNDING = 2.0 ** -9


def _within_rounding(pairs: DataFrame, k: int) -> DataFrame:
    """All pairs that can be among the ``k`` nearest of a node by exact scores."""
    node = Window.partitionBy("node")
    ranked = pairs.withColumn("n", F.row_number().over(node.orderBy(F.desc("score"), "near")))
    last = F.min(F.when(F.col("n") <= k, F.col("score"))).over(node)
    return ranked.withColumn("last", last).where(F.col("score") >= F.col("last") - ROUNDING).drop("n", "last")


def _orders(v: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(planes, places, order) for each hyperplane order of a shard: the rows of
    ``v`` sorted by their sides, and these sides as numbers."""
    found = []
    for seed in range(ORDERS):
        planes = np.random.default_rng(seed).standard_normal((v.shape[1], 48)).astype(np.float32)
        places = _sides(v, planes)
        order = np.argsort(places, kind="stable")
        found.append((planes, places[order], order))
    return found


def _sides(v: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return (v @ planes > 0).astype(np.int64) @ (1 << np.arange(planes.shape[1], dtype=np.int64))


def _nearest_of(ids: np.ndarray, near: np.ndarray, scores: np.ndarray, size: int, rng) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` nearest of each row's nodes, each once; the node itself, with
    a score of -2, fills lists that have fewer."""
    order = np.argsort(near, axis=1)
    near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
    scores[:, 1:][near[:, 1:] == near[:, :-1]] = -2
    scores[near == ids[:, None]] = -2
    steps = np.floor(scores * STEPS) + rng.random(scores.shape, dtype=np.float32)
    best = np.argpartition(-steps, size - 1, axis=1)[:, :size]
    near, scores = np.take_along_axis(near, best, 1), np.take_along_axis(scores, best, 1)
    return np.where(scores > -2, near, ids[:, None]), scores


def _backward(near: np.ndarray, size: int, rng) -> np.ndarray:
    """Up to ``size`` nodes, left to chance, that have each node in their list;
    the node itself fills the rest."""
    n = len(near)
    links = rng.permutation(near.size)
    links = links[np.argsort(near.ravel()[links], kind="stable")]
    to = near.ravel()[links]
    at = np.arange(len(to)) - np.searchsorted(to, np.arange(n))[to]
    found = np.repeat(np.arange(n)[:, None], size, axis=1)
    found[to[at < size], at[at < size]] = links[at < size] // near.shape[1]
    return found


def _descend(v: np.ndarray, size: int, rounds: int) -> np.ndarray:
    """The nodes linked with each row of ``v``: the ``size`` nearest found, and
    as many that have it in their list."""
    n, rng = len(v), np.random.default_rng(0)
    near, scores = np.repeat(np.arange(n)[:, None], size, axis=1), np.full((n, size), -2, dtype=np.float32)

    def improve(ids, others, found):
        return _nearest_of(ids, np.hstack([near[ids], others]), np.hstack([scores[ids], found]), size, rng)

    for _, _, order in _orders(v):
        for at in range(0, n, BLOCK):
            ids = order[at:at + BLOCK]
            near[ids], scores[ids] = improve(ids, np.tile(ids, (len(ids), 1)), v[ids] @ v[ids].T)
    for _ in range(rounds):
        some = rng.permuted(near, axis=1)[:, :(size + 1) // 2]
        links = np.hstack([some, _backward(near, (size + 1) // 2, rng)])
        for at in range(0, n, BLOCK):
            ids = np.arange(at, min(at + BLOCK, n))
            beyond = links[links[ids]].reshape(len(ids), -1)
            near[ids], scores[ids] = improve(ids, beyond, np.matmul(v[beyond], v[ids][:, :, None])[:, :, 0])
    return np.hstack([near, _backward(near, size, rng)])


def neighbour_graph(sketches: DataFrame, shards: int, size: int = 16, rounds: int = 1) -> DataFrame:
    """shard, node, sketch and links of every node. Links are places in the
    shard's nodes, sorted by node: the ``size`` nearest found after ``rounds``
    rounds of NN-descent, and links back."""
    def build(batches):
        # All rows of a partition are one shard.
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held)
            links = _descend(_matrix(rows["sketch"].combine_chunks(), np.float32), size, rounds)
            ends = pa.array(np.arange(len(links) + 1) * links.shape[1], pa.int32())
            links = pa.ListArray.from_arrays(ends, pa.array(links.ravel(), pa.int32()))
            yield from rows.append_column("links", links).to_batches(max_chunksize=10_000)

    placed = sketches.select(F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), "node", "sketch")
    return placed.repartitionById(shards, "shard").sortWithinPartitions("node").mapInArrow(build, _GRAPH_DDL)


def true_bounds(starts: DataFrame, sketches: DataFrame, k: int) -> DataFrame:
    """(node, bound, wanted) for a sample of ``starts``: the score of the k-th
    nearest of all other nodes, and k or how many others there are."""
    sample = (starts.orderBy(F.xxhash64("node"), "node").limit(SAMPLE)
                    .select("node", "sketch").collect())
    ids = np.array([r.node for r in sample], dtype=np.int64)
    a = np.array([np.frombuffer(r.sketch, np.float16) for r in sample], dtype=np.float32)

    def compare(batches):
        best = np.full((len(ids), k), -2, dtype=np.float32)
        for batch in batches:
            if len(ids) and len(batch):
                scores = a @ _matrix(batch.column("sketch"), np.float32).T
                scores[ids[:, None] == np.asarray(batch.column("node"))[None, :]] = -2
                best = -np.partition(-np.hstack([best, scores]), k - 1, axis=1)[:, :k]
        at, _ = np.nonzero(best > -2)
        yield pa.record_batch([pa.array(ids[at]), pa.array(best[best > -2])], names=["node", "score"])

    order = Window.partitionBy("node").orderBy(F.desc("score"))
    return (sketches.mapInArrow(compare, "node long, score float").withColumn("n", F.row_number().over(order))
                    .where(F.col("n") <= k).groupBy("node")
                    .agg(F.min("score").alias("bound"), F.count(F.lit(1)).alias("wanted")))


def _recall(seen: DataFrame, bounds: DataFrame) -> float:
    """Share of the true neighbours in ``bounds`` that have been visited."""
    # Sums in another order differ in the last bits of single precision.
    hits = seen.join(F.broadcast(bounds), "node").where("near != node AND score >= bound - 1e-5")
    found = hits.groupBy("node", "wanted").agg(F.least(F.count(F.lit(1)), "wanted").alias("hits")).agg(F.sum("hits")).first()[0]
    wanted = bounds.agg(F.sum("wanted")).first()[0]
    return (found or 0) / wanted if wanted else 1.0


def _walk(v: np.ndarray, links: np.ndarray, orders: list, queries: np.ndarray, width: int,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, node, score) of what walks from ``queries`` find: the ``k``
    nearest nodes, and all others that rounding may have put behind them.
    ``width`` nodes beside the query in the hyperplane orders are the start."""
    n, m = len(v), len(queries)
    width = max(width, k)
    half = -(-width // (2 * ORDERS))
    side = np.arange(-half, half + 1)
    new = np.hstack([order[np.clip(np.searchsorted(places, _sides(queries, planes))[:, None] + side, 0, n - 1)]
                     for planes, places, order in orders])
    # The row after the last node stands for no node.
    seen = np.zeros((m, n + 1), dtype=bool)
    seen[:, n] = True
    seen, rows = seen.ravel(), np.arange(m)[:, None] * (n + 1)
    links = np.vstack([links, np.full((1, links.shape[1]), n)])
    best, scores, is_open = np.zeros((m, 0), dtype=int), np.zeros((m, 0), dtype=np.float32), np.zeros((m, 0), dtype=bool)
    visited = []
    while True:
        new = np.sort(new, axis=1)
        fresh = ~seen.take(rows + new)
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        row, node = np.nonzero(fresh)[0], new[fresh]
        seen[row * (n + 1) + node] = True
        score = np.concatenate([np.einsum("ij,ij->i", v.take(node[i:i + 2048], 0), queries.take(row[i:i + 2048], 0))
                                for i in range(0, len(row) or 1, 2048)])
        visited.append((row, node, score))
        found = np.full(new.shape, -2, dtype=np.float32)
        found[fresh] = score
        best, scores, is_open = np.hstack([best, new]), np.hstack([scores, found]), np.hstack([is_open, fresh])
        if best.shape[1] > width:
            top = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            best, scores, is_open = (np.take_along_axis(x, top, 1) for x in (best, scores, is_open))
        if not is_open.any():
            break
        ahead = np.argsort(np.where(is_open, -scores, 3), axis=1)[:, :AHEAD]
        front = np.where(np.take_along_axis(is_open, ahead, 1), np.take_along_axis(best, ahead, 1), n)
        np.put_along_axis(is_open, ahead, False, 1)
        new = links[front].reshape(m, -1)
    row, node, score = (np.concatenate(x) for x in zip(*visited))
    last = -np.sort(-scores, axis=1)[:, :k][:, -1]
    kept = score >= last[row] - ROUNDING
    return row[kept], node[kept], score[kept]


def greedy_search(starts: DataFrame, graph: DataFrame, shards: int, width: int = 96, k: int = 6) -> DataFrame:
    """(node, near, score): the ``k`` nearest that a walk from each node in
    ``starts`` (node, sketch) finds in each shard, and those within rounding of
    them. A walk keeps its ``width`` best nodes and ends when the links of all
    of them have been followed."""
    def search(batches):
        held, shard = [], None
        for batch in batches:
            # A shard's own nodes come before the queries.
            own = len(batch) - batch.column("is_query").true_count
            if own:
                held.append(batch.slice(0, own))
            for at in range(own, len(batch) if held else 0, TOGETHER):
                if shard is None:
                    rows = pa.Table.from_batches(held).combine_chunks()
                    v = _matrix(rows["sketch"].combine_chunks(), np.float32)
                    shard = v, _matrix(rows["links"].combine_chunks(), np.int64), _orders(v)
                    nodes = rows["node"].to_numpy()
                part = batch.slice(at, TOGETHER)
                row, near, score = _walk(*shard, _matrix(part.column("sketch"), np.float32), width, k)
                yield pa.record_batch([part.column("node").take(pa.array(row)), pa.array(nodes[near]), pa.array(score)],
                                      names=["node", "near", "score"])

    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    queries = starts.select(everywhere, "node", "sketch", F.lit(None).cast("array<int>").alias("links"), F.lit(True).alias("is_query"))
    return (graph.withColumn("is_query", F.lit(False)).unionByName(queries).repartitionById(shards, "shard")
                 .sortWithinPartitions("is_query", "node").mapInArrow(search, _FOUND_DDL))


def nearest(table: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
            size: int = 16, rounds: int = 1, width: int = 96, recall: float = 0.92) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` (a column
    expression over vec_id) holds: query_id, rank (from 1), vec_id and score,
    the cosine in double precision. A row is no neighbour of its own; ties go
    to the smaller vec_id. Vectors without a direction take no part. Rows that
    repeat a vec_id with the same vector count once. ``size`` is the length of the
    graph's lists. ``width`` is where walks begin; it grows until they find the
    share ``recall`` of a sample's true neighbours, at last among all nodes."""
    cut = LineageCutter(table.sparkSession, "neighbours")
    vectors = cut(usable_vectors(table, vec_id, vector))
    nodes = cut(distinct_vectors(vectors, k + 1))
    queries = cut(vectors.where(is_query).withColumnRenamed("vec_id", "query_id").distinct()
                         .join(nodes.select("vector", "node"), "vector"))
    sketches = cut(_sketches(nodes))
    starts = cut(queries.select("node").distinct().join(sketches, "node"))
    n = sketches.count()
    shards = max(1, math.ceil(math.sqrt(n) / 24))
    graph = cut(neighbour_graph(sketches, shards, size, rounds))
    bounds = cut(true_bounds(starts, sketches, k))
    sample = starts.join(F.broadcast(bounds.select("node")), "node", "left_semi")
    while width < 2 * ORDERS * n and _recall(greedy_search(sample, graph, shards, width, k + 1), bounds) < recall:
        width += (width + 1) // 2
    found = cut(greedy_search(starts, graph, shards, width, k + 1))
    found = _within_rounding(found, k + 1).select("node", "near")
    pairs = (found.join(nodes.select(F.col("node").alias("near"), F.col("vector").alias("b"), "members"), "near")
                  .join(queries.select("query_id", "node", F.col("vector").alias("a")), "node"))
    schema = pa.schema([("query_id", pa.int64()), ("members", pa.list_(pa.int64())), ("score", pa.float64())])

    def exact(batches):
        for batch in batches:
            a, b = (_matrix(batch.column(c), np.float64) for c in ("a", "b"))
            score = np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
            yield pa.record_batch([batch.column("query_id"), batch.column("members"), score], names=schema.names)

    scored = pairs.select("query_id", "members", "a", "b").mapInArrow(
        exact, "query_id long, members array<long>, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.select("query_id", F.explode("members").alias("vec_id"), "score").where("vec_id != query_id")
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                  .select("query_id", "rank", "vec_id", "score"))
