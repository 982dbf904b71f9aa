"""Graphs from edge changes: live edges and connected components.

Components are found by repeated graph contraction (hooking by hashed
priority, then renaming), all as DataFrame joins and aggregations; see
:func:`components`. The driver only loops over rounds and reads one count
per round.

Several graphs can be solved at once: ``group`` columns (for example a
snapshot time) are part of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators import scans
from streamlens.session import LineageCutter

# Links (in both directions) that one task may finish: a few dozen megabytes.
SMALL = 1_000_000


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Changes with the undirected edge as (node_a <= node_b). Every row is a
    change; an edge is live after ``add`` (compared exactly) and after no other
    op."""
    return changes.select(
        "change_id", "ts", "op",
        F.least("src", "dst").alias("node_a"), F.greatest("src", "dst").alias("node_b"))


def live_edges(changes: DataFrame) -> DataFrame:
    """Edges whose last change (by ts, then change_id) is an addition, with
    the time of that change. Repeated rows and removals of absent edges have
    no effect; one aggregation per edge, combined map-side."""
    norm = normalized_changes(changes)
    last = norm.groupBy("node_a", "node_b").agg(
        F.max_by(F.struct("op", "ts"), F.struct("ts", "change_id")).alias("last"))
    return (last.where(F.col("last.op") == "add")
                .select("node_a", "node_b", F.col("last.ts").alias("added_at")))


def _rank(node: Column) -> Column:
    """Hook priority of a node: a hash of its id, ties broken by the id."""
    return F.struct(F.xxhash64(node).alias("h"), node.alias("id"))


def _roots(u: np.ndarray, v: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that each of the nodes 0 to ``nodes`` is linked to."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[u], root[v])
        if (root[u] == low).all() and (root[v] == low).all() and (root[root] == root).all():
            return root
        np.minimum.at(root, root[u], low)
        np.minimum.at(root, root[v], low)
        root = root[root]


def _contracted(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group, u, q): each node and the smallest one of its component, for few
    links that name both directions (a loop once)."""
    schema = links.select(*group, "u", F.col("u").alias("q")).schema

    def work(batches):
        read = [batch for batch in batches if len(batch)]
        if not read:
            return
        table = pa.Table.from_batches(read).combine_chunks()
        part = np.zeros(len(table), dtype=np.int64)
        for name in group:
            code = table[name].combine_chunks().dictionary_encode()
            part = part * (len(code.dictionary) + 1) + np.asarray(code.indices.fill_null(len(code.dictionary)))
        u, v = (np.asarray(table[c]) for c in ("u", "v"))
        ids, place = np.unique(u, return_inverse=True)
        nodes, first, at = np.unique(part * len(ids) + place, return_index=True, return_inverse=True)
        other = np.searchsorted(nodes, part * len(ids) + np.searchsorted(ids, v))
        found = table.select([*group, "u"]).take(first)
        yield from found.append_column("q", pa.array(u[first][_roots(at, other, len(nodes))])).to_batches(50_000)

    return links.coalesce(1).mapInArrow(work, schema)


def labels(edges: DataFrame, group: Sequence[str] = (), src: str = "node_a", dst: str = "node_b") -> DataFrame:
    """(group, node, label): every end of an undirected edge with a node of its
    component, the same one for the whole component (per ``group``).

    Each round contracts the graph. Every linked node hooks to the neighbour
    of lowest hashed priority if that is lower than its own, and is renamed
    to its hook's hook. A node is only ever renamed to a node of its own
    component, and renaming both ends of every edge keeps connectivity.
    Edges that end up inside one name are dropped, so the edge set shrinks
    every round; rounds stop when none is left. Hashed priorities make
    chains of hooks short whatever the id order, so about log(n) rounds are
    needed even on a path numbered end to end. Once at most ``SMALL`` links are
    left, one task finishes them, which saves the last rounds' many small jobs.

    A round's names cover only the nodes that still had links, so they are
    joined at the end, the last and smallest first. What rounds store lies
    below ``spark.checkpoint.dir``, a lost executor costs at most a round, and
    only the result stays there.
    """
    group = list(group)
    cut = LineageCutter(edges.sparkSession, "components")
    e = edges.select(*group, F.explode(F.array(F.struct(F.col(src).alias("u"), F.col(dst).alias("v")),
                                               F.struct(F.col(dst).alias("u"), F.col(src).alias("v")))).alias("e"))
    pairs = cut(e.select(*group, "e.*").distinct())
    if pairs.count() <= SMALL:
        found = cut(_contracted(pairs, group))
        cut.forget(1)
        return found.select(*group, F.col("u").alias("node"), F.col("q").alias("label"))
    links, names = pairs.where("u != v"), []
    while left := links.count():
        if left <= SMALL:
            names.append(cut(_contracted(links, group)))
            break
        best = links.groupBy(*group, "u").agg(F.min(_rank(F.col("v"))).alias("m"))
        hooks = best.select(*group, "u", F.when(F.col("m") < _rank(F.col("u")), F.col("m.id"))
                            .otherwise(F.col("u")).alias("p"))
        up = hooks.select(*group, F.col("u").alias("p"), F.col("p").alias("pp"))
        name = cut(hooks.join(up, [*group, "p"], "left")
                        .select(*group, "u", F.coalesce("pp", "p").alias("q")))
        names.append(name)
        name_v = name.select(*group, F.col("u").alias("v"), F.col("q").alias("qv"))
        links = cut(links.join(name, [*group, "u"]).join(name_v, [*group, "v"])
                         .where(F.col("q") != F.col("qv"))
                         .select(*group, F.col("q").alias("u"), F.col("qv").alias("v"))
                         .distinct())
        if cut.steps > 3:  # the first step's pairs are read again below
            cut.forget(cut.steps - 2)
    found = pairs.select(*group, F.col("u").alias("node")).distinct()
    if names:
        last = names[-1]
        for name in reversed(names[:-1]):
            later = last.select(*group, F.col("u").alias("q"), F.col("q").alias("later"))
            last = name.join(later, [*group, "q"], "left").select(*group, "u", F.coalesce("later", "q").alias("q"))
        found = found.join(last.withColumnRenamed("u", "node"), [*group, "node"], "left")
    else:
        found = found.withColumn("q", F.col("node"))
    found = cut(found.select(*group, "node", F.coalesce("q", "node").alias("label")))
    cut.forget(*range(1, cut.steps))
    return found


def components(edges: DataFrame, group: Sequence[str] = (), src: str = "node_a",
               dst: str = "node_b") -> DataFrame:
    """Connected components of undirected ``edges`` (per ``group``), found by
    :func:`labels`.

    Returns one row per vertex: group columns, node_id, component_id (the
    smallest node id of its component) and component_size. A self-loop makes
    its node a vertex of its own component.
    """
    group = list(group)
    found = labels(edges, group, src, dst)
    comps = found.groupBy(*group, "label").agg(F.min("node").alias("component_id"),
                                              F.count(F.lit(1)).alias("component_size"))
    return (found.join(comps, [*group, "label"])
                 .select(*group, F.col("node").alias("node_id"), "component_id", "component_size"))


def edge_spans(changes: DataFrame, every_us: int = 3_600_000_000) -> DataFrame:
    """When each edge was live: node_a, node_b and the numbers ``first`` and
    ``last`` of the boundaries it lived at, counted from the start of the first
    interval that holds a change. An edge is live at a boundary if its last
    change before it is an addition."""
    norm = normalized_changes(changes)
    # At one instant only an edge's last change (by change_id) counts.
    instant = (norm.groupBy("node_a", "node_b", F.unix_micros("ts").alias("t"))
                   .agg(F.max_by("op", "change_id").alias("op")))
    # Time of the edge's next change, by a blocked scan: an edge changed very
    # often is spread over time blocks instead of one task.
    span = scans.next_min(instant, "t", "t", "next_t", keys=["node_a", "node_b"])
    interval = lambda t: ((t - F.pmod(t, F.lit(every_us))) / every_us).cast("long")
    low, high = (interval(changes.select(edge(F.unix_micros("ts"))).scalar()) for edge in (F.min, F.max))
    return span.where(F.col("op") == "add").select(
        "node_a", "node_b", (interval(F.col("t")) + 1 - low).alias("first"),
        F.coalesce(interval(F.col("next_t")) - low, high + 1 - low).alias("last")).where("first <= last")


def _tree_nodes(depth: int, fan: int) -> Column:
    """The fewest nodes of a tree over boundary numbers whose ranges make up
    ``first`` to ``last``: an array of (level, place), the root at level 0."""
    at = lambda level: lambda place: F.struct(F.lit(level).alias("level"), place.alias("place"))
    found, above = [], None
    for level in range(depth + 1):
        size = fan ** (depth - level)
        low = F.expr(f"(first + {size - 1}) div {size}")
        high = F.expr(f"(last + 1) div {size} - 1")
        span = lambda a, b: F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<long>"))
        places = span(low, high)
        if above:
            places = F.when(above[0] <= above[1], F.concat(span(low, above[0] * fan - 1), span((above[1] + 1) * fan, high))) \
                      .otherwise(places)
        found.append(F.transform(places, at(level)))
        above = low, high
    return F.concat(*found)


def components_over_time(spans: DataFrame, boundaries: int, fan: int = 4) -> DataFrame:
    """Vertices, components and the largest component at each boundary, for
    edges that live from boundary ``first`` to ``last``.

    The time range is split into ``fan`` parts again and again. An edge belongs
    to the few largest parts that it lives through, about log(boundaries) of
    them, and not to each boundary. From the whole range down, a part's own
    edges are contracted once for all boundaries in it, and its smaller parts
    go on with the contracted nodes. Nodes that no edge further down touches
    are only counted. Boundaries without a live edge give no row.
    """
    depth = 0
    while fan ** depth < boundaries:
        depth += 1
    cut = LineageCutter(spans.sparkSession, "components-over-time")
    edges = cut(spans.select(F.explode(_tree_nodes(depth, fan)).alias("at"), F.col("node_a").alias("u"), F.col("node_b").alias("v"))
                     .select("at.level", "at.place", "u", "v"))
    nodes = counted = None  # (place, name, weight) and (place, vertices, components, largest)
    sums = (F.sum("weight").alias("vertices"), F.count(F.lit(1)).alias("components"), F.max("weight").alias("largest"))
    for level in range(depth + 1):
        named = labels(edges.where(F.col("level") == level), ["place"], "u", "v").toDF("place", "name", "new")
        weight = F.lit(1).cast("long")
        if nodes is None:
            weighed = named.withColumn("weight", weight)
        else:
            # A node that is met for the first time is one vertex.
            weighed = named.join(nodes, ["place", "name"], "full").withColumn("weight", F.coalesce("weight", weight))
        nodes = weighed.groupBy("place", F.coalesce("new", "name").alias("name")).agg(F.sum("weight").alias("weight"))
        if level == depth:
            break
        part = lambda at: F.expr(f"place div bigint(pow({fan}, level - {at}))")
        new = lambda end: named.select(F.col("place").alias("part"), F.col("name").alias(end), F.col("new").alias(f"new_{end}"))
        deeper = edges.where(F.col("level") > level).withColumn("part", part(level))
        deeper = deeper.join(new("u"), ["part", "u"], "left").join(new("v"), ["part", "v"], "left")
        # Both ends in one node that is live already: nothing left to tell.
        deeper = deeper.where("NOT (new_u <=> new_v) OR new_u IS NULL")
        edges = cut(deeper.select("level", "place", F.coalesce("new_u", "u").alias("u"), F.coalesce("new_v", "v").alias("v")).distinct())
        touched = edges.select(part(level + 1).alias("place"), F.explode(F.array("u", "v")).alias("name")).distinct() \
                       .withColumn("touched", F.lit(True))
        parts = F.explode(F.sequence(F.col("place") * fan, F.col("place") * fan + fan - 1)).alias("place")
        nodes = cut(nodes.select(parts, "name", "weight").join(touched, ["place", "name"], "left"))
        done = nodes.where("touched IS NULL").groupBy("place").agg(*sums)
        counted = done if counted is None else done.unionByName(counted.select(parts, "vertices", "components", "largest"))
        nodes = nodes.where("touched").drop("touched")
    every = nodes.groupBy("place").agg(*sums)
    every = every if counted is None else every.unionByName(counted)
    return every.groupBy(F.col("place").alias("boundary")).agg(
        F.sum("vertices").alias("vertices"), F.sum("components").alias("components"), F.max("largest").alias("largest"))


def snapshot_boundaries(changes: DataFrame, every_us: int = 3_600_000_000) -> DataFrame:
    """Every boundary from the start of the first interval holding a change
    to the end of the last one: its number from 0 and its time."""
    t = F.unix_micros("ts")
    b = changes.agg(F.min(t).alias("lo"), F.max(t).alias("hi"))
    lo = F.col("lo") - F.pmod(F.col("lo"), F.lit(every_us))
    hi = F.col("hi") - F.pmod(F.col("hi"), F.lit(every_us)) + F.lit(every_us)
    return b.select(F.posexplode(F.sequence(lo, hi, F.lit(every_us))).alias("boundary", "h")).select(
        F.col("boundary").cast("long").alias("boundary"), F.timestamp_micros("h").alias("snapshot_at"))
