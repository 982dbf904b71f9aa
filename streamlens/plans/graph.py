"""Graph jobs over edge changes: live edges, connected components, and
component counts at every hour boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators import graph
from streamlens.session import LineageCutter
from streamlens.sources.tables import read_table


def component_labels(changes: DataFrame) -> DataFrame:
    """Component of every vertex of the graph left after all changes."""
    return graph.components(graph.live_edges(changes))


def hourly_component_counts(changes: DataFrame, every_us: int = 3_600_000_000) -> DataFrame:
    """Per hour boundary: live edges, vertices, components and the size of
    the largest component of the graph formed by earlier changes."""
    cut = LineageCutter(changes.sparkSession, "edge-spans")
    spans = cut(graph.edge_spans(changes, every_us))
    boundaries = cut(graph.snapshot_boundaries(changes, every_us))
    stats = graph.components_over_time(spans, boundaries.count())
    # Edges that start or end their life at each boundary, summed up over time.
    steps = spans.select(F.inline(F.array(F.struct(F.col("first").alias("boundary"), F.lit(1).alias("step")),
                                          F.struct((F.col("last") + 1).alias("boundary"), F.lit(-1).alias("step")))))
    steps = steps.groupBy("boundary").agg(F.sum("step").alias("step"))
    # One row per boundary from here on.
    order = Window.orderBy("boundary")
    out = boundaries.join(steps, "boundary", "left").join(stats, "boundary", "left")
    out = out.withColumn("live_edges", F.sum(F.coalesce("step", F.lit(0))).over(order))
    return out.select("snapshot_at",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("live_edges", "vertices", "components", "largest")])


# -- jobs over stored tables -------------------------------------------------

def live_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.live_edges(read_table(spark, base_dir, "edge_changes"))


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return component_labels(read_table(spark, base_dir, "edge_changes"))


def component_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_component_counts(read_table(spark, base_dir, "edge_changes"))


# Jobs over a folder of stored tables, for the command line.
JOBS = (
    "live_edges",
    "connected_components",
    "component_counts_hourly",
)


# -- reference SQL (DuckDB) over the same tables -----------------------------

LIVE_EDGES_SQL = """
SELECT node_a, node_b, arg_max(ts, (ts, change_id)) AS added_at
FROM (SELECT least(src, dst) AS node_a, greatest(src, dst) AS node_b, ts, change_id, op FROM edge_changes)
GROUP BY 1, 2
HAVING arg_max(op, (ts, change_id)) = 'add'
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT node_a AS u, node_b AS v FROM ({LIVE_EDGES_SQL}) l
  UNION SELECT node_b, node_a FROM ({LIVE_EDGES_SQL}) l),
reach(node, other) USING KEY (node, other) AS (
  SELECT u, u FROM e
  UNION SELECT r.node, e.v FROM reach r JOIN e ON e.u = r.other),
comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)
SELECT node AS node_id, component_id, (count(*) OVER (PARTITION BY component_id))::BIGINT AS component_size
FROM comp
"""
