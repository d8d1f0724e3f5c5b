"""Connected components by iterative graph contraction.

In each step, every node selects a leader from itself and its neighbors, and only edges between
different leaders are retained. The highest-degree node is selected, which contracts a star in one
step. Ties are broken by a different hash in each step, so even long chains shrink by a constant
factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, xxhash64

from airledger.operators.graph.edges import symmetrize_edges
from airledger.operators.graph.loop import GraphLoop
from airledger.operators.joins import join_salted


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    degrees = edges.groupBy("dst").count()
    self_loops = degrees.withColumn("src", col("dst"))
    priority = struct("count", xxhash64("dst", lit(step)), "dst")
    candidates = edges.join(degrees, "dst").unionByName(self_loops)
    return candidates.groupBy("src").agg(max_by("dst", priority).alias("leader"))


def _resolve_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each leader with the one it was merged into in later steps, if any."""
    joined = leaders.join(next_leaders.toDF("leader", "next"), "leader", "left")
    return joined.select("src", coalesce("next", "leader").alias("leader"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").filter(col("src") != col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and ``component_size``.

    Edges are treated as undirected, and an isolated node forms its own component.
    """
    with GraphLoop(nodes.sparkSession) as loop:
        edges, leader_history = loop.save(_simplify_edges(symmetrize_edges(edges))), []
        while not edges.isEmpty():
            leaders = loop.save(_select_leaders(edges, len(leader_history)))
            contracted = (
                edges.toDF("old_src", "old_dst")
                .join(leaders.toDF("old_src", "src"), "old_src")
                .join(leaders.toDF("old_dst", "dst"), "old_dst")
            )
            edges = loop.save(_simplify_edges(contracted))
            leader_history.append(leaders)
        final_leaders = edges.toDF("src", "leader")
        for leaders in reversed(leader_history):
            final_leaders = _resolve_leaders(leaders, final_leaders)
        labels = loop.keep(
            _resolve_leaders(
                nodes.selectExpr("node AS src", "node AS leader"), final_leaders
            )
        )
    components = labels.groupBy("leader").agg(
        F.min("src").alias("component"), count("*").alias("component_size")
    )
    labeled_nodes = join_salted(labels, components, ["leader"], "inner")
    return labeled_nodes.select(col("src").alias("node"), "component", "component_size")
