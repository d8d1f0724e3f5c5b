"""Helper transformations for edge DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, stack


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    endpoints = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select(endpoints, *edges.drop("src", "dst").columns)


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints in a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Add self-loops, flagged by ``stays``, and the join keys ``node`` and ``active``.

    Active nodes match their outgoing edges and self-loop; inactive nodes match only the self-loop.
    A single join both propagates updates and preserves existing state, so each step reads its
    state once and chaining steps does not double the query plan.
    """
    outgoing = edges.withColumnRenamed("src", "node").selectExpr(
        "*", "true active", "false stays"
    )
    self_loops = distinct_nodes(edges).selectExpr(
        "node", "node dst", "explode(array(true, false)) active", "true stays"
    )
    return outgoing.unionByName(self_loops, allowMissingColumns=True)
