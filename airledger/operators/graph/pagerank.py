"""Weighted PageRank with a guaranteed error bound.

Scores are the solution of ``x = 1 + damping * P'x``, normalized to sum to 1. Normalization
redistributes the score of dangling nodes uniformly, so no step needs a global aggregate. If the
residual is at most ``e`` at every node, the relative error of every ``x`` is at most ``e``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from airledger.operators.graph.edges import distinct_nodes
from airledger.operators.graph.loop import GraphLoop

# Under-relaxation prevents scores from oscillating between a hub and its spokes.
_STEP_SIZE = 0.8
_STEPS_PER_CHECK = 20


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the share of a node's score sent along each edge or retained (``stays``)."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    share = _STEP_SIZE * damping * col("weight") / col("leaving")
    outgoing = edges.join(out_weights, "src").select("src", "dst", share, lit(False))
    self_loops = distinct_nodes(edges).select(
        "node", "node", lit(1 - _STEP_SIZE), lit(True)
    )
    return outgoing.union(self_loops).toDF("node", "dst", "share", "stays")


def _update_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    value = col("value")
    return (
        scores.join(transitions, "node")
        .groupBy(col("dst").alias("node"))
        .agg(
            (_STEP_SIZE + F.sum(value * col("share"))).alias("value"),
            F.sum(when(col("stays"), value)).alias("before"),
        )
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` within a relative ``tolerance``."""
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    # The final normalization can double the error of the raw scores.
    allowed_residual = tolerance / (2 + tolerance)
    max_residual = F.max(F.abs(col("value") - col("before"))) / _STEP_SIZE
    with GraphLoop(edges.sparkSession) as loop:
        transitions = loop.save(_build_transitions(loop.save(edges), damping))
        scores = transitions.filter("stays").select(
            "node", lit(1 / (1 - damping)).alias("value")
        )
        while True:
            for _ in range(_STEPS_PER_CHECK):
                scores = _update_scores(scores, transitions)
            scores, residual = loop.save_and_measure(scores, max_residual)
            if residual is None or residual <= allowed_residual:
                break
        normalized_score = col("value") / scores.agg(F.sum("value")).scalar()
        return loop.keep(scores.select("node", normalized_score.alias("score")))
