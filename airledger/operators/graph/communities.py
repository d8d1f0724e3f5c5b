"""Community detection by modularity optimization, starting from an initial assignment.

Alternates the two phases of the Louvain method (Blondel et al., 2008): moving nodes to their best
community, and merging whole communities into larger ones. Moves within a step run in parallel and
can conflict, so a step is accepted only if it does not decrease modularity.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when, xxhash64

from airledger.operators.graph.edges import symmetrize_edges
from airledger.operators.graph.loop import GraphLoop

# If a step decreases modularity, retry with half and then a quarter of the candidates.
_SUBSAMPLING_FACTORS = (1, 2, 4)


@dataclass(frozen=True)
class _CommunityState:
    """A community assignment and its modularity.

    ``members`` holds each node's ``group`` and ``strength`` (weighted degree). ``ties`` holds each
    node's edge weight to its own and each adjacent community, and that community's strength.
    """

    members: DataFrame
    ties: DataFrame
    modularity: float


def _evaluate_communities(
    members: DataFrame, edges: DataFrame, total: float, loop: GraphLoop
) -> _CommunityState:
    members = loop.save(members)
    neighbor_weights = edges.join(
        members.withColumnRenamed("node", "dst"), "dst"
    ).selectExpr("src AS node", "group", "weight", "false AS is_own")
    community_weights = (
        neighbor_weights.union(members.selectExpr("node", "group", "0", "true"))
        .groupBy("node", "group")
        .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
        .join(
            members.select("node", "strength", col("group").alias("own_group")), "node"
        )
        .join(
            members.groupBy("group").agg(F.sum("strength").alias("group_strength")),
            "group",
        )
    )
    expected_weight = col("strength") / total * col("group_strength")
    excess_weight = F.sum(when(col("is_own"), col("weight") - expected_weight))
    return _CommunityState(
        members, *loop.save_and_measure(community_weights, excess_weight / total)
    )


def _find_best_communities(
    community_weights: DataFrame, total: float, may_move: Column
) -> DataFrame:
    """Select each node's community by highest modularity gain, assuming no other node moves.

    A singleton only joins a community of higher strength, which prevents two from swapping.
    """
    strength = col("strength")
    is_own = col("is_own")
    remaining_strength = col("group_strength") - when(is_own, strength).otherwise(0)
    gain = col("weight") - strength / total * remaining_strength
    candidate = struct("group_strength", "group")
    best = max_by(candidate, struct(gain, is_own, "group"))
    current = F.max(when(is_own, candidate))
    should_move = may_move & ((current["group_strength"] > strength) | (best > current))
    selected = when(should_move, best).otherwise(current)
    return community_weights.groupBy("node", "strength").agg(
        selected["group"].alias("group")
    )


def _move_nodes(grouping: _CommunityState, total: float, may_move: Column) -> DataFrame:
    return _find_best_communities(grouping.ties, total, may_move)


def _merge_communities(
    grouping: _CommunityState, total: float, may_move: Column
) -> DataFrame:
    """Merge each community, treated as one node, into its best target unless that also moves."""
    strengths = grouping.members.groupBy(col("group").alias("node")).agg(
        F.sum("strength").alias("strength")
    )
    community_weights = (
        grouping.ties.groupBy(
            col("own_group").alias("node"), "group", "group_strength", "is_own"
        )
        .agg(F.sum("weight").alias("weight"))
        .join(strengths, "node")
    )
    targets = (
        _find_best_communities(community_weights, total, may_move)
        .drop("strength")
        .toDF("group", "chosen")
    )
    stable_targets = targets.filter(col("group") == col("chosen")).select("chosen")
    merges = targets.join(stable_targets, "chosen", "left_semi")
    return grouping.members.join(merges, "group", "left").select(
        "node", "strength", coalesce("chosen", "group").alias("group")
    )


def _optimize_modularity(
    members: DataFrame,
    edges: DataFrame,
    total: float,
    tolerance: float,
    loop: GraphLoop,
) -> DataFrame:
    best = _evaluate_communities(members, edges, total, loop)
    for iteration in itertools.count():
        previous_modularity = best.modularity
        for step in (_move_nodes, _merge_communities):
            for factor in _SUBSAMPLING_FACTORS:
                may_move = xxhash64("node", lit(iteration)) % factor == 0
                candidate = _evaluate_communities(
                    step(best, total, may_move), edges, total, loop
                )
                if candidate.modularity >= best.modularity:
                    best = candidate
                if candidate.modularity >= best.modularity - tolerance:
                    break
        if best.modularity - previous_modularity <= tolerance:
            break
    return (
        best.members
        if best.modularity >= 0
        else best.members.withColumn("group", lit(0))
    )


def detect_communities(
    edges: DataFrame, seeds: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return the ``strength`` and ``community`` of each ``node`` in a weighted graph.

    Edges are treated as undirected, and each community is labeled with its smallest node.
    ``seeds`` provides every node's initial ``group``. The final modularity is non-negative and at
    least that of the seeds. The search stops when an iteration gains no more than ``tolerance``.
    """
    with GraphLoop(edges.sparkSession) as loop:
        undirected = loop.save(symmetrize_edges(edges.filter(col("src") != col("dst"))))
        total = undirected.agg(F.sum("weight")).first()[0]
        strengths = undirected.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("strength")
        )
        members = strengths.join(seeds, "node")
        if total:
            members = _optimize_modularity(members, undirected, total, tolerance, loop)
        labels = members.groupBy("group").agg(F.min("node").alias("community"))
        return loop.keep(
            members.join(labels, "group").select("node", "strength", "community")
        )
