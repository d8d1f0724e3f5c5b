"""Brute-force reference implementations for validating the distributed graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

Edges = Sequence[tuple[str, str, int]]


def compute_hop_distances(source: str, edges: Edges) -> dict[str, int]:
    """Return the BFS distance to every node reachable from the source, including the source."""
    adjacency = defaultdict(list)
    for src, dst, _ in edges:
        adjacency[src].append(dst)
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def compute_exact_pagerank(edges: Edges, damping: float = 0.85) -> dict[str, float]:
    """Solve the PageRank linear system, redistributing the scores of dangling nodes uniformly."""
    node_index = {
        node: i for i, node in enumerate(sorted({n for e in edges for n in e[:2]}))
    }
    size = len(node_index)
    weights = np.zeros((size, size))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - damping * transition.T, np.full(size, (1 - damping) / size)
    )
    return dict(zip(node_index, scores))


def modularity(edges: Edges, communities: Mapping[str, object]) -> float:
    """Compute the modularity of a community assignment, treating edges as undirected."""
    total, internal, strengths = 0, 0, Counter()
    for src, dst, weight in edges:
        total += weight
        internal += weight * (communities[src] == communities[dst])
        strengths[communities[src]] += weight
        strengths[communities[dst]] += weight
    return internal / total - sum(
        (strength / 2 / total) ** 2 for strength in strengths.values()
    )
