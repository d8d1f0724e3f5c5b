"""Cover trees over a block of vectors, and dual-tree top-k inner product search.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and Curtin and
Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from dataclasses import dataclass, field

import numpy as np

from airledger.llm.batches import run_start_mask

NO_SCORE = np.iinfo(np.int64).min
LEAF_SIZE = 256

# Relative tolerance added to bounds so that rounding errors never prune a tie.
_SLACK = 1e-9


@dataclass
class Node:
    """A subset of a block's ``rows`` within ``radius`` of ``center``, itself one of the vectors."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm along the last axis."""
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors, dtype=np.float64))


def score_upper_bound(
    center_product: np.ndarray | float,
    query_norm: np.ndarray | float,
    query_radius: float,
    data_norm: np.ndarray | float,
    data_radius: np.ndarray | float,
) -> np.ndarray | float:
    """Return an upper bound on inner products between two balls, given that of their centers."""
    max_norm_product = (query_norm + query_radius) * (data_norm + data_radius)
    return center_product + max_norm_product * (1 + _SLACK) - query_norm * data_norm


def build_tree(vectors: np.ndarray, leaf_size: int = LEAF_SIZE) -> Node:
    """Build a cover tree with up to ``leaf_size`` vectors per leaf.

    A node shares its center with its first child (nesting), the children's centers are over half
    its radius apart (separation), and every inner child has at most half its radius (covering).
    """
    vectors = vectors.astype(np.float64)

    def build_node(center: np.ndarray, rows: np.ndarray) -> Node:
        members = vectors[rows]
        distances = l2_norms(members - center)
        node = Node(center, float(distances.max()), rows)
        if len(rows) <= leaf_size:
            return node
        if node.radius == 0:
            buckets = np.array_split(rows, -(-len(rows) // leaf_size))
            node.children = [Node(center, 0.0, bucket) for bucket in buckets]
            return node
        centers = [center]
        labels = np.zeros(len(rows), np.intp)
        while True:
            split_distances = distances * (np.bincount(labels)[labels] > leaf_size)
            if split_distances.max() <= node.radius / 2:
                break
            centers.append(members[split_distances.argmax()])
            new_distances = l2_norms(members - centers[-1])
            labels[new_distances < distances] = len(centers) - 1
            distances = np.minimum(distances, new_distances)
        node.children = [
            build_node(point, rows[labels == i]) for i, point in enumerate(centers)
        ]
        return node

    return build_node(vectors[0], np.arange(len(vectors)))


class DualTreeSearch:
    """Top-``k`` inner product search of a block of queries against a block of data vectors.

    Ties go to the smaller id, and self-matches (equal query and data ids) are excluded. ``floors``
    holds each query's minimum useful score; lower scores are pruned.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floors: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
    ):
        self._query_ids = query_ids
        self._data_ids = data_ids
        self._k = k
        # Doubles multiply far faster than longs, and are exact while all sums stay below 2^53.
        dtype = (
            np.float64
            if l2_norms(queries).max() * l2_norms(data).max() < 2**52
            else np.int64
        )
        self._queries = queries.astype(dtype)
        self._data = data.astype(dtype)
        self._floors = floors.copy()
        self._scores = np.full((len(queries), k), NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.pairs_scored = 0

    def run(
        self, leaf_size: int = LEAF_SIZE
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, data id and score of every result."""
        self._visit(
            build_tree(self._queries, leaf_size), [build_tree(self._data, leaf_size)]
        )
        rows, ranks = np.nonzero(self._scores != NO_SCORE)
        return self._query_ids[rows], self._ids[rows, ranks], self._scores[rows, ranks]

    def _visit(self, query: Node, candidates: list[Node]) -> None:
        """Search data nodes best-first for a query node, splitting the one with larger radius."""
        centers = np.array([node.center for node in candidates])
        radii = np.array([node.radius for node in candidates])
        bounds = score_upper_bound(
            centers @ query.center,
            l2_norms(query.center),
            query.radius,
            l2_norms(centers),
            radii,
        )
        for index in np.argsort(-bounds):
            node = candidates[index]
            if bounds[index] < self._floors[query.rows].min():
                return
            if node.children and (not query.children or node.radius >= query.radius):
                self._visit(query, node.children)
            elif query.children:
                for query_child in query.children:
                    self._visit(query_child, [node])
            else:
                self._score_leaves(query.rows, node.rows)

    def _score_leaves(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        scores = (self._queries[query_rows] @ self._data[data_rows].T).astype(np.int64)
        self.pairs_scored += scores.size
        ids_differ = self._query_ids[query_rows, None] != self._data_ids[data_rows]
        rows, cols = np.nonzero(ids_differ & (scores >= self._floors[query_rows, None]))
        if len(rows):
            self._keep_best(
                query_rows[rows], self._data_ids[data_rows[cols]], scores[rows, cols]
            )

    def _keep_best(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(rows)
        rows = np.append(rows, np.repeat(changed, self._k))
        ids = np.append(ids, self._ids[changed])
        scores = np.append(scores, self._scores[changed])
        order = np.lexsort((ids, ~scores, rows))
        top_k = order[
            np.flatnonzero(run_start_mask(rows[order]))[:, None] + np.arange(self._k)
        ]
        self._ids[changed], self._scores[changed] = ids[top_k], scores[top_k]
        self._floors[changed] = np.maximum(
            self._floors[changed], self._scores[changed, -1]
        )
