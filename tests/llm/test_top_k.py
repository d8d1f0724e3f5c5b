"""Tests for cover-tree search against a brute-force all-pairs reference."""

import itertools
import math

import numpy as np
import pytest

from airledger.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    Node,
    build_tree,
    l2_norms,
)
from airledger.llm.queries import nearest_embeddings
from airledger.llm.top_k import quantize_embeddings, top_k_inner_products
from tests.builders import make_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import read_stored_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def compute_expected_top_k(
    queries: list[tuple], data: list[tuple], k: int
) -> list[tuple]:
    top_k = []
    for query_id, query in queries:
        candidates = [(vec_id, vector) for vec_id, vector in data if vec_id != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        top_k += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k])
        ]
    return top_k


def generate_clustered_vectors(
    num_vectors: int, dimensions: int, spread: int, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = rng.integers(-500, 500, (12, dimensions))
    noise = rng.integers(spread, size=(num_vectors, dimensions))
    return centers[rng.integers(12, size=num_vectors)] + noise


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = generate_clustered_vectors(900, 3, spread=60)

    def assert_invariants(node: Node) -> None:
        assert l2_norms(vectors[node.rows] - node.center).max() <= node.radius
        if not node.children:
            assert len(node.rows) <= 8
            return
        assert (node.children[0].center == node.center).all()
        assert sorted(
            np.concatenate([child.rows for child in node.children])
        ) == sorted(node.rows)
        for a, b in itertools.combinations(node.children, 2):
            assert l2_norms(a.center - b.center) > node.radius / 2
        for child in node.children:
            assert not child.children or child.radius <= node.radius / 2
            assert_invariants(child)

    assert_invariants(build_tree(vectors, leaf_size=8))


@pytest.mark.parametrize(
    ("spread", "scale"), [(1, 1), (3, 1), (40, 1), (40, 1_000_003)]
)
def test_pruning_skips_most_pairs_and_preserves_ties(spread, scale):
    data = generate_clustered_vectors(1200, 6, spread) * scale
    ids = np.random.default_rng(1).permutation(len(data))
    search = DualTreeSearch(ids[:60], data[:60], np.full(60, NO_SCORE), ids, data, k=7)
    actual = sorted(zip(*(column.tolist() for column in search.run(leaf_size=8))))
    records = list(zip(ids.tolist(), data.tolist()))
    assert actual == sorted(
        (q, v, s) for q, _, v, s in compute_expected_top_k(records[:60], records, 7)
    )
    assert search.pairs_scored < 0.3 * 60 * len(data)


def test_top_k_matches_reference_with_many_blocks_and_duplicate_vectors(spark):
    data = list(
        enumerate(
            [
                *generate_clustered_vectors(200, 4, 30).tolist(),
                *[[400, 0, 0, 1]] * 100,
                [0] * 4,
            ]
        )
    )
    df = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, data))
    result_df = top_k_inner_products(
        df.filter("vec_id % 3 = 0"), df, k=9, block_rows=25
    )
    assert_same_rows(result_df, compute_expected_top_k(data[::3], data, 9))


def test_top_k_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 7])]
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (1, [1, 2]), (None, [9]), (5, None), (6, [1, None])],
    )
    assert_same_rows(
        top_k_inner_products(df, df, 20),
        compute_expected_top_k(valid_rows, valid_rows, 20),
    )


def test_quantize_embeddings_floors_values_and_drops_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.01],
        None,
        [0.1, None],
        [math.nan],
        [math.inf],
        [-math.inf, 1.0],
    ]
    df = make_df(
        spark, "vec_id long, embedding array<float>", list(enumerate(embeddings))
    )
    assert rows(quantize_embeddings(df)) == [(0, [32, -1])]


def test_nearest_embeddings_query_matches_reference(spark, small_dir):
    embeddings = read_stored_rows(small_dir, "embeddings", "vec_id", "embedding")
    data = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    expected = compute_expected_top_k(
        [row for row in data if row[0] % 20 == 0], data, 20
    )
    assert_same_rows(nearest_embeddings(spark, small_dir), expected)
