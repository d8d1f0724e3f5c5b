"""Tests for graph algorithms on topologies that need many iterations: chains, stars and rings."""

import datetime as dt
import itertools
import random

import pytest

from airledger.operators.graph.communities import detect_communities
from airledger.operators.graph.components import connected_components
from airledger.operators.graph.pagerank import pagerank
from airledger.operators.graph.paths import earliest_arrivals, shortest_path_lengths
from tests.builders import make_df
from tests.compare import assert_same_rows, rows
from tests.graphs import compute_exact_pagerank, compute_hop_distances

EDGE_SCHEMA = "src string, dst string, weight long"


def chain(prefix: str, length: int) -> list[tuple[str, str, int]]:
    return [(f"{prefix}{n}", f"{prefix}{n + 1}", 1) for n in range(length)]


def make_star_graph(num_spokes: int) -> list[tuple[str, str, int]]:
    return [
        edge
        for n in range(num_spokes)
        for edge in (("hub", f"s{n}", n + 1), (f"s{n}", "hub", 1))
    ]


def test_connected_components_handles_varying_diameters(spark):
    edges = [
        *chain("a", 60),
        *make_star_graph(20),
        ("loop", "loop", 1),
        ("a1", "a0", 1),
    ]
    nodes = {"alone", *(node for edge in edges for node in edge[:2])}
    undirected_edges = edges + [(dst, src, weight) for src, dst, weight in edges]
    reachable = {node: compute_hop_distances(node, undirected_edges) for node in nodes}
    nodes_df = make_df(spark, "node string", [(node,) for node in nodes])
    assert_same_rows(
        connected_components(nodes_df, make_df(spark, EDGE_SCHEMA, edges)),
        [(node, min(members), len(members)) for node, members in reachable.items()],
    )


def test_shortest_path_lengths_with_more_than_64_nodes(spark):
    edges = [
        *chain("a", 10),
        *make_star_graph(70),
        ("a10", "hub", 1),
        ("s3", "end", 1),
        *chain("b", 2),
    ]
    expected = [
        (source, target, hops)
        for source in {edge[0] for edge in edges}
        for target, hops in compute_hop_distances(source, edges).items()
        if hops
    ]
    assert_same_rows(
        shortest_path_lengths(make_df(spark, EDGE_SCHEMA, edges)), expected
    )


def test_pagerank_within_tolerance_with_dangling_nodes(spark):
    edges = [
        *make_star_graph(30),
        *chain("a", 12),
        ("hub", "a0", 50),
        ("x", "y", 3),
        ("y", "x", 9),
    ]
    scores = dict(rows(pagerank(make_df(spark, EDGE_SCHEMA, edges))))
    assert scores == pytest.approx(compute_exact_pagerank(edges), rel=1e-3)


def test_pagerank_rejects_non_convergent_damping_factor(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank(make_df(spark, EDGE_SCHEMA, []), damping=1)


def test_detects_communities_in_ring_of_cliques(spark):
    cliques = [[f"{prefix}{n}" for n in range(5)] for prefix in "abcd"]
    edges = [
        (*pair, 3) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges += [("a0", "b1", 1), ("b0", "c1", 1), ("c0", "d1", 1), ("d0", "a1", 1)]
    singletons_df = make_df(
        spark, "node string, group string", [(n, n) for c in cliques for n in c]
    )
    communities_df = detect_communities(
        make_df(spark, EDGE_SCHEMA, edges), singletons_df
    )
    assert rows(communities_df, "node", "community") == [
        (n, c[0]) for c in cliques for n in c
    ]


def test_earliest_arrivals_respect_minimum_connection_time(spark):
    rng = random.Random(0)
    start = dt.datetime(2021, 7, 1)
    step = dt.timedelta(minutes=30)
    legs = [(f"n{n}", f"n{n + 1}", 2 * n, 2 * n + 1) for n in range(12)]
    legs += [
        ("n0", "too early", -1, 1),
        ("n1", "too tight", 1, 2),
        ("n0", "n12", 0, 500),
    ]
    for departure in rng.choices(range(10, 80), k=120):
        legs.append(
            (*(f"n{n}" for n in rng.sample(range(25), 2)), departure, departure + 15)
        )
    earliest = {"n0": -1}
    for src, dst, departure, arrival in sorted(legs, key=lambda leg: leg[2]):
        if src in earliest and departure > earliest[src]:
            earliest[dst] = min(arrival, earliest.get(dst, arrival))
    timetable_df = make_df(
        spark,
        "src string, dst string, departs timestamp, arrives timestamp",
        [
            (src, dst, start + departure * step, start + arrival * step)
            for src, dst, departure, arrival in legs
        ],
    )
    assert_same_rows(
        earliest_arrivals(timetable_df, "n0", start.replace(tzinfo=dt.UTC), step),
        [
            (node, start + arrival * step)
            for node, arrival in earliest.items()
            if node != "n0"
        ],
    )
