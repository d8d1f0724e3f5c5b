"""Tests for source mixing against a pure-Python water-filling reference."""

from collections import Counter

import pytest

from airledger.llm.mixing import (
    mix_documents,
    named_weights,
    plan_mix,
    cyclic_weights,
    water_fill,
)
from airledger.llm.queries import source_mix
from airledger.session import temporary_setting
from tests.builders import make_df
from tests.compare import get_physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_stored_rows,
    with_conflicting_columns,
)

SOURCE_DOC_SCHEMA = "doc_id long, text string, source string"
CYCLIC_WEIGHTS = cyclic_weights([5, 2, 1])


def compute_expected_targets(source_sizes: dict) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while True:
        level = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        caps = {name: 2 * source_sizes[name] for name in weights}
        capped = {
            name: cap for name, cap in caps.items() if level * weights[name] > cap
        }
        if not capped:
            return targets | {name: level * weight for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_valid_plan(plan: list, docs: list[tuple]) -> None:
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in docs}
    source_sizes, sampled = {}, Counter()
    for doc_id, _, source in docs:
        source_sizes[source] = source_sizes.get(source, 0) + doc_sizes[doc_id]
    assert (
        len(plan) == len(docs) and {row.doc_id: row.size for row in plan} == doc_sizes
    )
    targets = compute_expected_targets(source_sizes)
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        sampled[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled[source] - target)
            <= max(r.size for r in plan if r.source == source) / 2
        )


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(0.04, [25, 10, 5, 0]), (0.4, [40, 160, 200, 0]), (9, [40, 160, 1600, 0])],
)
def test_water_fill_redistributes_excess_from_capped_sources(spark, budget, targets):
    sources = [("a", 20, 5.0), ("b", 80, 2.0), ("c", 800, 1.0), ("d", 100, 0.0)]
    sources_df = make_df(
        spark, "source string, source_size long, weight double", sources
    )
    allocations = rows(water_fill(sources_df, budget, max_epochs=2), "source", "target")
    assert [target for _, target in allocations] == pytest.approx(targets)


def test_plan_is_independent_of_partitioning_with_skew_and_edge_cases(spark):
    sources = ["hot", "hot", "hot", "B", "a", "é", "😀", "￮", "", None]
    docs = [(n, "word " * (n * 7 % 23), sources[n % 10]) for n in range(400)]
    docs += [(500 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "void")
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, SOURCE_DOC_SCHEMA, [*docs, docs[1]])
    )
    plan_df = plan_mix(docs_df, CYCLIC_WEIGHTS, 1.5, 2).drop("identity")
    assert_valid_plan(plan_df.collect(), docs)
    with temporary_setting(spark, "spark.sql.shuffle.partitions", "11"):
        assert rows(
            plan_mix(docs_df.repartition(4), CYCLIC_WEIGHTS, 1.5, 2).drop("identity")
        ) == rows(plan_df)


def test_mix_upsamples_and_downsamples_by_source_weight(spark):
    docs = [(n, "two words", "small" if n < 2 else "big") for n in range(12)] + [
        (12, "x x", None)
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, SOURCE_DOC_SCHEMA, [*docs, docs[0]])
    )
    mixed_df = mix_documents(
        docs_df, named_weights({"small": 9, "big": 1}), budget=1, max_epochs=3
    )
    assert mixed_df.columns == docs_df.columns
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert (copies[0], copies[1], copies[12]) == (3, 3, 0)
    assert sorted(copies[n] for n in range(2, 12)) == [0] * 3 + [1] * 7


def test_source_mix_query_matches_reference_without_python_udfs(spark, small_dir):
    plan_df = source_mix(spark, small_dir)
    assert_valid_plan(
        plan_df.collect(),
        read_stored_rows(small_dir, "documents", "doc_id", "text", "source"),
    )
    assert not any(
        op in get_physical_plan(plan_df) for op in ("Python", "Pandas", "Arrow")
    )
