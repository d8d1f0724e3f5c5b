"""Tests for DataFrame operators against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col, desc

from airledger.operators.clustering import refine_segments
from airledger.operators.keys import (
    distinct_keys,
    latest_per_key,
    merge_latest,
    top_per_group,
)
from airledger.operators.near_match import within_one_edit
from airledger.operators.percentiles import histogram_percentiles
from airledger.operators.time_spans import (
    IS_COPY_COLUMN,
    assign_periods,
    sum_ahead,
    with_run_number,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, rows

VERSIONED_SCHEMA = "key string, version int, value string"


def test_distinct_keys_excludes_nulls_and_empty_strings(spark):
    df = make_df(
        spark, "a string, b string", [("x", "y"), ("y", None), ("", "X"), (" ", "x")]
    )
    assert rows(distinct_keys(df, ["a", "b"], "key")) == [
        (" ",),
        ("X",),
        ("x",),
        ("y",),
    ]


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        VERSIONED_SCHEMA,
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x"), ("", 5, "y")],
    )
    latest_df = latest_per_key(df, ["key"], ["version"], count_as="seen")
    assert rows(latest_df) == [(None, 1, "x", 1), ("", 5, "y", 1), ("a", 2, None, 2)]


def test_merge_latest_reports_new_and_replaced_rows(spark):
    existing = [
        ("newer", 1, "s"),
        ("older", 5, "s"),
        ("same", 1, "s"),
        ("untouched", 1, "s"),
    ]
    incoming = [
        ("newer", 2, "i"),
        ("newer", 3, "j"),
        ("older", 4, "i"),
        ("same", 1, "s"),
    ]
    dfs = (
        make_df(spark, VERSIONED_SCHEMA, data)
        for data in (existing, [*incoming, (None, 1, "i")])
    )
    merged_df = merge_latest(*dfs, ["key"], ["version"])
    assert rows(merged_df, "key", "value", "is_new", "replaced.version") == [
        (None, "i", True, None),
        ("newer", "j", True, 1),
        ("older", "s", False, None),
        ("same", "s", False, None),
        ("untouched", "s", False, None),
    ]


def test_top_rows_per_group(spark):
    df = make_df(
        spark,
        VERSIONED_SCHEMA,
        [("a", 2, "y"), ("a", 2, "x"), ("a", 1, "w"), (None, 0, "z")],
    )
    top_df = top_per_group(
        df, ["key"], [desc("version"), "value"], limit=2, rank_as="rank"
    )
    assert rows(top_df, "key", "value", "rank") == [
        (None, "z", 1),
        ("a", "x", 1),
        ("a", "y", 2),
    ]


def test_within_one_edit_matches_levenshtein_reference(spark):
    def levenshtein(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        substitution_cost = levenshtein(a[1:], b[1:]) + (a[0] != b[0])
        return min(
            substitution_cost, levenshtein(a[1:], b) + 1, levenshtein(a, b[1:]) + 1
        )

    alphabet = "A_\U0001f6eb"
    words = [
        "".join(word)
        for size in range(5)
        for word in itertools.product(alphabet, repeat=size)
    ]
    known_words = [word for word in words if len(word) < 4]
    matches_df = within_one_edit(
        make_df(
            spark,
            "word string",
            [(word,) for word in [*words, *words, "A" * 5000, None]],
        ),
        "word",
        make_df(spark, "known string", [(word,) for word in known_words]),
        "known",
    )
    distances = [(a, b, levenshtein(a, b)) for a in words for b in known_words]
    assert_same_rows(matches_df, [pair for pair in distances if pair[2] <= 1])


def test_histogram_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    percentiles = {"p1": 1, "p10": 10, "p50": 50, "p100": 100}
    groups = {
        size: sorted(rng.randrange(-9, 9) for _ in range(size)) for size in range(1, 42)
    }
    counts = Counter(
        (size, value) for size, values in groups.items() for value in values
    )
    histogram_df = make_df(
        spark, "key int, value int, count long", [(*k, n) for k, n in counts.items()]
    )
    expected = [
        (
            size,
            size,
            *(values[math.ceil(p * size / 100) - 1] for p in percentiles.values()),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(
        histogram_percentiles(histogram_df, ["key"], "value", percentiles), expected
    )


@pytest.mark.parametrize(("period", "start", "end"), [(50, 0, 9), (7, 3, 20)])
def test_sum_ahead_spans_period_boundaries(spark, period, start, end):
    rng = random.Random(0)
    events = [
        (rng.choice("aab"), rng.randrange(-99, 99), rng.randrange(9))
        for _ in range(300)
    ]
    df = make_df(spark, "key string, second long, value long", events)
    sums_df = (
        assign_periods(df, "second", period, end)
        .withColumn("ahead", sum_ahead("value", ["key"], "second", start, end))
        .filter(~col(IS_COPY_COLUMN))
    )
    expected = [
        (
            key,
            second,
            sum(v for k, s, v in events if k == key and start <= s - second <= end),
        )
        for key, second, _ in events
    ]
    assert_same_rows(sums_df.select("key", "second", "ahead"), expected)


def test_run_number_measures_gap_from_running_max_end(spark):
    intervals = [("a", 0, 50, 1), ("a", 5, 6, 1), ("a", 60, 61, 1), ("a", 72, 72, 2)]
    intervals.append(("b", 9, 9, 1))
    df = make_df(spark, "key string, start int, end int, expected long", intervals)
    runs_df = with_run_number(df, ["key"], col("start"), col("end"), max_gap=10)
    assert rows(runs_df.drop("expected")) == intervals


def test_refine_segments_seeds_empty_clusters(spark):
    points = [(blob, [100.0 * blob, y], 0) for blob in range(3) for y in (-1.0, 1.0)]
    df = make_df(spark, "blob int, at array<double>, segment int", points)
    blobs_by_segment = defaultdict(set)
    for blob, segment, distance in rows(refine_segments(df, "at", 3).drop("at")):
        blobs_by_segment[segment].add(blob)
        assert distance == pytest.approx(1)
    assert sorted(map(sorted, blobs_by_segment.values())) == [[0], [1], [2]]


def test_refine_segments_iterates_until_convergence(spark):
    labels, iterations = [min(x, 4) for x in range(200)], 0
    while True:
        centroids = [
            fmean(x for x, label in enumerate(labels) if label == n) for n in range(5)
        ]
        new_labels = [
            min(range(5), key=lambda n: abs(x - centroids[n])) for x in range(200)
        ]
        if new_labels == labels:
            break
        labels, iterations = new_labels, iterations + 1
    points = [(x, [float(x)], min(x, 4)) for x in range(200)]
    df = make_df(spark, "id int, at array<double>, segment int", points)
    assert iterations > 20
    assert rows(refine_segments(df, "at", 5), "id", "segment") == list(
        enumerate(labels)
    )
