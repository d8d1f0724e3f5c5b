"""Tests that large-input code paths, forced by low thresholds, produce the same results."""

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, spark_partition_id

from airledger.catalog import jobs
from airledger.operators import joins
from airledger.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_as_of,
    join_dimension,
    filter_by_keys,
)
from airledger.operators.keys import deduplicate_rows
from airledger.operators.sequences import SLICE_COLUMN, Sequences
from airledger.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    ROWS_PER_TASK_SETTING,
    hot_key_condition,
)
from airledger.session import temporary_setting
from airledger.sql_specs import load_sql_specs
from tests.builders import with_read_counter, make_df, record, write_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    measure_max_stage_tasks,
    get_physical_plan,
    rows,
)

FACTS = [
    (n, "hot" if n % 3 else [None, "", "unknown", f"k{n}"][n % 4]) for n in range(900)
]
LABELS = {"hot": "H", "": "empty", "k3": "K", "unused": "U"}


@pytest.fixture
def at_scale(spark):
    with (
        temporary_setting(spark, BROADCAST_LIMIT_SETTING, "0"),
        temporary_setting(spark, MIN_HOT_ROWS_SETTING, "1"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        temporary_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@pytest.fixture
def facts(spark):
    return make_df(spark, "id int, key string", FACTS)


@pytest.fixture
def labels(spark):
    return make_df(spark, "key string, label string", [*LABELS.items(), (None, "null")])


def test_small_dimension_is_broadcast(spark, facts, labels):
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(join_dimension(facts, labels, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_dimension_above_limit_is_not_auto_broadcast(spark, facts, labels):
    with temporary_setting(spark, BROADCAST_LIMIT_SETTING, "0"):
        joined = join_dimension(facts, labels, ["key"])
    assert_same_rows(joined, [(n, key, LABELS.get(key)) for n, key in FACTS])
    assert "Broadcast" not in get_physical_plan(joined)


def test_large_dimension_uses_shuffle_join_and_salts_hot_key(at_scale, facts, labels):
    joined = join_dimension(facts, labels, ["key"])
    assert "Broadcast" not in get_physical_plan(joined)
    assert_same_rows(joined, [(n, key, LABELS.get(key)) for n, key in FACTS])
    hot_row_counts = joined.groupBy(spark_partition_id()).agg(
        count_if(col("label") == "H")
    )
    assert max(count for _, count in rows(hot_row_counts)) < 300


@pytest.mark.parametrize(("how", "listed"), [("left_semi", True), ("left_anti", False)])
def test_salted_semi_and_anti_joins(at_scale, facts, labels, how, listed):
    expected = [fact for fact in FACTS if (fact[1] in LABELS) == listed]
    assert_same_rows(join_dimension(facts, labels, ["key"], how), expected)


@pytest.mark.parametrize("limit", [2, 100])
def test_filter_by_keys_returns_same_rows_with_in_list_or_join(
    monkeypatch, facts, labels, limit
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", limit)
    assert_same_rows(
        filter_by_keys(facts, labels, "key"), [f for f in FACTS if f[1] in LABELS]
    )


def test_uniformly_distributed_keys_are_not_hot(at_scale, facts):
    assert hot_key_condition(facts, ["id"]) is None


def test_slicing_hot_keys_preserves_window_results(at_scale, facts):
    sequences = Sequences(["key"], ["id"])
    slices = set()

    def add_window_columns(df):
        if SLICE_COLUMN in df.columns:
            slices.update(rows(df.filter("key = 'hot'"), SLICE_COLUMN))
        df = sequences.with_previous(df, ["id"])
        return sequences.with_running_count(df, col("id") % 5 == 0, "fives")

    duplicated = facts.union(facts).dropna()
    result = sequences.apply(
        duplicated,
        add_window_columns,
        hot_key_condition(duplicated, ["key"]),
        DataFrame.distinct,
    )
    assert len(slices) > 1
    expected = []
    for fact_id, key in (fact for fact in FACTS if fact[1] is not None):
        previous_ids = [n for n, k in FACTS[:fact_id] if k == key]
        running_count = sum(n % 5 == 0 for n in [*previous_ids, fact_id])
        expected.append((fact_id, max(previous_ids, default=None), running_count))
    assert_same_rows(
        result.selectExpr("id", "previous.id AS before", "fives"), expected
    )


def test_as_of_join_selects_version_effective_at_event_time(spark, at_scale):
    rng = random.Random(0)

    def sample_time(start: int, stop: int) -> dt.datetime:
        return dt.datetime(2021, 1, 1) + dt.timedelta(
            hours=6 * rng.randrange(start, stop)
        )

    versions = sorted({(rng.choice("ab"), sample_time(10, 50)) for _ in range(16)})
    events = [
        (n, rng.choice([*"aaaabc", None]), sample_time(0, 70) if n else None)
        for n in range(400)
    ]
    joined = join_as_of(
        make_df(spark, "id int, key string, at timestamp", events),
        make_df(spark, "key string, since timestamp", versions),
        *("key", "at", "since"),
    )
    expected = [
        (
            n,
            key,
            ts,
            max((s for k, s in versions if k == key and ts and s <= ts), default=None),
        )
        for n, key, ts in events
    ]
    assert_same_rows(joined, expected)


@pytest.mark.parametrize(
    "job",
    [
        "airline_identity_groups",
        "flight_revision_changes",
        "flights_airline_as_of",
        "flights_enriched",
        "multi_leg_journeys",
    ],
)
def test_jobs_match_sql_specs_with_hot_keys_split(spark, at_scale, awkward_dir, job):
    assert_matches_sql(
        jobs()[job](spark, awkward_dir), load_sql_specs()[job], awkward_dir
    )


def measure_job_max_stage_tasks(spark, job: str, folder) -> int:
    """Run a job at five rows per task, verify its result and return the max tasks per stage."""
    flights = [
        record(n, f"2021-09-{n % 20 + 10}", numero_voo=str(n // 2)) for n in range(60)
    ]
    data_dir = write_tables(folder, {"flights_raw": flights})

    def run() -> None:
        assert_matches_sql(
            jobs()[job](spark, data_dir), load_sql_specs()[job], data_dir
        )

    with temporary_setting(spark, ROWS_PER_TASK_SETTING, "5"):
        return measure_max_stage_tasks(spark, run)


def test_multi_leg_journeys_parallelism_scales_with_input_size(spark, tmp_path):
    assert measure_job_max_stage_tasks(spark, "multi_leg_journeys", tmp_path) == 12


def test_stream_deduplication_parallelism_scales_with_input_size(spark, tmp_path):
    assert measure_job_max_stage_tasks(spark, "stream_distinct_flights", tmp_path) == 12


def test_deduplicate_rows_handles_skewed_duplicates(at_scale, facts):
    assert hot_key_condition(facts, ["key"]) is not None
    assert_same_rows(
        deduplicate_rows(facts.select("key")), {(key,) for _, key in FACTS}
    )


@pytest.mark.parametrize("column, scans", [("id", 2), ("key", 3)])
def test_deduplicate_rows_measures_size_and_skew_in_one_scan(
    at_scale, facts, column, scans
):
    df, rows_read = with_read_counter(facts.select(column))
    assert_same_rows(deduplicate_rows(df), set(rows(facts, column)))
    assert rows_read.value == scans * len(FACTS)


def test_airport_connections_parallelism_scales_with_input_size(spark, tmp_path):
    assert measure_job_max_stage_tasks(spark, "airport_connections", tmp_path) == 24
