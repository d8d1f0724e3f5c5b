"""Query plan checks for large tables: single scans, column pruning and predicate pushdown."""

import datetime as dt
import re
from pathlib import Path

import pytest

from airledger.catalog import jobs
from airledger.columns import ACTUAL_TIMES, CODES, ROUTE, SCHEDULED_TIMES
from airledger.plans.gold.movements import get_top_airlines_by_year, yearly_traffic
from airledger.plans.inputs import read_flights_split_at, read_star_schema
from airledger.plans.silver.flights import load_flights
from airledger.plans.silver.table import read_silver_flights
from tests.builders import make_flight_line, write_files
from tests.compare import get_physical_plan


def get_flight_scans(df) -> list[str]:
    return [
        node
        for node in get_physical_plan(df).split("\n\n")
        if "flights_raw.parquet" in node
    ]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("top_route_per_carrier", CODES),
        ("top_carrier_per_airport", (*CODES, *ACTUAL_TIMES)),
        ("route_counts", CODES),
        ("routes_per_airport", ROUTE),
        ("lookup_retry_keys", ROUTE),
        ("airport_peak_hour", (*ROUTE, *ACTUAL_TIMES)),
        ("airport_connections", (*CODES, "numero_voo", *SCHEDULED_TIMES)),
    ],
)
def test_flights_are_scanned_once_and_aggregated_before_shuffle(
    spark, small_dir, job, columns
):
    result = jobs()[job](spark, small_dir)
    (scan,) = get_flight_scans(result)
    assert set(re.findall(r"(\w+):string", scan)) == set(columns)
    after_scan = get_physical_plan(result).partition(scan)[2]
    operators = re.findall(r"^\(\d+\) (\w+)", after_scan, re.MULTILINE)
    first_stage = operators[: operators.index("Exchange")]
    assert first_stage[-1] == "HashAggregate"
    assert set(first_stage[:-1]) <= {"Filter", "Generate", "Project"}


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("month_slice", "StringStartsWith(partida_prevista,2021-09-)"),
        ("incremental_new_rows", "In(source_file"),
    ],
)
def test_partial_loads_push_filters_down_to_scan(spark, small_dir, job, pushed):
    (scan,) = get_flight_scans(jobs()[job](spark, small_dir))
    assert pushed in scan


def test_filtered_timestamp_is_parsed_once(spark, small_dir):
    plan = get_physical_plan(jobs()["route_block_times"](spark, small_dir))
    assert plan.count("try_cast(partida_real") == 1


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    assert "row_number(), 1, Partial" in get_physical_plan(
        jobs()["top1_per_group"](spark, small_dir)
    )


def test_single_month_query_reads_only_its_partition(spark, lake):
    write_files(
        Path(lake.raw_flights), {"earlier.json": make_flight_line("2021-01-01")}
    )
    load_flights(spark, lake.raw_flights, lake.flights)
    (file,) = read_silver_flights(spark, lake.flights, ["202109"]).inputFiles()
    assert "=202109/" in file


def test_yearly_traffic_uses_one_column_pruned_scan(spark, small_dir):
    flights, *dimensions = read_star_schema(spark, small_dir, *ACTUAL_TIMES)
    (scan,) = get_flight_scans(
        get_top_airlines_by_year(yearly_traffic(flights), *dimensions)
    )
    assert set(re.findall(r"(\w+):string", scan)) == {*CODES, *ACTUAL_TIMES}


def test_model_cutoff_is_pushed_down_to_scan(spark, small_dir):
    train_df, _ = read_flights_split_at(spark, small_dir, dt.date(2022, 1, 1))
    assert "LessThan(partida_prevista,2022-01-01)" in get_flight_scans(train_df)[0]
    for job in ("block_time_model", "late_arrival_model"):
        (scan,) = get_flight_scans(jobs()[job](spark, small_dir))
        assert "GreaterThanOrEqual(partida_prevista,2022-01-01)" in scan


def test_route_candidates_are_partitioned_by_airline_not_by_hub(spark, small_dir):
    plan = get_physical_plan(jobs()["new_route_recommendations"](spark, small_dir))
    assert re.search(
        r"hashpartitioning\(icao_empresa_aerea#\d+, \d+\), REPARTITION_BY_NUM", plan
    )
    assert not re.search(r"hashpartitioning\((_right_)?src#\d+, \d+\)", plan)


@pytest.mark.parametrize(
    "job", ["flight_revision_changes", "multi_leg_journeys", "delay_root_causes"]
)
def test_sequence_jobs_without_skewed_keys_shuffle_once(spark, small_dir, job):
    assert (
        get_physical_plan(jobs()[job](spark, small_dir)).count("hashpartitioning") == 1
    )
