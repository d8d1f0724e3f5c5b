"""Tests that every job with an exact result matches its SQL spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from airledger.catalog import jobs
from airledger.sql_specs import load_sql_specs
from tests.compare import assert_matches_sql, get_physical_plan

JOBS = jobs()
STATEMENTS = load_sql_specs()

# These jobs produce estimates, models or ciphertext; dedicated tests check them against bounds.
JOBS_WITHOUT_STATEMENT = {
    "airlines_encrypted_store",
    "airport_communities",
    "airport_pagerank",
    "airport_profile_clusters",
    "airport_traffic_forecast",
    "approx_delay_quantiles",
    "approx_distinct_services",
    "approx_heavy_routes",
    "block_time_model",
    "delay_root_causes",
    "late_arrival_model",
    "new_route_recommendations",
}


def compare_with_statement(spark, job: str, *data_dirs: str) -> DataFrame:
    for data_dir in data_dirs:
        result = JOBS[job](spark, data_dir)
        assert_matches_sql(result, STATEMENTS[job], data_dir)
    return result


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir):
    """Run the selected comparisons concurrently, since planning dominates small jobs' runtime."""
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(compare_with_statement, spark, job, small_dir, awkward_dir)
            for job in (test.callspec.params["job"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql_spec(comparisons, job):
    plan = get_physical_plan(comparisons[job].result())
    assert "Physical Plan" in plan
    for unscalable_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan


@pytest.mark.parametrize(
    "job",
    [
        *sorted(JOBS_WITHOUT_STATEMENT),
        "airports_retry_merge",
        "earliest_arrival_from_hub",
        "flights_upsert_latest",
        "flights_validation",
        "lookup_status_log",
        "movements_incremental_refresh",
        "route_network_components",
        "stream_delay_episodes",
    ],
)
def test_iterative_and_stateful_jobs_handle_empty_tables(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []
