"""End-to-end tests for daily runs, incremental runs and full rebuilds of the data lake."""

import datetime as dt
import hashlib
import re
from dataclasses import replace
from pathlib import Path

import pytest

from airledger.columns import FLIGHT_FIELDS, SENSITIVE_FIELDS
from airledger.plans.lookup import airports, retry
from airledger.plans.lookup.airports import read_stored_airports
from airledger.plans.lookup.archive import read_archive
from airledger.plans.runs import daily
from airledger.plans.runs.daily import (
    FULL_TASKS,
    INCREMENTAL_TASKS,
    Run,
    run_daily,
    run_tasks,
)
from airledger.plans.runs.rebuild import publish_views, rebuild, refresh_gold
from airledger.plans.runs.traffic import refresh_traffic
from airledger.plans.silver.append import append_new_files
from airledger.plans.silver.flights import load_flights
from airledger.plans.silver.reload import reload_month_from_files
from airledger.plans.traffic.airlines import carrier_punctuality_monthly
from airledger.sources import filesystem
from airledger.sources.airport_service import HttpService
from airledger.sources.status_log import read_log
from airledger.streaming.ingest import ingest_files
from tests.builders import (
    get_data_file_mtimes,
    make_flight_line,
    with_call_recording,
    record,
    records,
    make_stub_airport_service,
    stop_at,
    write_files,
)
from tests.compare import get_physical_plan, rows

FIRST_DAY = dt.date(2022, 4, 1)
NEXT_DAY = dt.date(2022, 4, 2)


@pytest.fixture
def run(spark, lake):
    return Run(
        spark,
        lake,
        FIRST_DAY,
        make_stub_airport_service(spark, XAAA="Norte", XBBB="Sul"),
    )


def test_interrupted_run_resumes_without_reprocessing_or_duplicates(run):
    with stop_at(daily, "load_airlines"):
        run_daily(run)
    flight_mtimes = get_data_file_mtimes(run.lake.flights)
    assert flight_mtimes and not Path(run.lake.airports).exists()
    with stop_at(daily, "load_airports", after=True):
        run_daily(run)
    assert rows(run_daily(run)) == [
        ("airlines", 2, "20223", 2),
        ("airports", 3, "20223", 2),
        ("flights", 1, "20223", 2),
        ("status_log", 3, "20223", 3),
    ]
    assert get_data_file_mtimes(
        run.lake.flights
    ) == flight_mtimes | get_data_file_mtimes(f"{run.lake.flights}/totals")


def test_incremental_run_after_rebuild_matches_full_rebuild(spark, run):
    def collect_gold_rows(views):
        return {name: rows(view) for name, view in views.items()}

    raw_mtimes = get_data_file_mtimes(run.lake.raw_flights, "json")
    initial_top_routes = rebuild(run)["melhores_rotas"]
    assert rows(initial_top_routes, "razao_social", "name_destino") == [("ALFA", "Sul")]
    assert get_data_file_mtimes(run.lake.raw_flights, "json") == raw_mtimes

    flight_mtimes = get_data_file_mtimes(run.lake.flights)
    requested_codes = []
    write_files(
        Path(run.lake.raw_flights),
        {"new.json": make_flight_line(icao_aerodromo_destino="XCCC")},
    )
    service = make_stub_airport_service(spark, XAAA="Norte", XBBB="Sul", XCCC="Leste")
    next_run = replace(
        run, run_date=NEXT_DAY, service=with_call_recording(service, requested_codes)
    )
    report = run_daily(next_run, INCREMENTAL_TASKS)
    assert dict(rows(report, "table_name", "row_count"))["flights"] == 3
    assert flight_mtimes.items() < get_data_file_mtimes(run.lake.flights).items()
    assert requested_codes == ["XCCC"]
    assert rows(read_log(spark, run.lake.status_log, NEXT_DAY)) == [
        ("XCCC", "ok", NEXT_DAY)
    ]

    refreshed_rows = collect_gold_rows(refresh_gold(spark, run.lake))
    assert rows(spark.table("melhores_rotas"), "name_destino") == [("Leste",)]
    assert refreshed_rows == collect_gold_rows(rebuild(next_run))


def test_traffic_totals_count_each_committed_load_once(spark, lake):
    def refresh_and_count_flights() -> int:
        return sum(
            count for (count,) in rows(refresh_traffic(spark, lake.flights), "count")
        )

    ingest_files(spark, lake.raw_flights, lake.flights)
    assert refresh_and_count_flights() == 2
    write_files(Path(lake.raw_flights), {"new.json": make_flight_line()})
    with stop_at(filesystem, "create_text"):
        ingest_files(spark, lake.raw_flights, lake.flights)
    assert refresh_and_count_flights() == 2
    ingest_files(spark, lake.raw_flights, lake.flights)
    assert refresh_and_count_flights() == 3
    load_flights(spark, lake.raw_flights, lake.flights)
    assert refresh_and_count_flights() == 3


def read_published_rows(run: Run) -> dict[str, list]:
    views = publish_views(run.spark, run.lake)
    views["vra"] = views["vra"].select(*FLIGHT_FIELDS)
    return {name: rows(view) for name, view in views.items()}


def test_failed_loads_write_no_marker_and_leave_tables_unchanged(run):
    def raise_timeout(request, timeout):
        raise TimeoutError

    rebuild(run)
    rows_before = read_published_rows(run)
    marker_dir = Path(run.lake.runs)
    failing_service = HttpService(
        "https://airports.example/{icao}", {}, 1, 1e9, 1, opener=raise_timeout
    )
    next_run = replace(run, run_date=NEXT_DAY, service=failing_service)
    with pytest.raises(Exception, match="did not answer"):
        run_tasks(next_run, {"airports": FULL_TASKS["airports"]})
    for task, landing_dir in (
        ("flights", run.lake.raw_flights),
        ("airlines", run.lake.raw_airlines),
    ):
        write_files(
            Path(landing_dir), {"broken.gz": "made up, and not compressed at all"}
        )
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            run_tasks(next_run, {task: FULL_TASKS[task]})
    refresh_gold(run.spark, run.lake)
    assert (
        read_published_rows(run) == rows_before
        and all(rows_before.values())
        and not marker_dir.exists()
    )


def test_gold_refresh_fails_without_committed_flight_load(spark, lake):
    with stop_at(filesystem, "create_text"):
        load_flights(spark, lake.raw_flights, lake.flights)
    with pytest.raises(RuntimeError, match="no load .* has finished"):
        refresh_gold(spark, lake)


@pytest.mark.parametrize(
    ("tasks", "module", "table_write"),
    [
        (FULL_TASKS, airports, "store_airports"),
        (INCREMENTAL_TASKS, retry, "upsert_airports"),
    ],
)
def test_lookup_interrupted_after_each_write_logs_each_code_once(
    run, tasks, module, table_write
):
    requested_codes = []
    retry_run = replace(
        run,
        service=with_call_recording(
            make_stub_airport_service(run.spark, XCCC="Leste"), requested_codes
        ),
    )
    for attempt, write_step in (
        (run, "land_run"),
        (retry_run, table_write),
        (retry_run, "append_run"),
    ):
        with stop_at(module, write_step, after=True):
            run_tasks(attempt, tasks)
    run_tasks(retry_run, tasks)
    log_rows = rows(read_log(run.spark, run.lake.status_log), "icao", "status")
    assert (
        log_rows == [("XAAA", "ok"), ("XBBB", "ok"), ("XCCC", "n encontrado")]
        and not requested_codes
    )
    stored_airports = read_stored_airports(run.spark, run.lake.airports)
    assert rows(stored_airports, "name") == [("Norte",), ("Sul",)]
    archived_responses = rows(read_archive(run.spark, run.lake.answers), "body")
    assert archived_responses == [(None,), ('{"name": "Norte"}',), ('{"name": "Sul"}',)]


def test_mixed_load_modes_on_one_table_match_full_rebuild(spark, run):
    lake = run.lake
    landing_dir = Path(run.lake.raw_flights)
    return_route = {"icao_aerodromo_origem": "XBBB", "icao_aerodromo_destino": "XAAA"}
    rebuild(run)
    appended_record = record(
        1, "2020-05-05", source_file="appended.json", **return_route
    )
    append_new_files(records(spark, appended_record), lake.flights)
    files = {
        "appended.json": make_flight_line("2020-05-05", **return_route),
        "streamed.json": make_flight_line(**return_route),
    }
    write_files(landing_dir, files)
    ingest_files(spark, lake.raw_flights, lake.flights)
    write_files(
        landing_dir,
        {
            "VRA_20219_2.json": make_flight_line(
                situacao_voo="CANCELADO", **return_route
            )
        },
    )
    reload_month_from_files(spark, lake.raw_flights, lake.flights, "20219")
    refresh_gold(spark, lake)

    incremental_rows = read_published_rows(run)
    assert rows(spark.table("melhores_rotas"), "name_origem") == [("Sul",)]
    report = carrier_punctuality_monthly(spark, lake.root)
    assert rows(report) == [
        ("AAA", "202005", 1, 0, 1, 1, 300),
        ("AAA", "202109", 4, 1, 3, 3, 300),
    ]
    rebuild(run)
    assert read_published_rows(run) == incremental_rows


def test_gold_is_partitioned_by_year_and_exposes_no_sensitive_data(spark, run):
    # The salt and tax ID are synthetic test values.
    salt, tax_id = "pepper", "11.222.333/0001-81"
    assert len(rebuild(run, salt)) == 4
    for view in publish_views(spark, run.lake).values():
        assert not set(view.columns) & set(SENSITIVE_FIELDS)
        assert tax_id not in str(rows(view)) and "RUA A" not in str(rows(view))
    token = hashlib.sha256(f"{salt}{tax_id}".encode()).hexdigest()
    tokenized_df = spark.table("companhias_aereas_protegidas")
    assert rows(tokenized_df, "cnpj_token", "e_mail_token") == [(token, None)] * 2
    single_year_df = spark.sql(
        "SELECT * FROM melhores_companhias_aereas_ano WHERE ano = 2021"
    )
    assert re.search(
        r"PartitionFilters: .*ano#\d+ = 2021", get_physical_plan(single_year_df)
    )
    assert single_year_df.count() == 3
