"""Tests that the airport lookup avoids redundant requests and preserves fetched results."""

import datetime as dt

import pytest

from airledger.plans.lookup import retry
from airledger.plans.lookup.airports import (
    LookupFolders,
    get_airport_codes,
    explode_airport_fields,
    land_responses,
    load_airports,
    look_up_airports,
    store_airports,
)
from airledger.plans.lookup.retry import get_codes_to_retry, retry_lookup
from airledger.sources.airport_service import make_recorded_service
from airledger.sources.schemas import LANDING_SCHEMAS
from airledger.sources.snapshot import Snapshot
from airledger.sources.status_log import read_log
from tests.builders import (
    make_df,
    make_landing_df,
    with_call_recording,
    record,
    records,
    make_stub_airport_service,
    stop_at,
)
from tests.compare import rows

RUN_DATE = dt.date(2022, 4, 1)


@pytest.fixture
def flights(spark):
    malformed_record = record(
        3, icao_aerodromo_origem=None, icao_aerodromo_destino="xaaa"
    )
    return records(
        spark, record(1), record(2, icao_aerodromo_origem=""), malformed_record
    )


def test_lookup_uses_latest_response_per_code(spark):
    # Synthetic responses; the last entry for each code is its latest response.
    bodies = [
        ("fixed", '{"error": "unknown"}'),
        ("fixed", '{"name": 7, "name": {"pt": "A"}, "latitude": 1, "longitude": "2"}'),
        ("lost", '{"name": "B"}'),
        ("lost", '{"name": "B"} <html>'),
        ("nested", '{"extra": {"error": 1}}'),
        ("numbers", '{"name": 0.0001, "latitude": 0.0001}'),
        ("refused", '{"name": "C", "error": null}'),
    ]
    responses = [
        {
            "response_id": response_id,
            "icao": code,
            "fetched_at": dt.datetime(2021, 1, 1),
            "body": body,
        }
        for response_id, (code, body) in enumerate(bodies)
    ]
    service = make_recorded_service(
        make_landing_df(spark, "airport_responses", responses)
    )
    codes_df = make_df(
        spark, "icao string", [(code,) for code in [*dict(bodies), "silent"]]
    )
    assert rows(
        look_up_airports(codes_df, service),
        "icao",
        "status",
        "name",
        "latitude",
        "longitude",
    ) == [
        ("fixed", "ok", '{"pt":"A"}', 1.0, None),
        ("lost", "n encontrado", None, None, None),
        ("nested", "ok", None, None, None),
        ("numbers", "ok", "0.0001", 0.0001, None),
        ("refused", "n encontrado", None, None, None),
        ("silent", "n encontrado", None, None, None),
    ]


def test_load_requests_and_logs_each_airport_code_once(spark, flights, tmp_path):
    requested_codes, log_path = [], f"{tmp_path}/log"
    service = with_call_recording(
        make_stub_airport_service(spark, XAAA="Alfa", AAA="an airline"), requested_codes
    )
    folders = LookupFolders.under(tmp_path)
    airports_df = load_airports(get_airport_codes(flights), service, folders, RUN_DATE)
    assert requested_codes == ["XAAA", "XBBB", "xaaa"]
    assert rows(airports_df, "icao", "name") == [("XAAA", "Alfa")]
    assert rows(read_log(spark, log_path)) == [
        ("XAAA", "ok", RUN_DATE),
        ("XBBB", "n encontrado", RUN_DATE),
        ("xaaa", "n encontrado", RUN_DATE),
    ]


def test_explodes_response_fields_into_rows(spark):
    body = '{"a": 1, "a": "x\\n", "b": 2.5, "c": null, "d": {"e": [1]}, "f": false}'
    assert rows(
        explode_airport_fields(
            make_df(spark, "icao string, body string", [("X", body)])
        )
    ) == [
        ("X", "a", "string", "x\n", None, None),
        ("X", "b", "number", None, 2.5, None),
        ("X", "d", "object", None, None, '{"e":[1]}'),
        ("X", "f", "boolean", None, None, "false"),
    ]


def test_second_fetch_requests_only_codes_without_responses(spark, flights, tmp_path):
    land_responses(
        flights, make_stub_airport_service(spark, XAAA="first"), str(tmp_path)
    )
    requested_codes = []
    service = with_call_recording(
        make_stub_airport_service(spark, XAAA="second", XBBB="second"), requested_codes
    )
    assert rows(land_responses(flights, service, str(tmp_path)), "icao", "body") == [
        ("XAAA", '{"name": "first"}'),
        ("XBBB", '{"name": "second"}'),
        ("xaaa", None),
    ]
    assert requested_codes == ["XBBB", "xaaa"]


def test_interrupted_retry_does_not_mark_uncommitted_codes_resolved(
    spark, flights, tmp_path
):
    airports_path = f"{tmp_path}/airports"
    log_path = f"{tmp_path}/log"
    existing_airports = [
        {"icao": "XAAA", "name": "old"},
        {"icao": "xaaa", "name": "missed now"},
    ]
    store_airports(make_landing_df(spark, "airports", existing_airports), airports_path)
    service = make_stub_airport_service(spark, XAAA="new", XBBB="Beta")

    def run_retry():
        codes_df = get_codes_to_retry(flights, read_log(spark, log_path))
        return retry_lookup(codes_df, service, LookupFolders.under(tmp_path), RUN_DATE)

    def read_stored_names():
        return rows(
            Snapshot(spark, airports_path).read(
                "airports", LANDING_SCHEMAS["airports"]
            ),
            "name",
        )

    with stop_at(Snapshot, "commit"):
        run_retry()
    assert read_stored_names() == [("missed now",), ("old",)]
    with stop_at(retry, "append_run"):
        run_retry()
    run_retry()
    assert read_stored_names() == [("Beta",), ("missed now",), ("new",)]
    remaining_df = get_codes_to_retry(flights, read_log(spark, log_path))
    assert rows(remaining_df) == [("xaaa", "n encontrado", RUN_DATE)]
