"""Tests for the source data quality checks, each using synthetic errors in isolation."""

import datetime as dt

from airledger.columns import TIMES
from airledger.operators.cleaning import parse_timestamp_columns
from airledger.plans.quality.audits import build_file_report
from airledger.plans.quality.codes import suggest_airports
from airledger.plans.quality.field_names import (
    profile_response_fields,
    profile_flight_field_names,
    build_registry_header_report,
)
from airledger.plans.quality.late_records import compute_days_until_complete
from airledger.plans.quality.repair import get_repaired_records
from airledger.plans.quality.validation import validate_flights, validate_registry
from tests.builders import make_landing_df, make_registry_row, record, records
from tests.compare import rows


def lines(spark, table: str, *texts: str | None):
    line_rows = [
        {"source_file": "f", "line_no": n, "line_text": t}
        for n, t in enumerate(texts, 5)
    ]
    return make_landing_df(spark, table, line_rows)


def test_flight_validation_reports_all_errors_per_record(spark):
    cases = [
        ({}, ""),
        ({"partida_real": "", "chegada_real": None, "situacao_voo": "CANCELADO"}, ""),
        ({"icao_empresa_aerea": "AAA\n"}, "airline_code"),
        ({"icao_aerodromo_destino": None}, "airport_code"),
        ({"chegada_real": "2021-09-10 10:05:00"}, "time_order"),
        ({"partida_prevista": "N/D", "partida_real": None}, "time_format,no_departure"),
        ({"situacao_voo": " cancelado"}, "cancelled_but_flown"),
    ]
    flights = records(spark, *(record(i, **case[0]) for i, case in enumerate(cases)))
    expected = [(i, case[1]) for i, case in enumerate(cases)]
    assert rows(validate_flights(flights), "record_id", "faults") == expected


def test_registry_validation_reports_all_errors_per_row(spark):
    dates = {
        "data_decisao_operacional": "02/01/2021",
        "validade_operacional": "01/01/2021",
    }
    registry_rows = [
        make_registry_row(0, "ALFA", "AAA A1"),
        make_registry_row(1, "  ", "AAA ", cnpj=None),
        make_registry_row(
            2, "ALFA", "AAA", e_mail="a@@b.example", validade_operacional=""
        ),
        make_registry_row(3, "ALFA", "AAA", **dates),
    ]
    validated_df = validate_registry(
        make_landing_df(spark, "airlines_raw", registry_rows)
    )
    expected = ["", "name,code,cnpj", "e_mail,date", "date_order"]
    assert rows(validated_df, "row_id", "faults") == list(enumerate(expected))


def test_repairs_only_unambiguous_values(spark):
    flights = records(
        spark,
        record(1),
        record(2, icao_empresa_aerea="aaa ", partida_real="10/09/2021 10:05"),
        record(3, partida_real="2021-09-10T12:00:00"),
        record(4, icao_empresa_aerea="aa", partida_real="2021-09-10"),
        record(5, partida_real="31/09/2021 10:05"),
    )
    assert rows(
        get_repaired_records(flights), "record_id", "partida_real", "mended", "faults"
    ) == [
        (2, "2021-09-10 10:05:00", "icao_empresa_aerea,partida_real", None),
        (3, "2021-09-10 12:00:00", "partida_real", "time_order"),
    ]


def test_header_columns_get_first_matching_status(spark):
    header = lines(
        spark, "airline_csv_lines", " RAZÃO SOCIAL;CNPJ;E-Mail;e.mail;Nº/Ano;;", "a;b"
    )
    assert rows(
        build_registry_header_report(header), "column_no", "column_name", "status"
    ) == [
        (1, "razao_social", "ok"),
        (2, "cnpj", "moved"),
        (3, "e_mail", "clash"),
        (4, "e_mail", "clash"),
        (5, "no/ano", "unknown"),
        (6, "", "empty"),
        (7, "", "empty"),
    ]


def test_duplicate_field_is_counted_once_per_record(spark):
    texts = [
        '{"Linha1": 1, "Linha\\u0031": 2}',
        '[{"Linha2": null}, {"CNPJ": {"X": 1}}]',
        '{"Cut',
    ]
    assert rows(
        profile_flight_field_names(lines(spark, "flight_json_lines", *texts))
    ) == [
        ("CNPJ", "", 1, 1, "empty"),
        ("Linha1", "linha", 1, 1, "clash"),
        ("Linha2", "linha", 1, 1, "clash"),
    ]


def test_duplicate_response_field_uses_last_value(spark):
    bodies = [
        '{"a": 1, "a": "1", "b": {"c": 1, "c": 2}, "d": 1e999}',
        '{"a": 1, "error": null}',
    ]
    responses = make_landing_df(
        spark, "airport_responses", [{"body": body} for body in bodies]
    )
    actual = rows(
        profile_response_fields(responses), "field_name", "json_type", "answers"
    )
    assert actual == [("a", "string", 1), ("b", "object", 1), ("d", "number", 1)]


def test_duplicate_record_is_attributed_to_later_file(spark):
    deadline = dt.datetime(2021, 9, 24, 10)
    flights = records(
        spark,
        record(1, source_file="late", received_at=deadline + dt.timedelta(seconds=1)),
        record(2, source_file="in time", received_at=deadline),
        record(3, source_file="in time", codigo_justificativa=""),
    )
    log = make_landing_df(
        spark, "load_log", [{"source_file": "gone", "status": "done"}]
    )
    columns = ("source_file", "records", "repeats", "late_records", "loaded")
    assert rows(build_file_report(flights, log), *columns) == [
        ("gone", 0, 0, 0, True),
        ("in time", 2, 0, 0, False),
        ("late", 1, 1, 1, False),
    ]


def test_airport_suggestions_rank_by_edit_distance_then_traffic(spark):
    origins = [" xbba", "XBB", "XZZZ"]
    flights = records(
        spark, *(record(i, icao_aerodromo_origem=o) for i, o in enumerate(origins))
    )
    airports = make_landing_df(spark, "airports", [{"icao": "XBBA"}, {"icao": "XBBB"}])
    assert rows(suggest_airports(flights, airports)) == [
        (" xbba", 1, 2, "XBBA", 0),
        ("XBB", 1, 2, "XBBB", 1),
        ("XZZZ", 1, 0, None, None),
    ]


def test_month_is_complete_when_last_record_is_received(spark):
    late_record = record(99, received_at=dt.datetime(2021, 10, 20))
    flights = parse_timestamp_columns(
        records(spark, *map(record, range(19)), late_record), TIMES
    )
    assert rows(compute_days_until_complete(flights)) == [
        ("202109", 20, -10, -10, 20, 20)
    ]
