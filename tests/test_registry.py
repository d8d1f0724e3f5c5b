"""Tests for airline registry history, using datasets small enough to verify by hand."""

import datetime as dt

from airledger.columns import TIMES
from airledger.operators.cleaning import parse_timestamp_columns
from airledger.plans.registry.history import build_airline_versions, diff_exports
from airledger.plans.registry.identity import resolve_airline_identities
from airledger.plans.registry.licences import (
    join_listing_as_of_departure,
    count_unlicensed_departures,
)
from tests.builders import make_landing_df, make_registry_row, record, records
from tests.compare import rows


def make_january_datetime(day: int) -> dt.datetime:
    return dt.datetime(2021, 1, day)


def make_registry_df(spark, *registry_rows):
    return make_landing_df(spark, "airlines_raw", registry_rows)


def test_reverting_to_previous_values_creates_new_version(spark):
    superseded_row = make_registry_row(
        -1, "OTHER", "AAA", exported_at=make_january_datetime(1)
    )
    names = ["ALFA", "ALFA", None, None, "ALFA"]
    registry = make_registry_df(
        spark,
        superseded_row,
        *(make_registry_row(i, n, "AAA") for i, n in enumerate(names))
    )
    versions = build_airline_versions(registry)
    assert rows(versions, "version_no", "razao_social", "valid_from", "valid_to") == [
        (1, "ALFA", make_january_datetime(1), make_january_datetime(3)),
        (2, None, make_january_datetime(3), make_january_datetime(5)),
        (3, "ALFA", make_january_datetime(5), None),
    ]


def test_company_missing_from_one_export_is_removed_then_added_again(spark):
    registry = make_registry_df(
        spark,
        make_registry_row(0, "ALFA", "AAA", cnpj="1.2"),
        make_registry_row(1, "BETA", "AAA", cnpj="12", e_mail=""),
        make_registry_row(4, "NO NUMBER", "BBB", cnpj="n/d"),
        make_registry_row(8, "GAMA", "AAA", cnpj="12"),
    )
    assert rows(diff_exports(registry)) == [
        (dt.date(2021, 1, 2), "12", "changed", "razao_social,e_mail"),
        (dt.date(2021, 1, 5), "12", "removed", None),
        (dt.date(2021, 1, 9), "12", "added", None),
    ]


def test_shared_icao_code_links_two_identities(spark):
    links = [("AAA", "1"), ("BBB B2", "1"), ("BBB", "2"), ("CCC", None), (" C3", "3")]
    registry_rows = (
        make_registry_row(i, "X", codes, cnpj=cnpj)
        for i, (codes, cnpj) in enumerate(links)
    )
    assert rows(
        resolve_airline_identities(make_registry_df(spark, *registry_rows))
    ) == [
        ("cnpj:1", "cnpj:1", 4),
        ("cnpj:2", "cnpj:1", 4),
        ("cnpj:3", "cnpj:3", 1),
        ("icao:AAA", "cnpj:1", 4),
        ("icao:BBB", "cnpj:1", 4),
        ("icao:CCC", "icao:CCC", 1),
    ]


def test_flight_joins_to_registry_row_as_of_departure(spark):
    flights = records(
        spark,
        record(1, "2020-12-31"),
        record(2, partida_real="2021-01-09 23:59:59"),
        record(3, partida_real="2021-01-10 00:00:00"),
        record(4, "2021-01-05", partida_real=""),
        record(5, "2035-01-01"),
        record(6, "never"),
    )
    registry = make_registry_df(
        spark, make_registry_row(0, "ALFA", "AAA"), make_registry_row(9, "BETA", "AAA")
    )
    joined_df = join_listing_as_of_departure(
        parse_timestamp_columns(flights, TIMES), registry
    )
    names = [name for _, name in rows(joined_df, "record_id", "razao_social")]
    assert names == [None, "ALFA", "BETA", "ALFA", "BETA", None]


def test_licence_expiry_date_is_inclusive(spark):
    days = ["2021-09-29", "2021-09-30", "2021-09-30", "2021-10-01"]
    flights = parse_timestamp_columns(
        records(spark, *map(record, range(4), days)), TIMES
    )
    registry = make_registry_df(
        spark,
        make_registry_row(0, "ALFA", "AAA", validade_operacional="01/01/2021"),
        make_registry_row(1, "ALFA", "AAA", validade_operacional="29/09/2021"),
    )
    unlicensed_counts = rows(
        count_unlicensed_departures(flights, registry), "flight_month", "flights"
    )
    assert unlicensed_counts == [("202109", 2), ("202110", 1)]
