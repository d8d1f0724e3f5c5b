"""Tests for gold views, column protection and persisted counts. Secrets are dummy values."""

import base64
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from airledger.columns import SENSITIVE_FIELDS
from airledger.operators.protection import decrypt, encrypt
from airledger.plans.gold.movement_counts import refresh_movement_counts
from airledger.plans.gold.movements import (
    top_carrier_per_airport,
    top_carrier_per_airport_year,
)
from airledger.plans.gold.protected_registry import (
    PROTECTED_VIEW,
    airlines_encrypted_store,
    airlines_protected_view,
)
from airledger.plans.gold.routes import top_route_per_carrier
from airledger.sources.snapshot import Snapshot
from airledger.sources.tables import read_table
from tests.builders import make_registry_row, record, records, stop_at, write_tables
from tests.compare import get_physical_plan, rows

KEY = b"0123456789abcdef"
OTHER_KEY = b"fedcba9876543210"


@pytest.fixture(scope="module")
def rivals_dir(tmp_path_factory):
    """Write a dataset where BETA has the most flights, split across two codes.

    ALFA would wrongly rank first if a join fanned out over its three registry rows.
    """
    return_route = {"icao_aerodromo_origem": "XBBB", "icao_aerodromo_destino": "XAAA"}
    flights = [
        record(1),
        record(2, **return_route),
        record(3, icao_empresa_aerea="BBB", **return_route),
        record(4, icao_empresa_aerea="BB2", **return_route),
        record(
            5,
            "2020-12-31",
            icao_empresa_aerea="BBB",
            chegada_real="2021-01-01 00:10:00",
        ),
    ]
    airlines = [
        ("OLD", "AAA"),
        ("ALFA", "AAA"),
        ("ALFA", "AAA A1"),
        ("BETA", "BBB"),
        ("BETA", "BB2"),
    ]
    tables = {
        "flights_raw": flights,
        "airlines_raw": [
            make_registry_row(row_id, *airline)
            for row_id, airline in enumerate(airlines)
        ],
        "airports": [
            {"icao": "XAAA", "name": "Norte", "county": "Vale", "country_iso": "XA"},
            {"icao": "XBBB", "name": "Sul", "country_iso": "XB"},
        ],
    }
    return write_tables(tmp_path_factory.mktemp("rivals"), tables)


def test_route_view_includes_airport_names_and_breaks_ties_by_code(spark, rivals_dir):
    top_route_per_carrier(spark, rivals_dir)
    assert rows(spark.sql("SELECT * FROM melhores_rotas")) == [
        ("ALFA", "Norte", "XAAA", "Vale / XA", "Sul", "XBBB", None),
        ("BETA", "Sul", "XBBB", None, "Norte", "XAAA", "Vale / XA"),
    ]


def test_airline_view_counts_each_flight_once(spark, rivals_dir):
    top_carrier_per_airport(spark, rivals_dir)
    assert rows(spark.sql("SELECT * FROM melhores_companhias_aereas")) == [
        ("Norte", "XAAA", "BETA", 1, 2, 3),
        ("Sul", "XBBB", "BETA", 2, 1, 3),
    ]


def test_flight_spanning_year_boundary_counts_in_both_years(spark, rivals_dir):
    top_carrier_per_airport_year(spark, rivals_dir)
    year_query = "SELECT * FROM melhores_companhias_aereas_ano WHERE ano = 2020"
    assert rows(spark.sql(year_query)) == [(2020, "XAAA", "Norte", "BETA", 1, 0, 1)]
    assert rows(spark.sql(year_query.replace("2020", "2021"))) == [
        (2021, "XAAA", "Norte", "ALFA", 1, 1, 2),
        (2021, "XBBB", "Sul", "BETA", 1, 1, 3),
    ]


def test_protected_view_does_not_leak_plaintext_or_salt(spark, rivals_dir):
    airlines_protected_view(spark, rivals_dir, salt="pepper")
    view_df = spark.table(PROTECTED_VIEW)
    token = hashlib.sha256(b"pepper11.222.333/0001-81").hexdigest()
    assert set(rows(view_df, "cnpj_token", "e_mail_token")) == {(token, None)}
    assert not set(view_df.columns) & set(SENSITIVE_FIELDS)
    plan = get_physical_plan(view_df).lower()
    assert "pepper" not in plan and b"pepper".hex() not in plan


def test_stored_registry_decrypts_only_with_correct_key(spark, awkward_dir, tmp_path):
    columns = ("row_id", *SENSITIVE_FIELDS)
    path = f"{tmp_path}/encrypted-registry/rows"
    plaintext_rows = rows(read_table(spark, awkward_dir, "airlines_raw"), *columns)
    decrypted_df = airlines_encrypted_store(spark, awkward_dir, KEY, str(tmp_path))
    assert rows(decrypted_df, *columns) == plaintext_rows

    stored_rows = {row["row_id"]: row for row in pq.read_table(path).to_pylist()}
    for row_id, *values in plaintext_rows:
        for column, value in zip(SENSITIVE_FIELDS, values):
            ciphertext = stored_rows[row_id][column]
            assert (
                ciphertext is None
                if value is None
                else len(ciphertext) > len(value.encode())
            )
    for row_id, encoded in rows(decrypted_df, "row_id", "cnpj_cipher"):
        assert (encoded and base64.b64decode(encoded, validate=True)) == stored_rows[
            row_id
        ]["cnpj"]
    encrypted_df = spark.read.parquet(path, recursiveFileLookup=True)
    wrong_key_df = decrypt(encrypted_df, SENSITIVE_FIELDS, OTHER_KEY)
    assert set(rows(wrong_key_df, *SENSITIVE_FIELDS)) == {(None,) * 4}


def test_ciphertext_copied_to_another_column_does_not_decrypt(spark):
    encrypted_df = encrypt(spark.range(1).select(lit("x").alias("a")), ["a"], KEY)
    assert rows(decrypt(encrypted_df.withColumn("b", col("a")), ["a", "b"], KEY)) == [
        ("x", None)
    ]
    with pytest.raises(ValueError, match="16, 24 or 32"):
        encrypt(encrypted_df, ["a"], b"short")


def test_flight_correction_retracts_previous_counts(spark, tmp_path):
    path = str(tmp_path)
    columns = ("icao", "qtd_partida", "qtd_destino", "net_change")
    refresh_movement_counts(records(spark, record(2)), path)
    stale_record = record(1, chegada_real=None)
    diverted_df = records(spark, stale_record, record(3, icao_aerodromo_destino="XCCC"))
    with stop_at(Snapshot, "commit"):
        refresh_movement_counts(diverted_df, path)
    expected = [("XAAA", 1, 0, 0), ("XBBB", 0, 0, -1), ("XCCC", 0, 1, 1)]
    assert rows(refresh_movement_counts(diverted_df, path), *columns) == expected
    assert rows(refresh_movement_counts(diverted_df, path), *columns) == [
        (*r[:3], 0) for r in expected
    ]
