"""Tests for column name normalization rules."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.columns import FLIGHT_FIELDS, REGISTRY_FIELDS
from airledger.functions.headers import (
    camel_name,
    normalize_column_names,
    label_name,
    apply_name_rule,
)
from airledger.operators.cleaning import rename_columns
from airledger.plans.silver.flights import FEED_FIELDS
from tests.builders import REGISTRY_HEADER, make_df
from tests.compare import rows


@pytest.mark.parametrize(
    ("label", "name"),
    [
        ("Razão Social", "razao_social"),
        ("Raza\u0303o Social", "razao_social"),
        ("E-Mail", "e_mail"),
        ("\t E.MAIL\u00a0", "e_mail"),
        ("A  B", "a__b"),
        ("Nº/Ano", "no/ano"),
        ("   ", ""),
    ],
)
def test_label_name(label, name):
    assert label_name(label) == name


@pytest.mark.parametrize(
    ("field", "name"),
    [
        ("ICAOEmpresaAérea", "icao_empresa_aerea"),
        ("EmpresaICAOAéreaICAO", "icao_empresa_aerea"),
        ("AICAObc", "icao_abc"),
        ("ICAO", "icao"),
        ("CódigoDI", "codigo"),
        ("Linha1", "linha"),
        ("lowerFirst", "first"),
        ("CNPJ", ""),
    ],
)
def test_camel_name(field, name):
    assert camel_name(field) == name


@settings(deadline=None, database=None)
@given(st.text())
def test_camel_name_always_returns_ascii_snake_case(field):
    assert re.fullmatch(r"([a-z]+(_[a-z]+)*)?", camel_name(field))


def test_source_headers_normalize_to_schema_columns():
    assert normalize_column_names(FEED_FIELDS, camel_name) == list(FLIGHT_FIELDS)
    assert normalize_column_names(REGISTRY_HEADER.split(";"), label_name) == list(
        REGISTRY_FIELDS
    )


@pytest.mark.parametrize("fields", [["Linha1", "Linha2"], ["NúmeroVoo", "CNPJ"]])
def test_rejects_duplicate_or_empty_normalized_names(fields):
    with pytest.raises(ValueError, match=fields[1]):
        normalize_column_names(fields, camel_name)


def test_rules_apply_to_column_names_and_values(spark):
    df = make_df(spark, "`E.Mail` string, `Razão Social` string", [("Nº/Ano", None)])
    renamed_df = rename_columns(df, label_name)
    assert renamed_df.columns == ["e_mail", "razao_social"]
    assert rows(renamed_df.select(apply_name_rule(label_name, "e_mail"))) == [
        ("no/ano",)
    ]
