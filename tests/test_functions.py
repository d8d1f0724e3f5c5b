"""Tests for column expressions against Python reference results. Malformed inputs are synthetic."""

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit, parse_json, struct

from airledger.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    has_valid_coordinates,
)
from airledger.functions.json_text import json_number, json_type, with_json_records
from airledger.functions.tax_number import is_valid_cnpj
from airledger.functions.text import is_cancelled, place, normalize_code
from airledger.functions.times import (
    extract_file_month,
    in_year,
    month_label,
    month_parameter,
    parse_strict_date,
    strict_time,
)
from airledger.operators.cleaning import split_pair, parse_timestamp_columns
from airledger.sources.schemas import build_schema
from tests.builders import make_df
from tests.compare import assert_same_rows, rows


def texts(spark, values, column="text"):
    return make_df(spark, f"{column} string", [(value,) for value in values])


def evaluate_expression(spark, values, expression, column="text"):
    return dict(rows(texts(spark, values, column).select(column, expression)))


def generate_mutations(valid_text: str, count: int) -> set[str]:
    rng, mutations = random.Random(0), {valid_text}
    while len(mutations) < count:
        chars = list(valid_text)
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.choice([0, 1, 1])] = rng.choice(
                [*"0123569-:+/ TZ.\t\n٣", ""]
            )
        mutations.add("".join(chars))
    return mutations


def parse_datetime_or_none(text: str, regex: str, fmt: str) -> dt.datetime | None:
    try:
        return (
            dt.datetime.strptime(text, fmt)
            if re.fullmatch(regex, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def test_strict_time_requires_exact_format(spark):
    edge_cases = {
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
        "2021-02-29 10:00:00",
        "2021-09-30 24:00:00",
        "2021-09-30 23:59:60",
        "2021-09-30 10+01:00",
        "2021-1-1 1:1:1+1:00",
        "2021-09-30 10:00:0Z",
        "12021-9-30 10:00:00",
        "now",
        "",
    }
    values = generate_mutations("2020-02-29 10:15:30", 20_000) | edge_cases
    regex = r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d"
    expected = {
        text: parse_datetime_or_none(text, regex, "%Y-%m-%d %H:%M:%S")
        for text in values
    }
    assert evaluate_expression(
        spark, [*values, None], strict_time("text")
    ) == expected | {None: None}


def test_parse_strict_date_requires_exact_format(spark):
    values = generate_mutations("29/02/2020", 3000) | {
        "31/04/2021",
        "01/01/0000",
        "1/2/2020",
        "",
    }
    timestamps = {
        text: parse_datetime_or_none(text, r"\d\d/\d\d/\d{4}", "%d/%m/%Y")
        for text in values
    }
    expected = {
        text: timestamp and timestamp.date() for text, timestamp in timestamps.items()
    }
    assert evaluate_expression(spark, values, parse_strict_date("text")) == expected


def test_in_year_includes_first_and_last_second(spark):
    boundaries = ["2020-12-31 23:59:59", "2021-01-01 00:00:00", "2021-12-31 23:59:59"]
    df = parse_timestamp_columns(
        texts(spark, [*boundaries, "2022-01-01 00:00:00"]), ["text"]
    )
    assert [
        str(timestamp) for (timestamp,) in rows(df.filter(in_year("text", 2021)))
    ] == boundaries[1:]


def test_extract_file_month(spark):
    expected = {
        "VRA_20211_3.json": "202101",
        "VRA_202111_10.json": "202111",
        "VRA_202101_3.json": None,
        "VRA_202113_3.json": None,
        "VRA_20211_3.json\n": None,
        "old/VRA_20211_3.json": None,
    }
    assert evaluate_expression(spark, expected, extract_file_month("text")) == expected


def test_month_parameter_uses_day_before_run_date():
    assert month_parameter(dt.date(2022, 4, 1)) == "20223"
    assert month_parameter(dt.date(2022, 1, 1)) == "202112"
    assert month_label(month_parameter(dt.date(2022, 1, 2))) == "202201"


@pytest.mark.parametrize(
    "parameter", ["202109", "20210", "202113", "2021", "20219\n", "٢٠٢١9", ""]
)
def test_rejects_malformed_month_parameter(parameter):
    with pytest.raises(ValueError, match="unpadded month"):
        month_label(parameter)


def test_split_pair_splits_on_single_spaces(spark):
    expected = [
        ("AAA A1", "AAA", "A1"),
        ("AAA", "AAA", None),
        ("AAA ", "AAA", None),
        ("AAA  A1", "AAA", None),
        (" A1", None, "A1"),
        ("AAA A1 X", "AAA", "A1"),
        ("", None, None),
        (None, None, None),
    ]
    pairs_df = texts(spark, [row[0] for row in expected]).withColumn(
        "pair", col("text")
    )
    assert_same_rows(split_pair(pairs_df, "pair", "icao", "iata"), expected)


def test_is_cancelled_ignores_only_case_and_surrounding_spaces(spark):
    expected = {
        " cancelado ": True,
        "CANCELADO\t": False,
        "CANCELADOS": False,
        None: False,
    }
    assert (
        evaluate_expression(spark, expected, is_cancelled(), "situacao_voo") == expected
    )


def test_place_labels_and_code_normalization(spark):
    places = {"Vale": "Vale / XA", "": " / XA", None: None}
    assert evaluate_expression(spark, places, place("text", lit("XA"))) == places
    codes = {" xa1b ": "XA1B", "ßé": "ßé", None: None}
    assert evaluate_expression(spark, codes, normalize_code("text")) == codes


def test_is_valid_cnpj_verifies_both_check_digits(spark):
    def append_check_digit(number: str) -> str:
        weights = [2, 3, 4, 5, 6, 7, 8, 9] * 2
        remainder = (
            sum(int(digit) * w for digit, w in zip(reversed(number), weights)) % 11
        )
        return number + str(0 if remainder < 2 else 11 - remainder)

    # The CNPJs are randomly generated test data.
    rng = random.Random(0)
    bases = ["0" * 12, *(f"{rng.randrange(10**12):012d}" for _ in range(60))]
    valid_cnpjs = {append_check_digit(append_check_digit(base)) for base in bases}
    expected = {
        f"{base}{suffix:02d}": f"{base}{suffix:02d}" in valid_cnpjs
        for base in bases
        for suffix in range(100)
    }
    expected |= {
        "11.222.333/0001-81": True,
        "011.222.333/0001-81": False,
        "9" * 40: False,
    }
    expected |= {"": False, None: False}
    assert evaluate_expression(spark, expected, is_valid_cnpj("text")) == expected


def test_great_circle_distances(spark):
    km_per_degree = EARTH_RADIUS_KM * math.pi / 180
    cases = [
        ((12.34, 56.78), (12.34, 56.78), 0.0),
        ((0.0, 179.5), (0.0, -179.5), km_per_degree),
        ((90.0, 0.0), (0.0, 77.0), 90 * km_per_degree),
        ((0.0, 10.0), (0.0, -170.0), 180 * km_per_degree),
        (None, (0.0, 0.0), None),
    ]
    point_type = "struct<latitude: double, longitude: double>"
    df = make_df(spark, f"start {point_type}, end {point_type}, km double", cases)
    for expected, actual in rows(
        df.select("km", great_circle_km(col("start"), col("end")))
    ):
        assert actual == (expected and pytest.approx(expected))


def test_filters_out_invalid_coordinates(spark):
    points = [(90.0, -180.0), (90.1, 0.0), (0.0, 180.1), (math.nan, 0.0), (None, 0.0)]
    df = make_df(spark, "latitude double, longitude double", points)
    assert rows(df.filter(has_valid_coordinates(struct("*")))) == points[:1]


def test_json_lines_must_be_objects_or_arrays_of_objects(spark):
    valid_cases = {
        '{"a": "x", "b": 1}': ["x"],
        ' {"\\u0061": ""} ': [""],
        '{"a": 1, "a": 2}': ["2"],
        '{"a": 1, "a": null}': [None],
        '{"a": {"b": [1, true]}}': ['{"b":[1,true]}'],
        '{"a": [1, null]}': ["[1,null]"],
        '{"A": "x"}': [None],
        "{}": [None],
        '[{"a": "x"}, {}]': ["x", None],
        "[]": [],
    }
    scalars = [None, "", " ", "7", "null", '"x"']
    malformed = [
        '{"a": "x"',
        "{} x",
        "{} {}",
        "{},{}",
        "[{}],[{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    mixed_arrays = ["[{}, 1]", "[{}, null]", '[{}, ""]', "[[{}]]"]
    extra_brackets = ["[{}]]", "[{}],null]", "{}], null ]", "[{}],1]", '[{}],""]']
    expected = valid_cases | dict.fromkeys(
        scalars + malformed + mixed_arrays + extra_brackets
    )
    df = with_json_records(
        texts(spark, expected), "text", build_schema(["a"]), "records"
    )
    assert dict(df.select("text", "records.a").collect()) == expected


def test_json_types_and_numbers(spark):
    expected = [
        ("1.5", "number", 1.5),
        ("-2e3", "number", -2000.0),
        ('"1.5"', "string", None),
        ("true", "boolean", None),
        ("[1]", "array", None),
        ("{}", "object", None),
        ("null", "null", None),
    ]
    df = texts(spark, [row[0] for row in expected]).withColumn("v", parse_json("text"))
    assert_same_rows(df.select("text", json_type("v"), json_number(col("v"))), expected)
