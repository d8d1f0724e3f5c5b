"""Cleaning steps: normalize names, codes, dates and timestamps, and select the rows to load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, count_distinct, inline

from airledger.columns import (
    ACTUAL_TIMES,
    CODE_PAIR,
    CODES,
    DECISION_DATE,
    LEGAL_NAME,
    LICENCE_END,
    REGISTRY_FIELDS,
    SENSITIVE_FIELDS,
    TIMES,
)
from airledger.functions.headers import camel_name
from airledger.functions.json_text import with_json_records
from airledger.operators.cleaning import rename_columns, split_pair, parse_date_columns
from airledger.operators.protection import tokenize
from airledger.plans.inputs import read_flights
from airledger.plans.registry.current import get_latest_listings
from airledger.plans.silver.airlines import parse_header_columns
from airledger.plans.silver.append import get_completed_files, filter_unloaded_records
from airledger.plans.silver.flights import FEED_FIELDS
from airledger.plans.silver.reload import get_month_records
from airledger.sources.schemas import build_schema
from airledger.sources.tables import read_table
from airledger.sources.text_files import get_first_lines


def normalize_headers_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw registry header with its normalized column name and file count."""
    lines = read_table(spark, data_dir, "airline_csv_lines")
    columns = parse_header_columns(
        get_first_lines(lines, "source_file", "line_no"), "source_file"
    )
    return columns.groupBy("raw_name", "column_name").agg(
        count_distinct("source_file").alias("files")
    )


def normalize_headers_camel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived flight records and convert their camel-case field names to snake case."""
    lines = read_table(spark, data_dir, "flight_json_lines")
    parsed = with_json_records(lines, "line_text", build_schema(FEED_FIELDS), "records")
    return rename_columns(
        parsed.select(inline(coalesce("records", array()))), camel_name
    )


def split_code_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's code pair into ICAO and IATA codes, with null for a missing code."""
    pairs = read_table(spark, data_dir, "airlines_raw").select("row_id", CODE_PAIR)
    return split_pair(pairs, CODE_PAIR, "icao", "iata")


def parse_date_dmy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's decision date and licence end date."""
    date_cols = [DECISION_DATE, LICENCE_END]
    return parse_date_columns(
        read_table(spark, data_dir, "airlines_raw"), date_cols
    ).select("row_id", *date_cols)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four timestamp columns of each flight record."""
    return read_flights(spark, data_dir, *TIMES).select("record_id", *TIMES)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight records that have both an actual departure and an actual arrival."""
    completed_flights = read_flights(spark, data_dir, *ACTUAL_TIMES).dropna(
        subset=ACTUAL_TIMES
    )
    return completed_flights.select("record_id", *CODES, *ACTUAL_TIMES)


def dedupe_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing per airline code, with all fields as exported."""
    fields = ["iata" if name == CODE_PAIR else name for name in REGISTRY_FIELDS]
    return get_latest_listings(read_table(spark, data_dir, "airlines_raw"), *fields)


def protect_columns(
    spark: SparkSession, data_dir: str, salt: str = "example-salt"
) -> DataFrame:
    """Return the latest listing per airline code, with sensitive fields tokenized."""
    registry = read_table(spark, data_dir, "airlines_raw")
    return tokenize(
        get_latest_listings(registry, LEGAL_NAME, *SENSITIVE_FIELDS),
        SENSITIVE_FIELDS,
        salt,
    )


def month_slice(
    spark: SparkSession, data_dir: str, year_month: str = "20219"
) -> DataFrame:
    """Return the records that a reload of the given month would write."""
    month_records = get_month_records(
        read_table(spark, data_dir, "flights_raw"), year_month
    )
    return month_records.drop("invalid_schedule")


def incremental_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that the next incremental load would append."""
    records = read_table(spark, data_dir, "flights_raw")
    return filter_unloaded_records(
        records, get_completed_files(read_table(spark, data_dir, "load_log"))
    )
