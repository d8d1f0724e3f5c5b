"""Shared readers for the flights fact table and its dimensions.

``data_dir`` is a folder of landing tables or a lake root, in which case silver tables are read.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.columns import LEGAL_NAME, SCHEDULED_DEPARTURE, TIMES
from airledger.operators.cleaning import parse_timestamp_columns
from airledger.plans.lookup.airports import read_stored_airports
from airledger.plans.registry.current import (
    get_latest_airline_names,
    get_latest_listings,
)
from airledger.plans.runs.lake import Lake
from airledger.plans.silver.airlines import read_silver_airlines
from airledger.plans.silver.table import read_silver_flights
from airledger.sources import filesystem
from airledger.sources.schemas import LANDING_SCHEMAS
from airledger.sources.tables import read_table


def _find_lake(spark: SparkSession, data_dir: str) -> Lake | None:
    lake = Lake(data_dir)
    return lake if filesystem.exists(spark, lake.flights) else None


def _read_raw_records(
    spark: SparkSession, data_dir: str, time_cols: tuple[str, ...]
) -> DataFrame:
    if lake := _find_lake(spark, data_dir):
        records = read_silver_flights(spark, lake.flights)
    else:
        records = read_table(spark, data_dir, "flights_raw")
    return records.select(LANDING_SCHEMAS["flights_raw"].names).drop(
        *set(TIMES).difference(time_cols)
    )


def _parse_time_columns(records: DataFrame) -> DataFrame:
    string_cols = [
        name for name, dtype in records.dtypes if name in TIMES and dtype == "string"
    ]
    return parse_timestamp_columns(records, string_cols)


def read_flights(spark: SparkSession, data_dir: str, *time_cols: str) -> DataFrame:
    """Read all ingested flight records, parsing ``time_cols`` as timestamps.

    Parsing dominates the scan cost, so the other flight time columns are dropped.
    """
    return _parse_time_columns(_read_raw_records(spark, data_dir, time_cols))


def read_flights_split_at(
    spark: SparkSession, data_dir: str, cutoff: dt.date, *time_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`read_flights`, but split into flights scheduled before and on or after ``cutoff``.

    Valid timestamp strings sort chronologically, so the filter is also applied before parsing,
    where predicate pushdown can skip row groups.
    """
    records = _read_raw_records(spark, data_dir, (SCHEDULED_DEPARTURE, *time_cols))
    is_before = col(SCHEDULED_DEPARTURE) < cutoff.isoformat()
    before, after = (
        _parse_time_columns(records.filter(cond)).filter(cond)
        for cond in (is_before, ~is_before)
    )
    return before, after


def read_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per airline code (``icao``) with its current legal name."""
    if lake := _find_lake(spark, data_dir):
        return get_latest_airline_names(read_silver_airlines(spark, lake.airlines))
    return get_latest_listings(read_table(spark, data_dir, "airlines_raw"), LEGAL_NAME)


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport dimension, with one row per ``icao``."""
    if lake := _find_lake(spark, data_dir):
        return read_stored_airports(spark, lake.airports).select(
            LANDING_SCHEMAS["airports"].names
        )
    return read_table(spark, data_dir, "airports")


def read_star_schema(
    spark: SparkSession, data_dir: str, *time_cols: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the flights fact table and its two dimensions: airline names and airports."""
    return (
        read_flights(spark, data_dir, *time_cols),
        read_airline_names(spark, data_dir),
        read_airports(spark, data_dir),
    )
