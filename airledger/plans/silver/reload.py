"""Reload one month of the silver flights table, selected by the monthly run parameter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.columns import ACTUAL_DEPARTURE, FLIGHT_MONTH, SCHEDULED_DEPARTURE
from airledger.functions.times import month_label
from airledger.plans.silver.flights import parse_feed_records
from airledger.plans.silver.table import (
    FLIGHTS,
    to_silver,
    flight_partition_label,
    get_month_partitions,
    open_flights,
    read_silver_flights,
)
from airledger.sources.loaded_files import filter_loaded_lines
from airledger.sources.text_files import read_lines


def get_month_records(records: DataFrame, year_month: str) -> DataFrame:
    """Return the silver rows for ``year_month``, a run parameter such as ``20219``."""
    month = month_label(year_month)
    # Redundant with the exact filter below, but a string prefix lets Parquet skip row groups.
    prefix = f"{month[:4]}-{month[4:]}-"
    scheduled_in_month, departed_in_month = (
        col(name).startswith(prefix) for name in (SCHEDULED_DEPARTURE, ACTUAL_DEPARTURE)
    )
    return to_silver(records.filter(scheduled_in_month | departed_in_month)).filter(
        col(FLIGHT_MONTH) == month
    )


def reload_month(records: DataFrame, folder: str, year_month: str) -> DataFrame:
    """Overwrite one month from its raw records, including late ones, and return the full table.

    Readers see the month's previous data until the overwrite is committed.
    """
    month_records = get_month_records(records, year_month)
    tables = open_flights(records.sparkSession, folder)
    tables.replace(
        FLIGHTS,
        month_records,
        flight_partition_label(),
        get_month_partitions(month_label(year_month)),
    )
    tables.commit()
    return read_silver_flights(records.sparkSession, folder)


def reload_month_from_files(
    spark: SparkSession, landing: str, folder: str, year_month: str
) -> DataFrame:
    """Run :func:`reload_month` on already loaded JSON files, leaving new ones to the next load."""
    lines = filter_loaded_lines(
        open_flights(spark, folder).loaded(), read_lines(spark, landing)
    )
    return reload_month(parse_feed_records(lines), folder, year_month)
