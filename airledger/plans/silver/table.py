"""The silver flights table, shared by all loads and reports.

Full loads, appends, streams, month reloads and corrections all write through a snapshot, so a
failed load leaves the table unchanged. It is partitioned by flight month. The few flights with an
unparseable scheduled departure get separate partitions, since a correction can change their month.
They share a partition with the month's other flights only when it is compacted into a single file.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, isnull, lit, when
from pyspark.sql.types import LongType, StructType, TimestampType

from airledger.columns import (
    ACTUAL_DEPARTURE,
    FLIGHT_FIELDS,
    FLIGHT_MONTH,
    SCHEDULED_DEPARTURE,
    TIMES,
)
from airledger.functions.text import empty_to_null
from airledger.functions.times import month_or_unknown
from airledger.operators.cleaning import parse_timestamp_columns
from airledger.sources.loaded_files import LOADED_FILES
from airledger.sources.schemas import build_schema
from airledger.sources.snapshot import Snapshot

FLIGHTS = "typed_flights"
EXTRA_COLUMNS = "extra_columns"
# Quarantine partition for malformed lines. It is in the flights table so one write covers both.
UNREADABLE = "unreadable"
INVALID_SCHEDULE_SUFFIX = "-invalid"

# Records from JSON files have no ``record_id`` or ``received_at``. ``invalid_schedule`` preserves
# an unparseable scheduled departure, because such flights are matched on the raw value.
SILVER_FLIGHTS_SCHEMA = build_schema(
    [
        "record_id",
        "source_file",
        "received_at",
        *FLIGHT_FIELDS,
        "invalid_schedule",
        FLIGHT_MONTH,
    ],
    record_id=LongType(),
    **dict.fromkeys(["received_at", *TIMES], TimestampType()),
)


def to_silver(records: DataFrame) -> DataFrame:
    """Parse the timestamps of raw records and add ``invalid_schedule`` and the flight month.

    The month comes from the scheduled departure, falling back to the actual one, then ``unknown``.
    """
    with_raw_schedule = records.withColumn("invalid_schedule", col(SCHEDULED_DEPARTURE))
    parsed = parse_timestamp_columns(with_raw_schedule, TIMES)
    invalid_schedule = when(
        isnull(SCHEDULED_DEPARTURE), empty_to_null(col("invalid_schedule"))
    )
    month = month_or_unknown(SCHEDULED_DEPARTURE, ACTUAL_DEPARTURE)
    return parsed.withColumns(
        {"invalid_schedule": invalid_schedule, FLIGHT_MONTH: month}
    )


def invalid_partition_label() -> Column:
    """Return the invalid-schedule partition label for a silver row's month."""
    return concat(FLIGHT_MONTH, lit(INVALID_SCHEDULE_SUFFIX))


def flight_partition_label() -> Column:
    """Return the target partition label for a silver row."""
    return when(isnull("invalid_schedule"), col(FLIGHT_MONTH)).otherwise(
        invalid_partition_label()
    )


def get_month_partitions(month: str) -> list[str]:
    """Return the partition labels for a flight month."""
    return [month, month + INVALID_SCHEDULE_SUFFIX]


def get_affected_partitions(tables: Snapshot, table: str, df: DataFrame) -> list[str]:
    """Return the labels of all existing partitions for the months of the silver rows in ``df``."""
    return tables.touched_parts(
        table, df, explode(array(FLIGHT_MONTH, invalid_partition_label()))
    )


def open_flights(spark: SparkSession, folder: str) -> Snapshot:
    """Open the table snapshot in ``folder`` for staging changes, rejecting any other layout."""
    tables = Snapshot(spark, folder)
    return tables.holding_only(
        FLIGHTS, EXTRA_COLUMNS, LOADED_FILES, "totals", "streams"
    )


def extra_columns(tables: Snapshot) -> list[str]:
    """Return the names of the columns added by schema evolution."""
    if not tables.parts(EXTRA_COLUMNS):
        return []
    return sorted(
        row.name for row in tables.read(EXTRA_COLUMNS, "name string").collect()
    )


def get_stored_schema(tables: Snapshot) -> StructType:
    """Return the full stored schema. Any rewrite of a record must preserve all of these columns."""
    unmapped_schema = StructType.fromDDL(
        "set_aside array<struct<key: string, value: string>>"
    )
    schema = StructType([*SILVER_FLIGHTS_SCHEMA, *unmapped_schema])
    return (
        schema.add("extra", build_schema(names))
        if (names := extra_columns(tables))
        else schema
    )


def list_flight_folders(
    tables: Snapshot, months: Collection[str] | None = None
) -> list[str]:
    """List the snapshot's active flight folders, optionally restricted to ``months``."""
    if months is None:
        return tables.folders(FLIGHTS, set(tables.parts(FLIGHTS)) - {UNREADABLE})
    return tables.folders(
        FLIGHTS, [label for month in months for label in get_month_partitions(month)]
    )


def read_silver_flights(
    spark: SparkSession, folder: str, months: Collection[str] | None = None
) -> DataFrame:
    """Read the silver flights table, pruning partitions to ``months`` if given.

    Raises an error rather than returning an empty result if no load has completed.
    """
    tables = open_flights(spark, folder).loaded()
    return tables.read_folders(
        list_flight_folders(tables, months), SILVER_FLIGHTS_SCHEMA
    )
