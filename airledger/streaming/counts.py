"""Streaming count aggregations. Each batch is pre-aggregated and merged into the stored counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_trunc
from pyspark.sql.types import LongType

from airledger.columns import ACTUAL_TIMES, CODES, LEGAL_NAME, ROUTE
from airledger.functions.text import all_non_empty
from airledger.functions.times import month_of
from airledger.operators.cleaning import parse_timestamp_columns
from airledger.operators.keys import merge_counts
from airledger.plans.gold.movements import count_directions, movements
from airledger.plans.gold.routes import (
    get_top_route_per_company,
    count_by_codes,
    count_by_company,
)
from airledger.plans.inputs import read_airline_names, read_airports
from airledger.sources.schemas import build_schema
from airledger.sources.snapshot import Snapshot
from airledger.streaming.batches import apply_batches, read_landing_stream
from airledger.workspace import ScratchSpace, resolve_job_folder

CODE_COUNTS_SCHEMA = build_schema([*CODES, "qtd"], qtd=LongType())
TOP_ROUTES_SCHEMA = build_schema([LEGAL_NAME, *ROUTE, "qtd"], qtd=LongType())
HOURLY_MOVEMENTS_SCHEMA = (
    "icao string, hour_start timestamp, departures bigint, arrivals bigint"
)


def maintain_top_routes(
    records: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Refresh each company's most used route after every batch of raw records.

    Counts are keyed by code, so airline renames and newly listed airports also apply
    to historical flights.
    """

    def update_top_routes(tables: Snapshot, batch_df: DataFrame) -> None:
        existing_df = tables.read("code_counts", CODE_COUNTS_SCHEMA)
        counts = tables.replace(
            "code_counts", merge_counts(existing_df, count_by_codes(batch_df), "qtd")
        )
        tables.replace(
            "top_routes",
            get_top_route_per_company(count_by_company(counts, airlines, airports)),
        )

    tables = apply_batches(records.select(*CODES), folder, update_top_routes, every)
    return tables.read("top_routes", TOP_ROUTES_SCHEMA)


def _upsert_hours(tables: Snapshot, flights: DataFrame) -> None:
    month = month_of("hour_start")
    with ScratchSpace(flights.sparkSession) as scratch:
        new_df = scratch.save(
            movements(flights)
            .filter(all_non_empty("icao"))
            .groupBy("icao", date_trunc("hour", "time").alias("hour_start"))
            .agg(*count_directions("departures", "arrivals"))
        )
        months = tables.touched_parts("hours", new_df, month)
        existing_df = tables.read("hours", HOURLY_MOVEMENTS_SCHEMA, months)
        tables.replace(
            "hours",
            merge_counts(existing_df, new_df, "departures", "arrivals"),
            month,
            months,
        )


def maintain_hourly_movements(
    records: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Upsert hourly departure and arrival counts per airport; late records update past hours."""
    flights = parse_timestamp_columns(
        records.select(*ROUTE, *ACTUAL_TIMES), ACTUAL_TIMES
    )
    return apply_batches(flights, folder, _upsert_hours, every).read(
        "hours", HOURLY_MOVEMENTS_SCHEMA
    )


def stream_top_route(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the gold table of each airline's most used route from the flight stream."""
    return maintain_top_routes(
        read_landing_stream(spark, data_dir),
        read_airline_names(spark, data_dir),
        read_airports(spark, data_dir),
        resolve_job_folder(spark, folder, "top-routes"),
        every,
    )


def stream_hourly_movements(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly departure and arrival counts per airport from the flight stream."""
    folder = resolve_job_folder(spark, folder, "hours")
    return maintain_hourly_movements(
        read_landing_stream(spark, data_dir), folder, every
    )
