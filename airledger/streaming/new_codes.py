"""Look up new airport codes from the flight stream without waiting for the next daily run."""

from pyspark.sql import DataFrame, SparkSession

from airledger.columns import AIRPORT_FIELDS, ROUTE
from airledger.plans.inputs import read_airports
from airledger.plans.lookup.airports import (
    get_airport_codes,
    look_up_airports,
    read_recorded_service,
)
from airledger.sources.airport_service import AirportService
from airledger.sources.schemas import COORDINATE_TYPES, build_schema
from airledger.sources.snapshot import Snapshot
from airledger.streaming.batches import apply_batches, read_landing_stream
from airledger.workspace import resolve_job_folder

LOOKUP_RESULT_SCHEMA = build_schema([*AIRPORT_FIELDS, "status"], **COORDINATE_TYPES)


def look_up_new_codes(
    records: DataFrame,
    airports: DataFrame,
    service: AirportService,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Look up each unknown code in the batch where it first appears, and store the result."""

    def append_lookup_results(tables: Snapshot, batch_df: DataFrame) -> None:
        known_codes = airports.select("icao").union(
            tables.read("outcomes", LOOKUP_RESULT_SCHEMA).select("icao")
        )
        new_codes = get_airport_codes(batch_df).join(known_codes, "icao", "left_anti")
        tables.append("outcomes", look_up_airports(new_codes, service))

    return apply_batches(
        records.select(*ROUTE), folder, append_lookup_results, every
    ).read("outcomes", LOOKUP_RESULT_SCHEMA)


def stream_new_airport_codes(
    spark: SparkSession,
    data_dir: str,
    service: AirportService | None = None,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Look up unknown airport codes when they first appear in the flight stream."""
    results_df = look_up_new_codes(
        read_landing_stream(spark, data_dir),
        read_airports(spark, data_dir),
        service or read_recorded_service(spark, data_dir),
        resolve_job_folder(spark, folder, "new-codes"),
        every,
    )
    return results_df.select("icao", "status", "name")
