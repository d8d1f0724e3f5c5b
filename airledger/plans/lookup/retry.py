"""Incremental lookup. Requests are billed, so only new and not-found codes are queried."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    when,
)

from airledger.functions.text import all_non_empty
from airledger.operators.keys import merge_latest
from airledger.plans.lookup.airports import (
    AIRPORTS,
    STORED_AIRPORTS_SCHEMA,
    LookupFolders,
    get_airport_codes,
    filter_found_airports,
    parse_responses,
    open_airports_snapshot,
    read_recorded_service,
    store_airports,
    utc_today,
)
from airledger.plans.lookup.archive import land_run
from airledger.sources.airport_service import AirportService
from airledger.sources.status_log import FOUND, NOT_FOUND, append_run, read_log
from airledger.sources.tables import read_table
from airledger.workspace import resolve_job_folder


def _aggregate_daily_status(log: DataFrame) -> DataFrame:
    """Return one row per code and run date, with ``found`` true if any lookup that day succeeded."""
    return (
        log.filter(all_non_empty("icao"))
        .groupBy("icao", "run_date")
        .agg(bool_or(col("status") == FOUND).alias("found"))
    )


def get_codes_to_retry(flights: DataFrame, log: DataFrame) -> DataFrame:
    """Return airport codes in ``flights`` that are new or were not found in their latest lookup."""
    latest_status = (
        _aggregate_daily_status(log)
        .groupBy("icao")
        .agg(
            F.max("run_date").alias("last_run_date"),
            max_by("found", "run_date").alias("found"),
        )
    )
    is_new = isnull("found")
    return (
        get_airport_codes(flights)
        .join(latest_status, "icao", "left")
        .filter(is_new | ~col("found"))
        .select(
            "icao",
            when(is_new, "new").otherwise(NOT_FOUND).alias("reason"),
            "last_run_date",
        )
    )


def upsert_airports(airports: DataFrame, folder: str) -> DataFrame:
    """Atomically upsert airports into the stored table without deleting any rows.

    Returns the merged table, with the merge ``action`` for each row.
    """
    snapshot = open_airports_snapshot(airports.sparkSession, folder)
    stored = snapshot.read(AIRPORTS, STORED_AIRPORTS_SCHEMA).withColumn(
        "generation", lit(0)
    )
    incoming = airports.withColumn("generation", lit(1))
    merged = merge_latest(stored, incoming, ["icao"], ["generation"])
    action = when(isnotnull("replaced"), "updated").when(col("is_new"), "inserted")
    written = snapshot.replace(
        AIRPORTS,
        merged.select(
            *STORED_AIRPORTS_SCHEMA.names, action.otherwise("kept").alias("action")
        ),
    )
    snapshot.commit()
    return written


def retry_lookup(
    codes: DataFrame, service: AirportService, folders: LookupFolders, run_date: dt.date
) -> DataFrame:
    """Archive each code's response, then upsert the airports and log the lookup statuses.

    The log is written last, so a code is never marked as found before its airport is stored.
    """
    lookup_results = parse_responses(
        land_run(codes, service, folders.answers, run_date)
    )
    airports = upsert_airports(filter_found_airports(lookup_results), folders.airports)
    append_run(lookup_results, folders.log, run_date)
    return airports


def summarize_lookup_history(log: DataFrame) -> DataFrame:
    """Summarize days queried and found, status changes and unresolved misses for each code."""
    code_window = Window.partitionBy("icao")
    found_date = when(col("found"), col("run_date"))
    daily_status = _aggregate_daily_status(log).withColumns(
        {
            "flipped": col("found")
            != lag("found").over(code_window.orderBy("run_date")),
            "settled": col("run_date") <= F.max(found_date).over(code_window),
        }
    )
    return daily_status.groupBy("icao").agg(
        count("*").alias("days_asked"),
        count_if("found").alias("days_found"),
        F.min(found_date).alias("first_found"),
        count_if("flipped").alias("flips"),
        (count("*") - count_if("settled")).alias("open_misses"),
    )


def lookup_retry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport codes to query in the next lookup run."""
    flights = read_table(spark, data_dir, "flights_raw")
    return get_codes_to_retry(flights, read_table(spark, data_dir, "lookup_log"))


def airports_retry_merge(
    spark: SparkSession,
    data_dir: str,
    service: AirportService | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Look up only new and not-found codes, and upsert them into a copy of the airport table."""
    service = service or read_recorded_service(spark, data_dir)
    folders = LookupFolders.under(resolve_job_folder(spark, folder, "retry"))
    if not open_airports_snapshot(spark, folders.airports).tables():
        store_airports(read_table(spark, data_dir, "airports"), folders.airports)
    log = read_table(spark, data_dir, "lookup_log").unionByName(
        read_log(spark, folders.log)
    )
    codes = get_codes_to_retry(read_table(spark, data_dir, "flights_raw"), log)
    return retry_lookup(codes, service, folders, utc_today()).drop("body")


def lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lookup log per airport code."""
    return summarize_lookup_history(read_table(spark, data_dir, "lookup_log"))
