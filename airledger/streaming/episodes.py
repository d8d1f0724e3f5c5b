"""Sessionize each airport's severely delayed departures into episodes using a maximum time gap."""

import datetime as dt

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_seconds

from airledger.columns import (
    ACTUAL_DEPARTURE,
    DEPARTURE_TIMES,
    ORIGIN,
    SCHEDULED_DEPARTURE,
)
from airledger.functions.times import month_of, seconds_between
from airledger.operators.cleaning import parse_timestamp_columns
from airledger.operators.time_spans import with_run_number
from airledger.plans.traffic.airports import departures
from airledger.sources.snapshot import Snapshot
from airledger.streaming.batches import apply_batches, read_landing_stream
from airledger.workspace import ScratchSpace, resolve_job_folder

SEVERE_DELAY_S = 1800
MAX_GAP_S = 3600

EPISODES_SCHEMA = (
    "icao string, first_departure timestamp, last_departure timestamp, "
    "flights bigint, max_delay_s bigint"
)


def _aggregate_episodes(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_departure").alias("first_departure"),
        F.max("last_departure").alias("last_departure"),
        F.sum("flights").alias("flights"),
        F.max("max_delay_s").alias("max_delay_s"),
    ).drop("run")


def _aggregate_hourly_delays(flights: DataFrame) -> DataFrame:
    """Pre-aggregate severe delays by airport and clock hour; a group never spans two episodes."""
    delays = departures(flights).select(
        "icao",
        floor(unix_seconds(ACTUAL_DEPARTURE) / MAX_GAP_S).alias("run"),
        col(ACTUAL_DEPARTURE).alias("first_departure"),
        col(ACTUAL_DEPARTURE).alias("last_departure"),
        lit(1).alias("flights"),
        seconds_between(SCHEDULED_DEPARTURE, ACTUAL_DEPARTURE).alias("max_delay_s"),
    )
    return _aggregate_episodes(
        delays.filter(col("max_delay_s") > SEVERE_DELAY_S).groupBy("icao", "run")
    )


def _merge_episodes(tables: Snapshot, flights: DataFrame) -> None:
    """Merge a batch into episodes partitioned by end month, skipping months too old to change."""
    lookback_month = month_of(
        F.min("first_departure") - dt.timedelta(seconds=MAX_GAP_S)
    )
    with ScratchSpace(flights.sparkSession) as scratch:
        hourly_delays = scratch.save(_aggregate_hourly_delays(flights))
        first_month = hourly_delays.agg(lookback_month).first()[0]
        if first_month is None:
            return
        months = [month for month in tables.parts("episodes") if month >= first_month]
        intervals = tables.read("episodes", EPISODES_SCHEMA, months).unionByName(
            hourly_delays
        )
        start = unix_seconds("first_departure")
        end = unix_seconds("last_departure")
        grouped = with_run_number(intervals, ["icao"], start, end, MAX_GAP_S).groupBy(
            "icao", "run"
        )
        tables.replace(
            "episodes", _aggregate_episodes(grouped), month_of("last_departure"), months
        )


def upsert_delay_episodes(
    records: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Upsert delay episodes; a late record can extend an episode or merge two of them."""
    flights = parse_timestamp_columns(
        records.select(ORIGIN, *DEPARTURE_TIMES), DEPARTURE_TIMES
    )
    return apply_batches(flights, folder, _merge_episodes, every).read(
        "episodes", EPISODES_SCHEMA
    )


def stream_delay_episodes(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect episodes of severely delayed departures per airport from the flight stream."""
    folder = resolve_job_folder(spark, folder, "episodes")
    return upsert_delay_episodes(read_landing_stream(spark, data_dir), folder, every)
