"""Incremental aggregation of the silver flights, so each run reads only new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType

from airledger.columns import ACTUAL_TIMES, CODES
from airledger.plans.gold.movements import yearly_traffic
from airledger.plans.silver.table import (
    SILVER_FLIGHTS_SCHEMA,
    list_flight_folders,
    open_flights,
)
from airledger.sources.schemas import build_schema
from airledger.sources.snapshot import Snapshot, folder_key, input_folder_key

_TOTALS_SCHEMA = build_schema(
    ["folder", *CODES, *ACTUAL_TIMES, "count"],
    count=LongType(),
    **dict.fromkeys(ACTUAL_TIMES, IntegerType()),
)


def refresh_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the yearly traffic totals for the silver flights in ``folder``.

    The table must already be loaded. Its data folders are immutable, so each is aggregated only
    once. Totals for folders superseded by a reload or correction are dropped.
    """
    flights = open_flights(spark, folder).loaded()
    totals = Snapshot(spark, f"{folder}/totals")
    active_folders = {folder_key(path): path for path in list_flight_folders(flights)}
    stored_traffic = totals.read("traffic", _TOTALS_SCHEMA)
    processed_keys = {
        row.folder for row in stored_traffic.select("folder").distinct().collect()
    }
    if processed_keys == active_folders.keys():
        return stored_traffic
    new_flights = flights.read_folders(
        [active_folders[key] for key in active_folders.keys() - processed_keys],
        SILVER_FLIGHTS_SCHEMA,
    )
    traffic = stored_traffic.filter(
        ~col("folder").isin(list(processed_keys - active_folders.keys()))
    )
    if active_folders.keys() - processed_keys:
        traffic = traffic.unionByName(
            yearly_traffic(
                new_flights.withColumn("folder", input_folder_key()), "folder"
            )
        )
    refreshed_traffic = totals.replace("traffic", traffic)
    totals.commit()
    return refreshed_traffic
