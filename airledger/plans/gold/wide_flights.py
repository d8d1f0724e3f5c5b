"""Denormalized flights table that analysts can query without joins."""

from pyspark.sql import DataFrame, SparkSession

from airledger.columns import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    AIRLINE,
    LEGAL_NAME,
    ROUTE,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    TIMES,
)
from airledger.functions.times import seconds_between
from airledger.operators.joins import join_dimension
from airledger.plans.gold.routes import alias_airport_columns
from airledger.plans.inputs import read_star_schema
from airledger.sources.snapshot import overwrite_table
from airledger.workspace import resolve_job_folder

AIRPORT_LABELS = (
    "name_origem",
    "estado_uf_origem",
    "name_destino",
    "estado_uf_destino",
)


def with_airline_name(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the airline's legal name to each flight, or null for unmatched codes."""
    return join_dimension(
        flights, airlines.withColumnRenamed("icao", AIRLINE), [AIRLINE]
    )


def with_airport_labels(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the name and location of both airports to each flight, or null for unmatched codes."""
    for airport_col in ROUTE:
        flights = join_dimension(
            flights, alias_airport_columns(airports, airport_col), [airport_col]
        )
    return flights


def wide_flights(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one row per flight record, enriched with names, locations and delays in seconds."""
    flight_delays = flights.select(
        "record_id",
        AIRLINE,
        *ROUTE,
        SCHEDULED_DEPARTURE,
        seconds_between(SCHEDULED_DEPARTURE, ACTUAL_DEPARTURE).alias(
            "departure_delay_s"
        ),
        seconds_between(SCHEDULED_ARRIVAL, ACTUAL_ARRIVAL).alias("arrival_delay_s"),
    )
    return with_airport_labels(
        with_airline_name(flight_delays, airlines), airports
    ).select(
        "record_id",
        LEGAL_NAME,
        *AIRPORT_LABELS,
        SCHEDULED_DEPARTURE,
        "departure_delay_s",
        "arrival_delay_s",
    )


def flights_enriched(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the wide flights table with airline, airports and delays."""
    enriched = wide_flights(*read_star_schema(spark, data_dir, *TIMES))
    return overwrite_table(enriched, resolve_job_folder(spark, folder, "wide-flights"))
