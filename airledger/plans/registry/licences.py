"""Join flights to the registry to identify their operators and licences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    split,
    to_date,
    transform,
    trim,
)

from airledger.columns import (
    ACTUAL_DEPARTURE,
    AIRLINE,
    DEPARTURE_TIMES,
    FLIGHT_MONTH,
    LEGAL_NAME,
    LICENCE_END,
    SCHEDULED_DEPARTURE,
)
from airledger.functions.times import month_of, parse_strict_date
from airledger.operators.joins import join_as_of
from airledger.plans.inputs import read_flights
from airledger.plans.registry.current import get_latest_listings
from airledger.plans.registry.history import deduplicate_export_listings
from airledger.sources.tables import read_table


def join_listing_as_of_departure(flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each flight record to its airline code's listing as of the departure time."""
    departures = flights.select(
        "record_id",
        col(AIRLINE).alias("icao"),
        coalesce(ACTUAL_DEPARTURE, SCHEDULED_DEPARTURE).alias("departure"),
    )
    listings = deduplicate_export_listings(registry, LEGAL_NAME, "cnpj")
    return join_as_of(departures, listings, "icao", "departure", "exported_at").select(
        "record_id",
        "departure",
        col("row_id").alias("registry_row_id"),
        LEGAL_NAME,
        "cnpj",
    )


def count_unlicensed_departures(flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Count departures after the current licence's end date, per airline and month."""
    licences = get_latest_listings(registry, LEGAL_NAME, LICENCE_END).withColumn(
        "licence_end", parse_strict_date(LICENCE_END)
    )
    daily_departures = flights.groupBy(
        col(AIRLINE).alias("icao"), to_date(ACTUAL_DEPARTURE).alias("day")
    ).agg(count("*").alias("flights"), F.min(ACTUAL_DEPARTURE).alias("first_departure"))
    return (
        daily_departures.join(licences, "icao")
        .filter(col("day") > col("licence_end"))
        .groupBy("icao", month_of("day").alias(FLIGHT_MONTH), LEGAL_NAME, "licence_end")
        .agg(
            F.sum("flights").alias("flights"),
            F.min("first_departure").alias("first_departure"),
        )
    )


def aggregate_traffic_by_activity(flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Count airlines and departures per licensed activity; airlines count in full under each."""
    activity_names = transform(split("atividades_aereas", ","), lambda name: trim(name))
    activities = get_latest_listings(registry, "atividades_aereas").select(
        "icao",
        explode(array_remove(array_distinct(activity_names), "")).alias("activity"),
    )
    departure_counts = flights.groupBy(col(AIRLINE).alias("icao")).agg(
        count(ACTUAL_DEPARTURE).alias("departures")
    )
    return (
        activities.join(departure_counts, "icao", "left")
        .fillna(0, ["departures"])
        .groupBy("activity")
        .agg(
            count("*").alias("airlines"),
            count_if(col("departures") > 0).alias("flying_airlines"),
            F.sum("departures").alias("departures"),
        )
    )


def _read_inputs(
    spark: SparkSession, data_dir: str, *time_cols: str
) -> tuple[DataFrame, DataFrame]:
    return read_flights(spark, data_dir, *time_cols), read_table(
        spark, data_dir, "airlines_raw"
    )


def flights_airline_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with the company that held its airline code at departure time."""
    return join_listing_as_of_departure(
        *_read_inputs(spark, data_dir, *DEPARTURE_TIMES)
    )


def flights_after_licence_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly departures by airlines operating after their licence expired."""
    return count_unlicensed_departures(*_read_inputs(spark, data_dir, ACTUAL_DEPARTURE))


def airline_activity_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airline and departure counts for each licensed activity."""
    return aggregate_traffic_by_activity(
        *_read_inputs(spark, data_dir, ACTUAL_DEPARTURE)
    )
