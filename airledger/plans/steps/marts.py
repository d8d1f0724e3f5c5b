"""Intermediate joins and aggregations of the gold views, for tracing a metric to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, struct

from airledger.columns import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    ACTUAL_TIMES,
    AIRLINE,
    DESTINATION,
    LEGAL_NAME,
    ORIGIN,
    ROUTE,
)
from airledger.functions.text import all_non_empty, place
from airledger.operators.keys import top_per_group
from airledger.plans.gold.movements import TOTAL_MOVEMENTS, count_directions, movements
from airledger.plans.gold.routes import count_by_codes
from airledger.plans.gold.wide_flights import with_airline_name, with_airport_labels
from airledger.plans.inputs import read_airline_names, read_airports, read_flights


def left_join_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight record's airline code to its legal name, null if unregistered."""
    codes = read_flights(spark, data_dir).select("record_id", AIRLINE)
    return with_airline_name(codes, read_airline_names(spark, data_dir))


def join_origin_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flight record's route with the name and location of both airports."""
    routes = read_flights(spark, data_dir).select("record_id", *ROUTE)
    return with_airport_labels(routes, read_airports(spark, data_dir))


def _count_movements_in_direction(
    spark: SparkSession, data_dir: str, airport_col: str, time_col: str, count_col: str
) -> DataFrame:
    airlines = read_airline_names(spark, data_dir).withColumnRenamed("icao", AIRLINE)
    return (
        read_flights(spark, data_dir, time_col)
        .filter(isnotnull(time_col))
        .groupBy(airport_col, AIRLINE)
        .count()
        .join(airlines, AIRLINE, "left")
        .groupBy(col(airport_col).alias("icao"), LEGAL_NAME)
        .agg(F.sum("count").alias(count_col))
    )


def departures_by_airport_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per airport code and airline name."""
    return _count_movements_in_direction(
        spark, data_dir, ORIGIN, ACTUAL_DEPARTURE, "qtd_partida"
    )


def arrivals_by_airport_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per airport code and airline name."""
    return _count_movements_in_direction(
        spark, data_dir, DESTINATION, ACTUAL_ARRIVAL, "qtd_destino"
    )


def full_join_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the separate departure and arrival counts with a full outer join.

    Cross-checks ``airport_carrier_movements`` by computing the same counts a different way.
    """
    # Wrapping the key in a struct makes the join null-safe on both code and name.
    join_key = struct("icao", LEGAL_NAME).alias("key")
    departures = departures_by_airport_carrier(spark, data_dir).select(
        join_key, "qtd_partida"
    )
    arrivals = arrivals_by_airport_carrier(spark, data_dir).select(
        join_key, "qtd_destino"
    )
    return (
        departures.join(arrivals, "key", "full")
        .select("key.*", "qtd_partida", "qtd_destino")
        .fillna(0)
        .withColumn(TOTAL_MOVEMENTS, col("qtd_partida") + col("qtd_destino"))
    )


def top1_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent route per airline code, before the registry and airport joins."""
    counts = count_by_codes(
        read_flights(spark, data_dir).filter(all_non_empty(AIRLINE, *ROUTE))
    )
    return top_per_group(counts, [AIRLINE], [desc("qtd"), *ROUTE])


def _count_listed_airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    count_cols = ["qtd_partida", "qtd_destino"]
    flights = read_flights(spark, data_dir, *ACTUAL_TIMES)
    counts = movements(flights).groupBy("icao").agg(*count_directions(*count_cols))
    return (
        read_airports(spark, data_dir)
        .join(counts, "icao", "left")
        .fillna(0, count_cols)
    )


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals for every listed airport, with 0 for those without flights."""
    return _count_listed_airport_movements(spark, data_dir).select(
        "icao", "qtd_partida", "qtd_destino"
    )


def place_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airports and movements per location label; null groups those blank in the views."""
    return (
        _count_listed_airport_movements(spark, data_dir)
        .groupBy(place("county", "country_iso").alias("estado_uf"))
        .agg(
            count("*").alias("airports"),
            F.sum(col("qtd_partida") + col("qtd_destino")).alias(TOTAL_MOVEMENTS),
        )
    )
