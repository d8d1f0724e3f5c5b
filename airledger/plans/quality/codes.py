"""Referential integrity checks of the codes in flights against the airport table and registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from airledger.columns import AIRLINE, CODES, DESTINATION, ORIGIN, ROUTE
from airledger.functions.text import all_non_empty, normalize_code
from airledger.operators.near_match import within_one_edit
from airledger.plans.inputs import read_airports, read_flights
from airledger.plans.registry.current import filter_listings_with_code
from airledger.sources.tables import read_table
from airledger.workspace import checkpoint

_USAGE_COLUMNS = {
    AIRLINE: "as_airline",
    ORIGIN: "as_origin",
    DESTINATION: "as_destination",
}


def count_code_usage(
    flights: DataFrame, registry: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count each code's records per code column and flag whether it exists in each dimension."""
    usage = (
        flights.groupBy(*CODES)
        .count()
        .unpivot("count", list(CODES), "role", "code")
        .filter(all_non_empty("code"))
        .groupBy("code")
        .agg(
            *(
                F.sum(when(col("role") == role, col("count")).otherwise(0)).alias(name)
                for role, name in _USAGE_COLUMNS.items()
            )
        )
    )
    dimensions = {
        "in_airports": airports,
        "in_registry": filter_listings_with_code(registry),
    }
    for flag, dimension in dimensions.items():
        codes = dimension.select(
            col("icao").alias("code"), lit(True).alias(flag)
        ).distinct()
        usage = usage.join(codes, "code", "left")
    return usage.fillna(False, list(dimensions))


def count_airport_mentions(flights: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each airport ``code`` as an origin or a destination."""
    return (
        flights.select(explode(array(*ROUTE)).alias("code"))
        .filter(all_non_empty("code"))
        .groupBy("code")
        .agg(count("*").alias("mentions"))
    )


def suggest_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Suggest the most likely known code for each code missing from the airport table.

    Matching ignores case and padding. Candidates within one edit are ranked by edit distance,
    then by how often flights reference them.
    """
    mentions = checkpoint(count_airport_mentions(flights))
    unmatched = mentions.join(
        airports, mentions.code == airports.icao, "left_anti"
    ).withColumn("cleaned", normalize_code("code"))
    sort_key = struct("edits", -coalesce("mentions", lit(0)), "icao")
    suggestions = (
        within_one_edit(unmatched, "cleaned", airports, "icao")
        .join(mentions.withColumnRenamed("code", "icao"), "icao", "left")
        .groupBy("cleaned")
        .agg(
            count("*").alias("candidates"),
            min_by("icao", sort_key).alias("suggestion"),
            F.min("edits").alias("edits"),
        )
    )
    return (
        unmatched.join(suggestions, "cleaned", "left")
        .drop("cleaned")
        .fillna(0, ["candidates"])
    )


def code_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every airline, origin and destination code with its usage and dimension matches."""
    registry = read_table(spark, data_dir, "airlines_raw")
    return count_code_usage(
        read_flights(spark, data_dir), registry, read_airports(spark, data_dir)
    )


def unknown_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an airport for each code used in flights but missing from the airport table."""
    return suggest_airports(
        read_flights(spark, data_dir), read_airports(spark, data_dir)
    )
