"""Traffic by state and country. Flights are pre-aggregated per airport before any join."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    isnotnull,
    lit,
    month,
    trunc,
    try_divide,
    when,
    year,
)

from airledger.columns import (
    ACTUAL_DEPARTURE,
    AIRLINE,
    DESTINATION,
    FLIGHT_MONTH,
    ORIGIN,
    ROUTE,
)
from airledger.functions.text import empty_to_null, place
from airledger.functions.times import month_of
from airledger.plans.inputs import read_airports, read_flights
from airledger.plans.traffic.airports import departures

UNKNOWN_PLACE = "?"


def build_yearly_rollup(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Roll up yearly departures and distinct airlines and destinations at four ``grain`` levels."""
    levels = ["ano", "country_iso", "state", "icao"]
    grain = (
        when(isnotnull("icao"), "airport")
        .when(isnotnull("state"), "state")
        .when(isnotnull("country_iso"), "country")
        .otherwise("all")
    )
    return (
        departures(flights)
        .groupBy(year(ACTUAL_DEPARTURE).alias("ano"), "icao", AIRLINE, DESTINATION)
        .count()
        .join(airports.select("icao", "country_iso", "state"), "icao", "left")
        .fillna(UNKNOWN_PLACE, ["country_iso", "state"])
        .groupingSets([levels[:depth] for depth in (4, 3, 2, 1)], *levels)
        .agg(
            F.sum("count").alias("departures"),
            count_distinct(empty_to_null(AIRLINE)).alias("airlines"),
            count_distinct(empty_to_null(DESTINATION)).alias("destinations"),
        )
        .select(
            "ano",
            grain.alias("grain"),
            *levels[1:],
            "departures",
            "airlines",
            "destinations",
        )
    )


def compute_monthly_flows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count monthly state-to-state flights and compare them with the same month a year earlier."""
    areas = airports.select(
        "icao", place("state", "country_iso").alias("area")
    ).dropna()
    flow_keys = ["origin_area", "destination_area"]
    month_number = year("month") * 12 + month("month")
    yoy_window = (
        Window.partitionBy(*flow_keys).orderBy(month_number).rangeBetween(-12, -12)
    )
    return (
        flights.filter(isnotnull(ACTUAL_DEPARTURE))
        .groupBy(trunc(ACTUAL_DEPARTURE, "month").alias("month"), *ROUTE)
        .count()
        .join(areas.toDF(ORIGIN, "origin_area"), ORIGIN)
        .join(areas.toDF(DESTINATION, "destination_area"), DESTINATION)
        .groupBy("month", *flow_keys)
        .agg(F.sum("count").alias("flights"))
        .select(
            month_of("month").alias(FLIGHT_MONTH),
            *flow_keys,
            "flights",
            coalesce(F.sum("flights").over(yoy_window), lit(0)).alias(
                "flights_year_before"
            ),
        )
        .withColumn("year_ratio", try_divide("flights", "flights_year_before"))
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly departures, airlines and destinations by airport, state, country and overall."""
    flights = read_flights(spark, data_dir, ACTUAL_DEPARTURE)
    return build_yearly_rollup(flights, read_airports(spark, data_dir))


def state_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flight counts for each pair of states, with the year-over-year ratio."""
    flights = read_flights(spark, data_dir, ACTUAL_DEPARTURE)
    return compute_monthly_flows(flights, read_airports(spark, data_dir))
