"""Route counts, block times and service periods. Routes are directed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    lit,
    stack,
    to_date,
    unix_date,
)

from airledger.columns import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    ACTUAL_TIMES,
    CODES,
    DESTINATION,
    ORIGIN,
    ROUTE,
)
from airledger.functions.text import all_non_empty
from airledger.functions.times import seconds_between
from airledger.operators.percentiles import histogram_percentiles
from airledger.operators.time_spans import with_run_number
from airledger.plans.inputs import read_flights

MAX_SERVICE_GAP_DAYS = 28
BLOCK_TIME_PERCENTILES = {"p10_s": 10, "p50_s": 50, "p90_s": 90}


def compute_route_degrees(flights: DataFrame) -> DataFrame:
    """Count distinct outbound, inbound and bidirectional routes per airport."""
    route_endpoints = stack(
        lit(2), ORIGIN, DESTINATION, lit(True), DESTINATION, ORIGIN, lit(False)
    )
    return (
        flights.filter(all_non_empty(*ROUTE))
        .select(*ROUTE)
        .distinct()
        .select(route_endpoints.alias("icao", "other_end", "leaves"))
        .groupBy("icao", "other_end")
        .agg(
            bool_or("leaves").alias("outward"), bool_or(~col("leaves")).alias("inward")
        )
        .groupBy("icao")
        .agg(
            count_if("outward").alias("routes_out"),
            count_if("inward").alias("routes_in"),
            count_if(col("outward") & col("inward")).alias("routes_both_ways"),
        )
    )


def compute_block_time_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact percentiles of actual departure-to-arrival time per route, in seconds."""
    histogram = (
        flights.withColumn(
            "duration", seconds_between(ACTUAL_DEPARTURE, ACTUAL_ARRIVAL)
        )
        .filter(all_non_empty(*ROUTE) & (col("duration") > 0))
        .groupBy(*ROUTE, "duration")
        .count()
    )
    percentiles = histogram_percentiles(
        histogram, ROUTE, "duration", BLOCK_TIME_PERCENTILES
    )
    return percentiles.withColumnRenamed("count", "flights")


def find_service_periods(
    flights: DataFrame, max_gap_days: int = MAX_SERVICE_GAP_DAYS
) -> DataFrame:
    """Find continuous service periods per airline and route, with the gap preceding each."""
    daily_counts = (
        flights.filter(all_non_empty(*CODES) & isnotnull(ACTUAL_DEPARTURE))
        .groupBy(*CODES, to_date(ACTUAL_DEPARTURE).alias("day"))
        .count()
    )
    day_number = unix_date("day")
    previous_end = lag("last_day").over(Window.partitionBy(*CODES).orderBy("first_day"))
    return (
        with_run_number(daily_counts, CODES, day_number, day_number, max_gap_days)
        .groupBy(*CODES, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("service_days"),
            F.sum("count").alias("flights"),
        )
        .withColumn("days_suspended", datediff("first_day", previous_end))
        .drop("run")
    )


def routes_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct outbound and inbound routes (not flights) for each airport."""
    return compute_route_degrees(read_flights(spark, data_dir))


def route_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of actual flight duration per route, for schedule planning."""
    return compute_block_time_percentiles(read_flights(spark, data_dir, *ACTUAL_TIMES))


def route_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each airline started, suspended and resumed each route."""
    return find_service_periods(read_flights(spark, data_dir, ACTUAL_DEPARTURE))
