"""Airline performance reports. All records are counted, including duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    trim,
    when,
    year,
)

from airledger.columns import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    AIRLINE,
    CODES,
    COORDINATES,
    DESTINATION,
    FLIGHT_MONTH,
    ORIGIN,
    REASON,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    SCHEDULED_TIMES,
)
from airledger.functions.geo import great_circle_km, has_valid_coordinates
from airledger.functions.text import empty_to_null, is_cancelled, all_non_empty
from airledger.functions.times import month_of, seconds_between
from airledger.plans.inputs import read_airports, read_flights
from airledger.workspace import checkpoint

ON_TIME_THRESHOLD_S = 900
NO_REASON = "(none)"


def compute_monthly_punctuality(flights: DataFrame) -> DataFrame:
    """Aggregate cancellations, on-time arrivals and mean delay by airline and scheduled month."""
    delay = seconds_between(SCHEDULED_ARRIVAL, ACTUAL_ARRIVAL)
    return (
        flights.filter(all_non_empty(AIRLINE) & isnotnull(SCHEDULED_DEPARTURE))
        .withColumn("cancelled", is_cancelled())
        .withColumn("delay", when(~col("cancelled"), delay))
        .groupBy(AIRLINE, month_of(SCHEDULED_DEPARTURE).alias(FLIGHT_MONTH))
        .agg(
            count("*").alias("flights"),
            count_if("cancelled").alias("cancelled"),
            count("delay").alias("measured"),
            count_if(col("delay") <= ON_TIME_THRESHOLD_S).alias("on_time"),
            avg("delay").alias("mean_delay_s"),
        )
    )


def rank_cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Return the count, share and rank of each airline's cancellation reasons; ties share a rank.

    Reasons may be free text, so their cardinality per airline is unbounded. Ranks are therefore
    computed over the few distinct counts and joined back.
    """
    reason = coalesce(empty_to_null(trim(REASON)), lit(NO_REASON))
    counts = checkpoint(
        flights.filter(all_non_empty(AIRLINE) & is_cancelled())
        .groupBy(AIRLINE, reason.alias("reason"))
        .agg(count("*").alias("cancellations"))
    )
    airline_window = Window.partitionBy(AIRLINE)
    cancellations = col("cancellations")
    tie_count = col("count")
    higher_ranked_count = (
        F.sum(tie_count).over(airline_window.orderBy(cancellations.desc())) - tie_count
    )
    ranks = (
        counts.groupBy(AIRLINE, "cancellations")
        .count()
        .withColumn(
            "share",
            cancellations / F.sum(cancellations * tie_count).over(airline_window),
        )
        .withColumn("reason_rank", (higher_ranked_count + 1).cast("int"))
    )
    return counts.join(ranks, [AIRLINE, "cancellations"]).select(
        AIRLINE, "reason", "cancellations", "share", "reason_rank"
    )


def compute_yearly_distance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Sum great-circle kilometres per airline and year over flights with valid coordinates."""
    points = airports.select("icao", struct(*COORDINATES).alias("point"))
    points = points.filter(has_valid_coordinates(col("point")))
    km, flight_count = col("km"), col("count")
    return (
        flights.filter(all_non_empty(AIRLINE) & isnotnull(ACTUAL_DEPARTURE))
        .groupBy(*CODES, year(ACTUAL_DEPARTURE).alias("ano"))
        .count()
        .join(points.toDF(ORIGIN, "start"), ORIGIN, "left")
        .join(points.toDF(DESTINATION, "end"), DESTINATION, "left")
        .withColumn("km", great_circle_km(col("start"), col("end")))
        .groupBy(AIRLINE, "ano")
        .agg(
            F.sum(flight_count).alias("flights"),
            F.sum(when(km.isNull(), 0).otherwise(flight_count)).alias("located"),
            F.sum(km * flight_count).alias("total_km"),
            F.max(km).alias("longest_km"),
        )
    )


def carrier_punctuality_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airline's cancellations, on-time arrivals and mean arrival delay per month."""
    return compute_monthly_punctuality(
        read_flights(spark, data_dir, *SCHEDULED_TIMES, ACTUAL_ARRIVAL)
    )


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airline's cancellation reasons, ranked by frequency."""
    return rank_cancellation_reasons(read_flights(spark, data_dir))


def carrier_distance_flown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kilometres flown per airline and year."""
    flights = read_flights(spark, data_dir, ACTUAL_DEPARTURE)
    return compute_yearly_distance(flights, read_airports(spark, data_dir))
