"""Clustering of airports by their hourly departure profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
)

from airledger.columns import ACTUAL_DEPARTURE
from airledger.operators.clustering import refine_segments
from airledger.plans.inputs import read_flights
from airledger.plans.traffic.airports import departures
from airledger.workspace import checkpoint

NUM_SEGMENTS = 4
MIN_DEPARTURES = 20
_HOURS = 24


def build_hourly_profiles(flights: DataFrame) -> DataFrame:
    """Compute hourly departure shares (``profile``) for each airport with enough ``departures``.
    The initial ``segment`` is the airport's busiest quarter of the day."""
    per_hour = (
        departures(flights)
        .groupBy("icao", F.hour(ACTUAL_DEPARTURE).alias("hour"))
        .count()
    )
    airports = per_hour.groupBy("icao").agg(
        F.sum("count").alias("departures"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    hourly_counts = transform(
        sequence(lit(0), lit(_HOURS - 1)),
        lambda hour: coalesce(col("by_hour")[hour], lit(0)),
    )
    bin_hours = _HOURS // NUM_SEGMENTS
    bin_totals = transform(
        sequence(lit(1), lit(_HOURS), lit(bin_hours)),
        lambda start: aggregate(
            F.slice(hourly_counts, start, bin_hours),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        ),
    )
    return airports.filter(col("departures") >= MIN_DEPARTURES).select(
        "icao",
        "departures",
        transform(hourly_counts, lambda count: count / col("departures")).alias(
            "profile"
        ),
        (array_position(bin_totals, array_max(bin_totals)) - 1)
        .cast("int")
        .alias("segment"),
    )


def segment_airports(flights: DataFrame) -> DataFrame:
    """Return each airport's ``segment`` and its profile's ``distance`` from the centroid."""
    profiles = checkpoint(build_hourly_profiles(flights))
    return refine_segments(profiles, "profile", NUM_SEGMENTS).drop("profile")


def airport_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into four segments by their hourly departure profiles."""
    return segment_airports(read_flights(spark, data_dir, ACTUAL_DEPARTURE))
