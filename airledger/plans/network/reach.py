"""Earliest scheduled arrival times from the main hub to every reachable airport."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from airledger.columns import (
    DESTINATION,
    ORIGIN,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    SCHEDULED_TIMES,
)
from airledger.operators.graph.paths import earliest_arrivals
from airledger.plans.inputs import read_flights
from airledger.plans.traffic.schedule import MIN_CONNECTION_S, is_scheduled
from airledger.sources.tables import empty_table
from airledger.workspace import ScratchSpace


def compute_earliest_arrivals(flights: DataFrame, start: dt.datetime) -> DataFrame:
    """Compute the earliest arrival at each airport when leaving the hub at or after ``start``.

    The hub is the origin with the most scheduled records; ties are broken by ascending code.
    """
    spark = flights.sparkSession
    # Legs before the start are only needed to select the hub, so aggregate to one row per route.
    departure_time = when(col(SCHEDULED_DEPARTURE) >= start, col(SCHEDULED_DEPARTURE))
    with ScratchSpace(spark) as scratch:
        timetable = scratch.save(
            flights.filter(is_scheduled() & (col(ORIGIN) != col(DESTINATION)))
            .groupBy(ORIGIN, DESTINATION, departure_time)
            .agg(F.min(SCHEDULED_ARRIVAL), count("*"))
            .toDF("src", "dst", "departs", "arrives", "records")
        )
        origin_counts = timetable.groupBy("src").agg(F.sum("records").alias("records"))
        hub = origin_counts.orderBy(desc("records"), "src").first()
        if hub is None:
            return empty_table(
                spark, "icao string, hub string, earliest_arrival timestamp"
            )
        min_connection = dt.timedelta(seconds=MIN_CONNECTION_S)
        arrivals = earliest_arrivals(
            timetable.drop("records"), hub.src, start, min_connection
        )
    return arrivals.select("node", lit(hub.src), "arrival").toDF(
        "icao", "hub", "earliest_arrival"
    )


def earliest_arrival_from_hub(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2021, 7, 1, tzinfo=dt.UTC),
) -> DataFrame:
    """Return the earliest possible arrival at each airport reachable from the main hub."""
    return compute_earliest_arrivals(
        read_flights(spark, data_dir, *SCHEDULED_TIMES), start
    )
