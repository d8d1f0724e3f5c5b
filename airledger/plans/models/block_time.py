"""Block time prediction: a flight's scheduled duration plus a learned correction.

The correction is the median historical overrun, since the median minimizes absolute error and is
robust to outliers such as arrivals recorded a day off. It is estimated globally, then per route,
then per route and scheduled duration. Each level is shrunk toward its parent based on sample size.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    percentile,
    when,
)

from airledger.columns import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    ROUTE,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    TIMES,
)
from airledger.functions.times import seconds_between
from airledger.operators.joins import join_dimension
from airledger.operators.percentiles import histogram_percentiles
from airledger.plans.inputs import read_flights_split_at
from airledger.workspace import checkpoint

GROUPING_LEVELS = (ROUTE, (*ROUTE, "scheduled_s"))
# Minimum sample size for the median to be robust to a single outlier.
MIN_FLIGHTS = 3
# Weight of the prior (the parent level's estimate), as an equivalent number of flights.
PRIOR_FLIGHTS = 3
MIN_BLOCK_TIME_S = 60.0


def _compute_durations(flights: DataFrame) -> DataFrame:
    actual_s = seconds_between(ACTUAL_DEPARTURE, ACTUAL_ARRIVAL)
    return flights.select(
        "record_id",
        *ROUTE,
        seconds_between(SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL).alias("scheduled_s"),
        when(actual_s > 0, actual_s).alias("actual_s"),
    ).filter(col("scheduled_s") > 0)


def _compute_median_overruns(overruns: DataFrame, keys: Sequence[str]) -> DataFrame:
    histogram = overruns.groupBy(*keys, "overrun").agg(F.sum("count").alias("count"))
    medians = histogram_percentiles(histogram, keys, "overrun", {"median": 50})
    return medians.filter(col("count") >= MIN_FLIGHTS)


def predict_block_times(
    training_flights: DataFrame, scoring_flights: DataFrame
) -> DataFrame:
    """Fit on ``training_flights`` and predict durations (``predicted_s``) for ``scoring_flights``."""
    overruns = checkpoint(
        _compute_durations(training_flights)
        .filter(isnotnull("actual_s"))
        .groupBy(
            *GROUPING_LEVELS[-1],
            (col("actual_s") - col("scheduled_s")).alias("overrun"),
        )
        .count()
    )
    global_median = (
        overruns.agg(percentile("overrun", 0.5, col("count"))).first()[0] or 0.0
    )
    scored = _compute_durations(scoring_flights).withColumn(
        "correction", lit(global_median)
    )
    weight = col("count") / (col("count") + PRIOR_FLIGHTS)
    smoothed_correction = weight * col("median") + (1 - weight) * col("correction")
    for keys in GROUPING_LEVELS:
        scored = (
            join_dimension(scored, _compute_median_overruns(overruns, keys), keys)
            .withColumn("correction", coalesce(smoothed_correction, "correction"))
            .drop("count", "median")
        )
    predicted = greatest(col("scheduled_s") + col("correction"), lit(MIN_BLOCK_TIME_S))
    return scored.select(
        "record_id", "scheduled_s", "actual_s", predicted.alias("predicted_s")
    )


def block_time_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2022, 1, 1)
) -> DataFrame:
    """Return scheduled, actual and predicted durations for flights on or after ``cutoff``."""
    return predict_block_times(*read_flights_split_at(spark, data_dir, cutoff, *TIMES))
