"""Logistic regression model for the probability that a scheduled flight arrives late.

All features are categorical schedule attributes, so flights are aggregated into weighted rows
before training and the optimiser's iterations never scan individual flights.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, hour, isnotnull, lit

from airledger.columns import (
    ACTUAL_ARRIVAL,
    AIRLINE,
    LINE_TYPE,
    ROUTE,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    SCHEDULED_TIMES,
)
from airledger.functions.times import seconds_between
from airledger.plans.inputs import read_flights_split_at
from airledger.plans.traffic.airlines import ON_TIME_THRESHOLD_S
from airledger.workspace import ScratchSpace

FEATURES = [AIRLINE, *ROUTE, LINE_TYPE, "departure_hour", "scheduled_hours"]
# Inverse variance of the prior on each coefficient; shrinks rare categories toward the average.
PRIOR_STRENGTH = 20.0
HASH_BUCKETS = 2**15


def _build_examples(flights: DataFrame) -> DataFrame:
    """Return flights with both scheduled times, adding features and the ``late`` label if known."""
    scheduled_s = seconds_between(SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL)
    return flights.filter(scheduled_s.isNotNull()).withColumns(
        {
            "departure_hour": hour(SCHEDULED_DEPARTURE),
            "scheduled_hours": greatest(floor(scheduled_s / 3600), lit(-1)),
            "late": seconds_between(SCHEDULED_ARRIVAL, ACTUAL_ARRIVAL)
            > ON_TIME_THRESHOLD_S,
        }
    )


def _with_features(examples: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=HASH_BUCKETS,
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
    )
    return hasher.transform(examples)


def _with_probability(
    train_df: DataFrame, test_df: DataFrame, model_path: str | None
) -> DataFrame:
    with ScratchSpace(train_df.sparkSession) as scratch:
        weighted_rows = scratch.save(train_df.groupBy(*FEATURES, "late").count())
        label_counts = dict(weighted_rows.groupBy("late").sum("count").collect())
        total = sum(label_counts.values())
        if len(label_counts) < 2:
            # A classifier needs two classes, so fall back to the Laplace-smoothed base rate.
            return test_df.withColumn(
                "p_late", lit((label_counts.get(True, 0) + 1) / (total + 2))
            )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_STRENGTH / total,
            standardization=False,
            tol=1e-4,
        )
        labelled = _with_features(weighted_rows).withColumn(
            "label", col("late").cast("int")
        )
        model = estimator.fit(labelled)
    if model_path:
        model.save(model_path)
    predictions = model.transform(_with_features(test_df))
    return predictions.withColumn("p_late", vector_to_array(col("probability"))[1])


def score_lateness(
    train_flights: DataFrame, test_flights: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Train on ``train_flights`` and predict ``p_late`` for ``test_flights``.

    If ``model_path`` is given, the fitted model is saved there. The path must not already exist.
    """
    train_df = _build_examples(train_flights).filter(isnotnull("late"))
    predictions = _with_probability(train_df, _build_examples(test_flights), model_path)
    return predictions.select("record_id", "p_late", "late")


def late_arrival_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2022, 1, 1)
) -> DataFrame:
    """Return the late-arrival probability and actual outcome of each flight from the cutoff on."""
    time_columns = (*SCHEDULED_TIMES, ACTUAL_ARRIVAL)
    return score_lateness(
        *read_flights_split_at(spark, data_dir, cutoff, *time_columns)
    )
