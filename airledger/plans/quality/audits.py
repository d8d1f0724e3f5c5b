"""Flight feed audits: column profiles, per-file reports and gold layer coverage."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    length,
    min_by,
    struct,
    trunc,
    when,
)

from airledger.columns import (
    AIRLINE,
    CODES,
    DELIVERY_ORDER,
    DESTINATION,
    FLIGHT_FIELDS,
    FLIGHT_MONTH,
    LEGAL_NAME,
    ORIGIN,
    SCHEDULED_DEPARTURE,
)
from airledger.functions.text import empty_to_null
from airledger.functions.times import month_of, month_or_unknown, strict_time
from airledger.operators.keys import with_sort_hash
from airledger.plans.gold.routes import alias_airport_columns
from airledger.plans.inputs import read_star_schema
from airledger.plans.silver.append import LOADED_STATUS
from airledger.sources.tables import read_table

LATE_RECORD_THRESHOLD = dt.timedelta(days=14)


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute exact statistics for each source field per delivery month.

    Counts are pre-aggregated by value, so even a heavily skewed value is shuffled once per task.
    """
    value, row_count = col("value"), col("count")
    return (
        records.select(month_of("received_at").alias("received_month"), *FLIGHT_FIELDS)
        .unpivot("received_month", list(FLIGHT_FIELDS), "column_name", "value")
        .groupBy("received_month", "column_name", "value")
        .count()
        .groupBy("received_month", "column_name")
        .agg(
            F.sum(row_count).alias("records"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_values"),
            F.sum(when(value == "", row_count).otherwise(0)).alias("empty_values"),
            count(value).alias("distinct_values"),
            F.min(empty_to_null(value)).alias("min_value"),
            F.max(empty_to_null(value)).alias("max_value"),
            F.max(length(value)).alias("max_length"),
        )
    )


def compute_route_view_coverage(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count records per month by outcome: included in the route view, or the exclusion reason."""
    outcome = (
        when(isnull(LEGAL_NAME), "no_airline")
        .when(isnull("name_origem"), "no_origin")
        .when(isnull("name_destino"), "no_destination")
        .otherwise("counted")
    )
    return (
        flights.groupBy(trunc(SCHEDULED_DEPARTURE, "month").alias("month"), *CODES)
        .count()
        .join(airlines.withColumnRenamed("icao", AIRLINE), AIRLINE, "left")
        .join(alias_airport_columns(airports, ORIGIN), ORIGIN, "left")
        .join(alias_airport_columns(airports, DESTINATION), DESTINATION, "left")
        .groupBy(
            month_or_unknown("month").alias(FLIGHT_MONTH), outcome.alias("outcome")
        )
        .agg(F.sum("count").alias("records"))
        .withColumn(
            "share",
            col("records") / F.sum("records").over(Window.partitionBy(FLIGHT_MONTH)),
        )
    )


def build_file_report(records: DataFrame, load_log: DataFrame) -> DataFrame:
    """Count records, duplicates, late records and load attempts per delivered or logged file.

    A file's duplicate count is its record count minus the distinct records first seen in that
    file, which avoids ranking each group of duplicates.
    """
    scheduled = col("scheduled")
    file_stats = (
        records.withColumn("scheduled", strict_time(SCHEDULED_DEPARTURE))
        .groupBy("source_file")
        .agg(
            count("*").alias("records"),
            count_if(col("received_at") > scheduled + LATE_RECORD_THRESHOLD).alias(
                "late"
            ),
            F.min(scheduled).alias("first_departure"),
            F.max(scheduled).alias("last_departure"),
        )
    )
    first_seen_counts = (
        records.groupBy(*with_sort_hash(FLIGHT_FIELDS))
        .agg(min_by("source_file", struct(*DELIVERY_ORDER)).alias("source_file"))
        .groupBy("source_file")
        .agg(count("*").alias("originals"))
    )
    load_stats = load_log.groupBy("source_file").agg(
        count("*").alias("attempts"),
        bool_or(col("status") == LOADED_STATUS).alias("loaded"),
    )
    return (
        file_stats.join(first_seen_counts, "source_file", "left")
        .join(load_stats, "source_file", "full")
        .fillna(
            {"records": 0, "late": 0, "originals": 0, "attempts": 0, "loaded": False}
        )
        .select(
            "source_file",
            "records",
            (col("records") - col("originals")).alias("repeats"),
            col("late").alias("late_records"),
            "first_departure",
            "last_departure",
            "attempts",
            "loaded",
        )
    )


def flights_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each flight field per delivery month to detect missing data and drift."""
    return profile_columns(read_table(spark, data_dir, "flights_raw"))


def gold_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile flight records with the route view by month."""
    return compute_route_view_coverage(
        *read_star_schema(spark, data_dir, SCHEDULED_DEPARTURE)
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late records and load status for each flight file."""
    records = read_table(spark, data_dir, "flights_raw")
    return build_file_report(records, read_table(spark, data_dir, "load_log"))
