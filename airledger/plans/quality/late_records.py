"""Impact of late-arriving records and corrections on published metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, isnotnull, last_day

from airledger.columns import (
    ACTUAL_TIMES,
    CODES,
    FLIGHT_MONTH,
    LEGAL_NAME,
    SCHEDULED_DEPARTURE,
)
from airledger.functions.times import month_of
from airledger.operators.cleaning import parse_timestamp_columns
from airledger.operators.keys import latest_per_key
from airledger.operators.percentiles import histogram_percentiles
from airledger.plans.gold.movements import (
    TOTAL_MOVEMENTS,
    get_top_airlines,
    route_traffic,
)
from airledger.plans.inputs import read_airline_names, read_airports, read_flights
from airledger.plans.silver.corrections import with_flight_key
from airledger.plans.silver.table import to_silver
from airledger.sources.tables import read_table

COMPLETENESS_PERCENTS = {
    "p50_days": 50,
    "p95_days": 95,
    "p99_days": 99,
    "last_days": 100,
}


def compute_days_until_complete(flights: DataFrame) -> DataFrame:
    """Compute percentiles of delivery lag, in days after month end, for each scheduled month.

    A negative value means that share of the records arrived before the month ended.
    """
    histogram = (
        flights.filter(isnotnull(SCHEDULED_DEPARTURE))
        .withColumn("month_end", last_day(SCHEDULED_DEPARTURE))
        .groupBy("month_end", datediff("received_at", "month_end").alias("days"))
        .count()
    )
    return histogram_percentiles(
        histogram, ["month_end"], "days", COMPLETENESS_PERCENTS
    ).select(
        month_of("month_end").alias(FLIGHT_MONTH),
        col("count").alias("records"),
        *COMPLETENESS_PERCENTS,
    )


def find_restated_top_airlines(
    records: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find airports whose top airline, or its total, changes after deduplicating to the latest
    raw record per flight. The restated columns are null if no movements remain."""
    keyed = with_flight_key(to_silver(records)).select(
        "flight", "recency", *CODES, *ACTUAL_TIMES
    )
    deduplicated_traffic = route_traffic(latest_per_key(keyed, ["flight"], ["recency"]))
    restated = get_top_airlines(deduplicated_traffic, airlines, airports).select(
        "icao",
        col(LEGAL_NAME).alias("restated_leader"),
        col(TOTAL_MOVEMENTS).alias("restated_total"),
    )
    return (
        get_top_airlines(
            route_traffic(parse_timestamp_columns(records, ACTUAL_TIMES)),
            airlines,
            airports,
        )
        .select("icao", "nome_aeroporto", LEGAL_NAME, TOTAL_MOVEMENTS)
        .join(restated, "icao", "left")
        .withColumn(
            "leader_changes", ~col("restated_leader").eqNullSafe(col(LEGAL_NAME))
        )
        .filter(col("leader_changes") | (col("restated_total") != col(TOTAL_MOVEMENTS)))
    )


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days from month end to completeness, to decide when to close or reload a month."""
    return compute_days_until_complete(
        read_flights(spark, data_dir, SCHEDULED_DEPARTURE)
    )


def top_carrier_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airports where duplicate and corrected records distort the top airline view."""
    records = read_table(spark, data_dir, "flights_raw")
    airlines = read_airline_names(spark, data_dir)
    airports = read_airports(spark, data_dir)
    return find_restated_top_airlines(records, airlines, airports)
