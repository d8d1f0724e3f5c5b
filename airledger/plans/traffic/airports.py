"""Airport traffic, market concentration and reliability metrics. Records are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    to_date,
    trunc,
    unix_date,
    unix_seconds,
)

from airledger.columns import (
    ACTUAL_DEPARTURE,
    ACTUAL_TIMES,
    AIRLINE,
    FLIGHT_MONTH,
    ORIGIN,
    SCHEDULED_DEPARTURE,
)
from airledger.functions.text import is_cancelled, all_non_empty
from airledger.functions.times import month_of
from airledger.operators.keys import top_per_group
from airledger.operators.time_spans import IS_COPY_COLUMN, assign_periods, sum_ahead
from airledger.plans.gold.movements import count_directions, movements
from airledger.plans.inputs import read_flights

PEAK_WINDOW_S = 3600
_DAY_S = 24 * 3600

LOOKBACK_DAYS = 28
DISRUPTED_MIN_CANCELLATIONS = 2
DISRUPTED_RATE_FACTOR = 3


def departures(flights: DataFrame, time_col: str = ACTUAL_DEPARTURE) -> DataFrame:
    """Filter to records with an origin and a ``time_col`` value; rename the origin to ``icao``."""
    return flights.filter(
        all_non_empty(ORIGIN) & isnotnull(time_col)
    ).withColumnRenamed(ORIGIN, "icao")


def compute_monthly_concentration(flights: DataFrame) -> DataFrame:
    """Compute the airline Herfindahl index and the leading airline per airport and month."""
    flight_count = col("count")
    total = F.sum(flight_count)
    previous_leader = lag("leader").over(
        Window.partitionBy("icao").orderBy(FLIGHT_MONTH)
    )
    return (
        departures(flights)
        .filter(all_non_empty(AIRLINE))
        .groupBy("icao", trunc(ACTUAL_DEPARTURE, "month").alias("month"), AIRLINE)
        .count()
        .groupBy("icao", month_of("month").alias(FLIGHT_MONTH))
        .agg(
            total.alias("departures"),
            count("*").alias("airlines"),
            (F.sum(flight_count**2) / total**2).alias("concentration"),
            min_by(AIRLINE, struct(-flight_count, AIRLINE)).alias("leader"),
            (F.max(flight_count) / total).alias("leader_share"),
        )
        .withColumn(
            "leader_changed", coalesce(col("leader") != previous_leader, lit(False))
        )
    )


def find_peak_window(flights: DataFrame, window_s: int = PEAK_WINDOW_S) -> DataFrame:
    """Find each airport's rolling window with the most movements; ties go to the earliest.

    Movements are pre-aggregated per second and partitioned by day, which limits each window
    partition to about one day of per-second counts, even for a hub.
    """
    directions = ("departures", "arrivals")
    per_second = (
        movements(flights)
        .filter(all_non_empty("icao"))
        .groupBy("icao", unix_seconds("time").alias("second"))
        .agg(*count_directions(*directions))
    )
    rolling_counts = (
        assign_periods(per_second, "second", _DAY_S, window_s - 1)
        .withColumns(
            {
                name: sum_ahead(name, ["icao"], "second", 0, window_s - 1)
                for name in directions
            }
        )
        .filter(~col(IS_COPY_COLUMN))
        .select(
            "icao",
            timestamp_seconds("second").alias("peak_start"),
            *directions,
            (col("departures") + col("arrivals")).alias("movements"),
        )
    )
    return top_per_group(rolling_counts, ["icao"], [desc("movements"), "peak_start"])


def compute_daily_disruption(flights: DataFrame) -> DataFrame:
    """Compare each airport's daily cancellations with those of the previous four weeks.

    A day is flagged as disrupted if it has at least ``DISRUPTED_MIN_CANCELLATIONS`` cancellations
    and its cancellation rate is at least ``DISRUPTED_RATE_FACTOR`` times the prior rate.
    """
    daily_window = Window.partitionBy("icao").orderBy(unix_date("flight_day"))
    lookback_window = daily_window.rangeBetween(-LOOKBACK_DAYS, -1)
    # Compare rates by cross-multiplying; cast to decimal so the products cannot overflow.
    cancelled, flight_count = (
        col(name).cast("decimal(18,0)") for name in ("cancelled", "flights")
    )
    is_disrupted = (
        (cancelled >= DISRUPTED_MIN_CANCELLATIONS)
        & (col("prior_flights") > 0)
        & (
            cancelled * col("prior_flights")
            >= flight_count * col("prior_cancelled") * DISRUPTED_RATE_FACTOR
        )
    )
    return (
        departures(flights, SCHEDULED_DEPARTURE)
        .groupBy("icao", to_date(SCHEDULED_DEPARTURE).alias("flight_day"))
        .agg(count("*").alias("flights"), count_if(is_cancelled()).alias("cancelled"))
        .withColumns(
            {
                f"prior_{name}": coalesce(F.sum(name).over(lookback_window), lit(0))
                for name in ("flights", "cancelled")
            }
        )
        .withColumn("disrupted", is_disrupted)
    )


def airport_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's monthly market concentration and changes in its leading airline."""
    return compute_monthly_concentration(
        read_flights(spark, data_dir, ACTUAL_DEPARTURE)
    )


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's busiest rolling 60-minute window of arrivals and departures."""
    return find_peak_window(read_flights(spark, data_dir, *ACTUAL_TIMES))


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when an airport's cancellation rate far exceeds that of the prior four weeks."""
    return compute_daily_disruption(read_flights(spark, data_dir, SCHEDULED_DEPARTURE))
