"""Top-down forecast of daily departures per airport for the coming weeks.

Most airports have too little traffic to estimate their own seasonality. Weekly network traffic is
therefore forecast first, from its recent level and the same weeks of the previous year, and then
allocated by each airport's recent share of traffic on each weekday.
"""

import datetime as dt
from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
)

from airledger.columns import ACTUAL_DEPARTURE
from airledger.plans.inputs import read_flights
from airledger.plans.traffic.airports import departures
from airledger.workspace import checkpoint

HORIZON_WEEKS = 4
RECENT_WEEKS = 4
YEAR_WEEKS = 52
# Exponential decay for airport shares: each week's weight relative to the following week.
WEEKLY_DECAY = 0.7
# Shrinks the seasonal factor toward 1. At this many weekly departures, the effect is halved.
SEASON_PRIOR = 50
# Seasonal changes beyond this factor are treated as missing or excess feed data and ignored.
MAX_SEASON_FACTOR = 1.5


def _forecast_network_departures(weekly_totals: Mapping[int, int], week: int) -> float:
    """Forecast total departures for a future week; week -1 is the last observed week."""

    def weekly_mean(first_week: int, num_weeks: int) -> float:
        return fmean(
            weekly_totals.get(w, 0) for w in range(first_week, first_week + num_weeks)
        )

    last_year_target = weekly_mean(week - YEAR_WEEKS - 1, 3)
    last_year_base = weekly_mean(-YEAR_WEEKS - RECENT_WEEKS, RECENT_WEEKS)
    season_factor = (last_year_target + SEASON_PRIOR) / (last_year_base + SEASON_PRIOR)
    is_plausible = (
        last_year_base and 1 / MAX_SEASON_FACTOR < season_factor < MAX_SEASON_FACTOR
    )
    return weekly_mean(-RECENT_WEEKS, RECENT_WEEKS) * (
        season_factor if is_plausible else 1
    )


def forecast_departures(flights: DataFrame, start: dt.date) -> DataFrame:
    """Forecast four weeks of daily departures from ``start`` for each airport seen before it.

    Each row has the ``forecast``, the actual ``departures`` and a ``baseline``: the mean for that
    weekday over the last four weeks.
    """
    day = col("day")
    week = col("week")
    count = col("count")
    calendar_columns = {
        "week": floor(day / 7).cast("int"),
        "weekday": pmod(day, lit(7)),
    }
    daily_counts = checkpoint(
        departures(flights)
        .groupBy("icao", datediff(ACTUAL_DEPARTURE, lit(start)).alias("day"))
        .count()
    )
    history = daily_counts.filter(day < 0).withColumns(calendar_columns)
    weekly_totals = dict(history.groupBy("week").sum("count").collect())
    weighted_total = (
        sum(total * WEEKLY_DECAY**-w for w, total in weekly_totals.items()) or 1.0
    )
    network_forecast = lit(
        [_forecast_network_departures(weekly_totals, w) for w in range(HORIZON_WEEKS)]
    )
    weekday_stats = history.groupBy("icao", "weekday").agg(
        (F.sum(when(week >= -RECENT_WEEKS, count)) / RECENT_WEEKS).alias("baseline"),
        (F.sum(count * F.pow(WEEKLY_DECAY, -week)) / weighted_total).alias("share"),
    )
    forecast_days = explode(sequence(lit(0), lit(7 * HORIZON_WEEKS - 1)))
    return (
        history.select("icao")
        .distinct()
        .withColumn("day", forecast_days)
        .withColumns(calendar_columns)
        .join(weekday_stats, ["icao", "weekday"], "left")
        .join(
            daily_counts.filter(day.between(0, 7 * HORIZON_WEEKS - 1)),
            ["icao", "day"],
            "left",
        )
        .fillna(0, ["count", "baseline", "share"])
        .select(
            "icao",
            date_add(lit(start), day).alias("flight_day"),
            count.alias("departures"),
            "baseline",
            (col("share") * network_forecast[week]).alias("forecast"),
        )
    )


def airport_traffic_forecast(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2022, 3, 1)
) -> DataFrame:
    """Forecast four weeks of daily departures for each airport from its history."""
    return forecast_departures(read_flights(spark, data_dir, ACTUAL_DEPARTURE), start)
