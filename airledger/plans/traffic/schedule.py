"""Multi-leg journeys and airport connections derived from the flight schedule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from airledger.columns import (
    AIRLINE,
    DESTINATION,
    FLIGHT_NUMBER,
    ORIGIN,
    ROUTE,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    SCHEDULED_TIMES,
)
from airledger.functions.text import all_non_empty
from airledger.functions.times import seconds_between
from airledger.operators.keys import with_sort_hash
from airledger.operators.sequences import Sequences
from airledger.operators.skew import hot_key_condition, spread
from airledger.operators.time_spans import (
    IS_COPY_COLUMN,
    PERIOD_COLUMN,
    assign_periods,
    sum_ahead,
)
from airledger.plans.inputs import read_flights

SERVICE_KEY = (AIRLINE, FLIGHT_NUMBER)
LEG_ORDER = (SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL, *ROUTE)
SERVICE_LEG_SEQUENCES = Sequences(SERVICE_KEY, LEG_ORDER)

MIN_CONNECTION_S = 30 * 60
MAX_CONNECTION_S = 180 * 60
MAX_STOPOVER_S = 180 * 60
_CONNECTION_PERIOD_S = 12 * 3600


def is_scheduled() -> Column:
    """Check that a record has both airports and a scheduled arrival after its departure."""
    return all_non_empty(*ROUTE) & (col(SCHEDULED_ARRIVAL) > col(SCHEDULED_DEPARTURE))


def get_scheduled_legs(flights: DataFrame) -> DataFrame:
    """Return the scheduled legs, whether flown or not, without deduplicating."""
    return flights.filter(all_non_empty(*SERVICE_KEY) & is_scheduled()).select(
        *SERVICE_KEY, *LEG_ORDER
    )


def continues_previous_leg(max_stopover_s: int = MAX_STOPOVER_S) -> Column:
    """Check if a leg departs the ``previous`` destination within ``max_stopover_s``. Never null."""
    stopover = seconds_between(f"previous.{SCHEDULED_ARRIVAL}", SCHEDULED_DEPARTURE)
    same_airport = col(ORIGIN) == col(f"previous.{DESTINATION}")
    return coalesce(same_airport & stopover.between(0, max_stopover_s), lit(False))


def _chain_legs(legs: DataFrame) -> DataFrame:
    legs = SERVICE_LEG_SEQUENCES.with_previous(legs, [DESTINATION, SCHEDULED_ARRIVAL])
    legs = SERVICE_LEG_SEQUENCES.with_running_count(
        legs, ~continues_previous_leg(), "journey_no"
    )
    sorted_legs = sort_array(collect_list(struct(SCHEDULED_DEPARTURE, *ROUTE)))
    return (
        legs.groupBy(*with_sort_hash([*SERVICE_KEY, "journey_no"]))
        .agg(
            count("*").alias("legs"),
            concat_ws("-", sorted_legs[0][ORIGIN], sorted_legs[DESTINATION]).alias(
                "stops"
            ),
            F.min(SCHEDULED_DEPARTURE).alias("starts_at"),
            F.max(SCHEDULED_ARRIVAL).alias("ends_at"),
        )
        .drop("_hash")
    )


def build_journeys(flights: DataFrame) -> DataFrame:
    """Group consecutive legs of each flight number into journeys and list their stops."""
    is_hot_key = hot_key_condition(
        flights.filter(all_non_empty(*SERVICE_KEY)), SERVICE_KEY
    )
    return SERVICE_LEG_SEQUENCES.apply(
        get_scheduled_legs(flights), _chain_legs, is_hot_key, DataFrame.distinct
    )


def _build_airport_events(legs: DataFrame, max_legs: int) -> DataFrame:
    """Count ``arriving`` and ``leaving`` legs per airport, second, airline and other airport.

    Events are bucketed into periods and co-located by period and airport in a single shuffle.
    """

    def build_event(airport_col: str, other_airport_col: str, time_col: str) -> Column:
        return struct(
            col(airport_col).alias("icao"),
            col(other_airport_col).alias("other_end"),
            unix_seconds(time_col).alias("second"),
            lit(airport_col == ORIGIN).alias("leaves"),
        )

    leg_events = array(
        build_event(ORIGIN, DESTINATION, SCHEDULED_DEPARTURE),
        build_event(DESTINATION, ORIGIN, SCHEDULED_ARRIVAL),
    )
    events = legs.select(AIRLINE, inline(leg_events))
    bucketed_events = assign_periods(
        events, "second", _CONNECTION_PERIOD_S, MAX_CONNECTION_S
    )
    return (
        spread(bucketed_events, [PERIOD_COLUMN, "icao"], 2 * max_legs)
        .groupBy(PERIOD_COLUMN, IS_COPY_COLUMN, "icao", "second", AIRLINE, "other_end")
        .agg(
            count_if("leaves").alias("leaving"),
            count_if(~col("leaves")).alias("arriving"),
        )
    )


def count_daily_connections(flights: DataFrame) -> DataFrame:
    """Count the onward connections available to arriving legs per airport and day.

    Arrival-departure pairs grow quadratically with hub traffic, so they are never materialized.
    For each arrival, count the departures in its connection window, minus those back to its origin.
    """
    legs = (
        get_scheduled_legs(flights).filter(col(ORIGIN) != col(DESTINATION)).distinct()
    )

    def count_onward(*match_keys: str) -> Column:
        all_departures, return_departures = (
            sum_ahead(
                "leaving", ["icao", *keys], "second", MIN_CONNECTION_S, MAX_CONNECTION_S
            )
            for keys in (match_keys, (*match_keys, "other_end"))
        )
        return all_departures - return_departures

    arriving = col("arriving")
    return (
        _build_airport_events(legs, flights.count())
        .withColumns({"onward": count_onward(), "own_onward": count_onward(AIRLINE)})
        .filter(~col(IS_COPY_COLUMN) & (arriving > 0))
        .groupBy("icao", to_date(timestamp_seconds("second")).alias("arrival_day"))
        .agg(
            F.sum(arriving).alias("arrivals"),
            F.sum(arriving * col("onward")).alias("connections"),
            F.sum(arriving * col("own_onward")).alias("same_airline"),
            F.sum(when(col("onward") > 0, arriving).otherwise(0)).alias(
                "connected_arrivals"
            ),
        )
    )


def multi_leg_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journeys and their stops, built from consecutive legs that share a flight number."""
    return build_journeys(read_flights(spark, data_dir, *SCHEDULED_TIMES))


def airport_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hub connectivity as the number of onward connections per airport and day."""
    return count_daily_connections(read_flights(spark, data_dir, *SCHEDULED_TIMES))
