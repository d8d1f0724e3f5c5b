"""Root causes of delays and their propagation along aircraft rotations.

A rotation is the flown legs of one aircraft in scheduled order. If no aircraft is recorded, legs
are grouped by flight number instead.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    first,
    isnotnull,
    least,
    lit,
    regexp_replace,
    row_number,
    upper,
    when,
    xxhash64,
)

from airledger.columns import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    ACTUAL_TIMES,
    AIRLINE,
    DELIVERY_ORDER,
    DESTINATION,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    ORIGIN,
    REASON,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    TIMES,
)
from airledger.functions.text import empty_to_null, is_cancelled, all_non_empty
from airledger.functions.times import seconds_between
from airledger.operators.keys import latest_per_key
from airledger.operators.sequences import Sequences
from airledger.operators.skew import hot_key_condition
from airledger.plans.inputs import read_flights
from airledger.plans.traffic.airlines import ON_TIME_THRESHOLD_S
from airledger.plans.traffic.schedule import LEG_ORDER, SERVICE_KEY, is_scheduled
from airledger.sources.tables import read_table
from airledger.workspace import materialize

MIN_TURNAROUND_S = 20 * 60

_ROTATION = Sequences([AIRLINE, "aircraft"], [*LEG_ORDER, FLIGHT_NUMBER])


def _with_delays(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add ``aircraft`` and delays to scheduled flight records; ``delay_s`` is null if cancelled."""
    registration = empty_to_null(
        upper(regexp_replace("registration", "[^A-Za-z0-9]", ""))
    )
    delay = when(
        ~is_cancelled(), seconds_between(SCHEDULED_DEPARTURE, ACTUAL_DEPARTURE)
    )
    scheduled = flights.filter(
        all_non_empty(*SERVICE_KEY, ORIGIN) & isnotnull(SCHEDULED_DEPARTURE)
    )
    return scheduled.join(aircraft, "record_id", "left").select(
        *DELIVERY_ORDER,
        *SERVICE_KEY,
        *LEG_ORDER,
        *ACTUAL_TIMES,
        REASON,
        coalesce(registration, concat(lit("flight "), FLIGHT_NUMBER)).alias("aircraft"),
        delay.alias("delay_s"),
        seconds_between(SCHEDULED_ARRIVAL, ACTUAL_ARRIVAL).alias("arrival_delay_s"),
    )


def _trace_root_delays(legs: DataFrame) -> DataFrame:
    is_late = col("delay_s") > ON_TIME_THRESHOLD_S
    prev_arrival = col(f"previous.{ACTUAL_ARRIVAL}")
    turnaround_delay = (
        seconds_between(SCHEDULED_DEPARTURE, prev_arrival) + MIN_TURNAROUND_S
    )
    explained_delay = least("delay_s", "previous.arrival_delay_s", turnaround_delay)
    same_airport = col(f"previous.{DESTINATION}") == col(ORIGIN)
    has_inbound = same_airport & (prev_arrival <= col(ACTUAL_DEPARTURE))
    inherited_delay = when(
        is_late & has_inbound & (explained_delay > 0), explained_delay
    ).otherwise(0)
    legs = _ROTATION.with_previous(
        legs, [DESTINATION, ACTUAL_ARRIVAL, "arrival_delay_s"]
    )
    legs = _ROTATION.with_running_count(legs, inherited_delay == 0, "chain")
    keys = [*_ROTATION.keys, "chain"]
    chain_window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(
        SCHEDULED_DEPARTURE
    )
    return legs.select(
        "record_id",
        *SERVICE_KEY,
        col(ORIGIN).alias("icao"),
        SCHEDULED_DEPARTURE,
        "delay_s",
        inherited_delay.alias("inherited_s"),
        (row_number().over(chain_window) - 1).alias("hops"),
        first("record_id").over(chain_window).alias("root_record_id"),
        first(ORIGIN).over(chain_window).alias("root_icao"),
        first(REASON).over(chain_window).alias("root_reason"),
    ).filter(is_late)


def trace_delays(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return every late departure with the flight and airport where its delay originated.

    A departure inherits delay if its aircraft arrived too late to turn around in time. ``hops``
    counts the legs back to the root (0 for a primary delay), and ``inherited_s`` is the part of
    the delay attributable to the late arrival. Only the latest record of each flight is used.
    """
    latest = latest_per_key(_with_delays(flights, aircraft), FLIGHT_KEY, DELIVERY_ORDER)
    legs = materialize(latest.filter(is_scheduled() & isnotnull("delay_s")))
    return _ROTATION.apply(
        legs, _trace_root_delays, hot_key_condition(legs, _ROTATION.keys)
    )


def delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late departures back to the flight and airport where the delay originated."""
    aircraft = read_table(spark, data_dir, "flight_aircraft")
    return trace_delays(read_flights(spark, data_dir, *TIMES), aircraft)
