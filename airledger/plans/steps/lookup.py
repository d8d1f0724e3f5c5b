"""Lookup steps: extract the codes to request and parse the service responses."""

from pyspark.sql import DataFrame, SparkSession

from airledger.columns import CODES, ORIGIN
from airledger.operators.keys import distinct_keys
from airledger.plans.inputs import read_flights
from airledger.plans.lookup.airports import (
    get_airport_codes,
    filter_found_airports,
    parse_responses,
    look_up_airports,
    read_recorded_service,
)
from airledger.sources.tables import read_table


def distinct_one_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct origin airport codes."""
    return distinct_keys(read_flights(spark, data_dir), [ORIGIN], "code")


def distinct_keys_across_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct codes across the airline, origin and destination columns."""
    return distinct_keys(read_flights(spark, data_dir), CODES, "code")


def rows_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all recorded responses, including outdated ones, for airport codes used by flights."""
    responses = read_table(spark, data_dir, "airport_responses")
    codes = get_airport_codes(read_flights(spark, data_dir))
    return parse_responses(responses.join(codes, "icao", "left_semi")).drop("body")


def lookup_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports that a full lookup would store, without writing or logging anything."""
    codes = get_airport_codes(read_flights(spark, data_dir))
    return filter_found_airports(
        look_up_airports(codes, read_recorded_service(spark, data_dir))
    ).drop("body")
