"""Stale airport detection, needed because the incremental lookup never refetches a found code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.columns import AIRPORT_TEXT_FIELDS
from airledger.plans.inputs import read_airports, read_flights
from airledger.plans.lookup.airports import (
    filter_found_airports,
    look_up_airports,
    read_recorded_service,
)
from airledger.plans.quality.codes import count_airport_mentions
from airledger.sources.airport_service import AirportService
from airledger.workspace import checkpoint


def find_stale_fields(
    flights: DataFrame, airports: DataFrame, service: AirportService
) -> DataFrame:
    """Return a row per stored text field that differs from the service, for airports in use.

    ``mentions`` counts the affected flight origins and destinations. Airports that the service
    does not find are not reported as stale.
    """

    def unpivot_fields(df: DataFrame, value_name: str, *id_columns: str) -> DataFrame:
        return df.unpivot(
            ["icao", *id_columns], list(AIRPORT_TEXT_FIELDS), "field_name", value_name
        )

    referenced = checkpoint(
        airports.join(count_airport_mentions(flights).toDF("icao", "mentions"), "icao")
    )
    fetched = checkpoint(filter_found_airports(look_up_airports(referenced, service)))
    return (
        unpivot_fields(referenced, "stored_value", "mentions")
        .join(unpivot_fields(fetched, "answered_value"), ["icao", "field_name"])
        .filter(~col("stored_value").eqNullSafe(col("answered_value")))
    )


def airport_table_drift(
    spark: SparkSession, data_dir: str, service: AirportService | None = None
) -> DataFrame:
    """Report stored airport fields that differ from the service, with the affected traffic."""
    flights = read_flights(spark, data_dir)
    airports = read_airports(spark, data_dir)
    return find_stale_fields(
        flights, airports, service or read_recorded_service(spark, data_dir)
    )
