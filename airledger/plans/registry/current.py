"""Current state of the airline registry.

Exports overlap, so a company is listed many times. Joining the raw listings to flights would
duplicate flight rows, so every job first deduplicates to one row per airline code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, isnotnull

from airledger.columns import (
    CODE_PAIR,
    DECISION_DATE,
    EXPORT_ORDER,
    LEGAL_NAME,
    LICENCE_END,
)
from airledger.operators.cleaning import split_pair, parse_date_columns
from airledger.operators.keys import latest_per_key, top_per_group
from airledger.sources.tables import read_table


def filter_listings_with_code(registry: DataFrame, *columns: str) -> DataFrame:
    """Select ``icao``, ``columns`` and the export order from listings with an airline code."""
    listings = split_pair(registry, CODE_PAIR, "icao", "iata").filter(isnotnull("icao"))
    return listings.select("icao", *columns, *EXPORT_ORDER)


def get_latest_listings(
    registry: DataFrame, *columns: str, count_as: str | None = None
) -> DataFrame:
    """Return ``columns`` from the latest exported listing for each airline code (``icao``)."""
    listings = filter_listings_with_code(registry, *columns)
    return latest_per_key(listings, ["icao"], EXPORT_ORDER, count_as).drop(
        *EXPORT_ORDER
    )


def get_latest_airline_names(airlines: DataFrame) -> DataFrame:
    """Return the latest legal name for each airline code in the silver airlines table.

    File names sort by export time. If the latest file lists a code under several names, the name
    that sorts first is used.
    """
    listings = airlines.filter(isnotnull("icao"))
    order_by = [desc("source_file"), asc_nulls_last(LEGAL_NAME)]
    return top_per_group(listings, ["icao"], order_by).select("icao", LEGAL_NAME)


def airlines_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing and the listing count for each airline code."""
    registry = read_table(spark, data_dir, "airlines_raw")
    columns = ("iata", LEGAL_NAME, "cnpj", DECISION_DATE, LICENCE_END, "source_file")
    return parse_date_columns(
        get_latest_listings(registry, *columns, count_as="listings"), [DECISION_DATE]
    )
