"""I/O steps for Parquet tables, the status log and SQL views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from airledger.columns import CODE_PAIR, DECISION_DATE, LEGAL_NAME
from airledger.operators.cleaning import split_pair, parse_date_columns
from airledger.plans.inputs import read_airline_names
from airledger.sources.snapshot import overwrite_table
from airledger.sources.status_log import FOUND, append_rows, read_log
from airledger.sources.tables import publish_as_view, read_table
from airledger.workspace import resolve_job_folder


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flight records without transforming them."""
    return read_table(spark, data_dir, "flights_raw")


def write_parquet_overwrite(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table with all cleaned registry listings and return the written table."""
    listings = split_pair(
        read_table(spark, data_dir, "airlines_raw"), CODE_PAIR, "icao", "iata"
    )
    cleaned = parse_date_columns(listings, [DECISION_DATE])
    return overwrite_table(cleaned, resolve_job_folder(spark, folder, "listings"))


def append_status_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append all historical lookup statuses to the dated, semicolon-delimited log."""
    folder = resolve_job_folder(spark, folder, "status-log")
    append_rows(read_table(spark, data_dir, "lookup_log"), folder)
    return read_log(spark, folder)


def status_log_by_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the status log and count its total and ``FOUND`` lines per run date."""
    return (
        append_status_log(spark, data_dir)
        .groupBy("run_date")
        .agg(count("*").alias("lines"), count_if(col("status") == FOUND).alias("found"))
    )


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``nomes_companhias`` view and query it for the code count per airline name."""
    publish_as_view(read_airline_names(spark, data_dir), "nomes_companhias")
    return spark.sql(
        f"SELECT {LEGAL_NAME}, count(*) AS codes FROM nomes_companhias GROUP BY ALL"
    )
