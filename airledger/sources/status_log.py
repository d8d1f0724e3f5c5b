"""Lookup status log: one semicolon-delimited file per ``run_date=yyyy-MM-dd`` partition."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airledger.operators.skew import shuffle_tasks
from airledger.sources import filesystem
from airledger.sources.delimited import read_delimited, write_delimited_partitions
from airledger.sources.schemas import LANDING_SCHEMAS
from airledger.sources.tables import empty_table

# Valid status values.
FOUND = "ok"
NOT_FOUND = "n encontrado"

# A null code is written as an empty field and an empty string as a pair of quotes. The reader
# only distinguishes them if nullValue is set to something else, so use a Unicode noncharacter.
_READ_OPTIONS = {"multiLine": "true", "lineSep": "\n", "nullValue": "\uffff"}


def read_log(
    spark: SparkSession, folder: str, run_date: dt.date | None = None
) -> DataFrame:
    """Read ``icao``, ``status`` and ``run_date``, scanning only one partition if given a date."""
    schema = LANDING_SCHEMAS["lookup_log"]
    path = f"{folder}/run_date={run_date}" if run_date else folder
    if not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    return read_delimited(spark, path, schema, basePath=folder, **_READ_OPTIONS)


def _write_date_partitions(
    existing_df: DataFrame, new_df: DataFrame, folder: str
) -> None:
    """Rewrite each date's single file with the new rows, replacing it once fully written."""
    merged_df = existing_df.unionByName(new_df.select(existing_df.columns))
    partitioned_df = merged_df.repartition(shuffle_tasks(merged_df), "run_date")
    write_delimited_partitions(partitioned_df, folder, ["run_date"])


def append_run(results_df: DataFrame, folder: str, run_date: dt.date) -> None:
    """Append the ``icao`` and ``status`` results of one lookup run to its date partition.

    Codes already logged for that date keep their existing rows, so reruns are idempotent.
    """
    existing_df = read_log(results_df.sparkSession, folder, run_date)
    logged_codes = existing_df.selectExpr("icao AS logged")
    new_df = results_df.join(
        logged_codes, col("icao").eqNullSafe(col("logged")), "left_anti"
    )
    _write_date_partitions(
        existing_df, new_df.withColumn("run_date", lit(run_date)), folder
    )


def append_rows(df: DataFrame, folder: str) -> None:
    """Append rows to their ``run_date`` partitions without deduplicating."""
    run_dates = df.select("run_date").distinct()
    existing_df = read_log(df.sparkSession, folder).join(
        run_dates, "run_date", "left_semi"
    )
    _write_date_partitions(existing_df, df, folder)
