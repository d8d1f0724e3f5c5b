"""Compact the small files that appends and streaming writes create in the silver flights table."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    create_map,
    lit,
    pmod,
    when,
    xxhash64,
)

from airledger.columns import FLIGHT_MONTH
from airledger.operators.skew import shuffle_tasks
from airledger.plans.silver.table import (
    FLIGHTS,
    list_flight_folders,
    flight_partition_label,
    invalid_partition_label,
    get_month_partitions,
    open_flights,
    get_stored_schema,
)
from airledger.session import temporary_setting

RECORDS_PER_FILE = 1_000_000


def _find_months_to_compact(flights: DataFrame, records_per_file: int) -> list[Row]:
    """Return each ``month`` to compact, with counts of ``records`` and ``invalid`` schedules."""
    file_stats = flights.groupBy(
        col(FLIGHT_MONTH).alias("month"), "_metadata.file_path"
    ).agg(count("*").alias("held"), count("invalid_schedule").alias("invalid"))
    target_file_count = ceil(F.sum("held") / records_per_file)
    month_stats = file_stats.groupBy("month").agg(
        F.sum("held").alias("records"),
        F.sum("invalid").alias("invalid"),
        (
            (count("*") >= 2 * target_file_count) | (F.max("held") > records_per_file)
        ).alias("misses"),
    )
    return month_stats.filter("misses").drop("misses").collect()


def compact_flights(
    spark: SparkSession, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> list[str]:
    """Compact and return the months with an oversized file or at least twice the files needed.

    Records are unchanged, and a second run is a no-op. The old files stay active until all new
    files are written, and are then marked as superseded.
    """
    tables = open_flights(spark, folder).loaded()
    if not (folders := list_flight_folders(tables)):
        return []
    schema = get_stored_schema(tables)
    if not (
        month_stats := _find_months_to_compact(
            tables.read_folders(folders, schema), records_per_file
        )
    ):
        return []

    # A single-file month with invalid schedules must go in the partition that merges scan for them.
    mixed_months = [
        row.month
        for row in month_stats
        if row.invalid and row.records <= records_per_file
    ]
    partition_label = when(
        col(FLIGHT_MONTH).isin(mixed_months), invalid_partition_label()
    ).otherwise(flight_partition_label())
    # Each bucket may produce one undersized file, so buckets must not exceed the target file count.
    bucket_count_entries = [
        lit(item)
        for month, record_count, invalid_count in month_stats
        for label, partition_size in zip(
            get_month_partitions(month), (record_count - invalid_count, invalid_count)
        )
        for item in (label, max(1, partition_size // (2 * records_per_file)))
    ]
    bucket = pmod(
        xxhash64(*schema.names), create_map(*bucket_count_entries)[partition_label]
    )

    months = sorted(row.month for row in month_stats)
    old_folders = list_flight_folders(tables, months)
    rows = tables.read_folders(old_folders, schema)
    tables.retire(FLIGHTS, old_folders)
    with temporary_setting(
        spark, "spark.sql.files.maxRecordsPerFile", str(records_per_file)
    ):
        tables.append(
            FLIGHTS,
            rows.repartition(shuffle_tasks(rows), partition_label, bucket),
            partition_label,
            False,
        )
    tables.commit()
    return months
