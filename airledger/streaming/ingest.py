"""Streaming ingestion of flights and airline registry records.

Checkpoints only avoid rereading old files; deduplication is done against the target table.
After a full load, the stream starts from a new checkpoint and picks up anything the load missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, pmod, struct

from airledger.columns import FLIGHT_FIELDS, TIMES
from airledger.functions.times import month_of, strict_time
from airledger.operators.joins import join_stored_dimension
from airledger.operators.keys import deduplicate_rows
from airledger.plans.silver.airlines import open_airlines, stage_registry_lines
from airledger.plans.silver.append import stage_missing_records
from airledger.plans.silver.evolution import stage_all_fields
from airledger.plans.silver.flights import stage_flight_lines
from airledger.plans.silver.table import open_flights, read_silver_flights
from airledger.session import bulk_file_listing
from airledger.sources.schemas import LANDING_SCHEMAS, build_schema
from airledger.sources.snapshot import Snapshot
from airledger.sources.text_files import stream_lines
from airledger.streaming.batches import (
    BATCH_LIMIT,
    BatchUpdate,
    apply_batches,
    read_landing_stream,
    run_stream,
)
from airledger.workspace import ScratchSpace, resolve_job_folder

_SOURCE_FIELDS = build_schema(FLIGHT_FIELDS)
_UNDATED_PARTITIONS = 16


def _run_stream_to_tables(
    stream: DataFrame,
    folder: str,
    open_tables: Callable[[SparkSession, str], Snapshot],
    stage_fn: BatchUpdate,
    source: str,
    every: str | None,
) -> None:
    def append_batch(batch_df: DataFrame, _: int) -> None:
        tables = open_tables(batch_df.sparkSession, folder)
        stage_fn(tables, batch_df)
        tables.commit()

    checkpoint_dir = f"{folder}/streams/{source}-{open_tables(stream.sparkSession, folder).generation}"
    with bulk_file_listing(stream.sparkSession):
        run_stream(stream.writeStream.foreachBatch(append_batch), checkpoint_dir, every)
    # Mark the load as complete even if there was no input.
    if not (tables := open_tables(stream.sparkSession, folder)).is_loaded():
        tables.commit()


def ingest_files(
    spark: SparkSession,
    landing: str,
    folder: str,
    every: str | None = None,
    all_fields: bool = False,
) -> DataFrame:
    """Append each JSON file in the landing folder to the silver flights table exactly once.

    ``all_fields`` enables schema evolution: each unknown field is added as a new column.
    """
    stage_fn = stage_all_fields if all_fields else stage_flight_lines
    lines = stream_lines(spark, landing, **BATCH_LIMIT)
    _run_stream_to_tables(lines, folder, open_flights, stage_fn, "files", every)
    return read_silver_flights(spark, folder)


def ingest_exports(
    spark: SparkSession, landing: str, folder: str, every: str | None = None
) -> None:
    """Append each registry file in the landing folder to the silver airlines table exactly once."""
    lines = stream_lines(spark, landing, **BATCH_LIMIT)
    _run_stream_to_tables(
        lines, folder, open_airlines, stage_registry_lines, "files", every
    )


def ingest_records(
    records: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append a stream of raw records to the silver flights table, deduplicated by ``record_id``."""
    _run_stream_to_tables(
        records, folder, open_flights, stage_missing_records, "records", every
    )
    return read_silver_flights(records.sparkSession, folder)


def _content_partition() -> Column:
    """Return the partition key: the month of the first valid timestamp, or else a hash bucket."""
    hash_bucket = concat(
        lit("undated-"), pmod(F.hash(*FLIGHT_FIELDS), lit(_UNDATED_PARTITIONS))
    )
    return coalesce(month_of(coalesce(*map(strict_time, TIMES))), hash_bucket)


def _filter_new_records(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    # Use a struct as the join key so that field comparisons are null-safe.
    join_key = struct(*FLIGHT_FIELDS).alias("content")
    matched_df = join_stored_dimension(
        existing_df.select(join_key),
        batch_df.select(join_key),
        ["content"],
        "left_semi",
    )
    return (
        batch_df.select(join_key)
        .join(matched_df, "content", "left_anti")
        .select("content.*")
    )


def _append_new_records(tables: Snapshot, records: DataFrame) -> None:
    batch_df = deduplicate_rows(records)
    partition_key = _content_partition()
    with ScratchSpace(records.sparkSession) as scratch:
        # Materialize only when comparing against existing rows, which rereads the batch.
        if tables.parts("flights"):
            batch_df = scratch.save(batch_df)
        if partitions := tables.touched_parts("flights", batch_df, partition_key):
            batch_df = _filter_new_records(
                batch_df, tables.read("flights", _SOURCE_FIELDS, partitions)
            )
        tables.append("flights", batch_df, partition_key)


def deduplicate_stream(
    records: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append raw records deduplicated on their flight fields, however late duplicates arrive."""
    tables = apply_batches(
        records.select(*FLIGHT_FIELDS), folder, _append_new_records, every
    )
    return tables.read("flights", _SOURCE_FIELDS)


def incremental_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally append each landing record to the silver flights table exactly once."""
    folder = resolve_job_folder(spark, folder, "records")
    flights = ingest_records(read_landing_stream(spark, data_dir), folder, every)
    return flights.select(LANDING_SCHEMAS["flights_raw"].names)


def stream_distinct_flights(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the flight stream so that redelivered records are written only once."""
    folder = resolve_job_folder(spark, folder, "distinct")
    return deduplicate_stream(read_landing_stream(spark, data_dir), folder, every)
