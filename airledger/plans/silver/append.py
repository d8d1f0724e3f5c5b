"""Full and incremental loads of raw records into the silver flights table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airledger.operators.joins import (
    fits_broadcast,
    join_stored_dimension,
    filter_by_keys,
)
from airledger.operators.skew import rows_per_task, spread
from airledger.plans.silver.table import (
    FLIGHTS,
    to_silver,
    flight_partition_label,
    open_flights,
    get_affected_partitions,
)
from airledger.sources.loaded_files import mark_files_loaded, read_loaded_files
from airledger.sources.snapshot import Snapshot
from airledger.workspace import ScratchSpace

LOADED_STATUS = "done"


def get_completed_files(load_log: DataFrame) -> DataFrame:
    """Return the files with at least one successful load, even if a later attempt failed."""
    return (
        load_log.filter(col("status") == LOADED_STATUS).select("source_file").distinct()
    )


def filter_unloaded_records(records: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return the records from files that have not been loaded, regardless of age.

    Nearly all files are already loaded; for those, only the ``source_file`` column is read.
    """
    source_files = records.select("source_file").distinct()
    pending_files = source_files.join(loaded_files, "source_file", "left_anti")
    return filter_by_keys(records, pending_files, "source_file")


def load_records(
    records: DataFrame, folder: str, load_log: DataFrame | None = None
) -> None:
    """Overwrite the table from raw records, limited to completed files if ``load_log`` is given."""
    tables = open_flights(records.sparkSession, folder)
    tables.clear()
    if load_log is not None:
        records = filter_by_keys(records, get_completed_files(load_log), "source_file")
    written = tables.append(FLIGHTS, to_silver(records), flight_partition_label())
    mark_files_loaded(
        tables, written if load_log is None else get_completed_files(load_log)
    )
    tables.commit()


def _exclude_stored_files(
    incoming: DataFrame,
    incoming_count: int,
    stored_ids: DataFrame,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Drop fully loaded files from a large batch; return the rest and its already stored IDs.

    Only IDs and file names are shuffled to find those files. Partially loaded files are rare, so
    the remaining IDs can usually be removed with a broadcast anti join, avoiding a sort.
    """
    incoming_ids = incoming.select("record_id", "source_file")
    # Set parallelism on the right side: Spark pushes a semi join below a shuffle of its left side.
    repartitioned_ids = spread(
        stored_ids, ["record_id"], max(incoming_count, stored_ids.count())
    )
    matched_ids = scratch.save(
        incoming_ids.join(repartitioned_ids.hint("merge"), "record_id", "left_semi")
    )
    incoming_per_file, matched_per_file = (
        df.groupBy("source_file").count() for df in (incoming_ids, matched_ids)
    )
    fully_loaded_files = scratch.save(
        incoming_per_file.join(matched_per_file, ["source_file", "count"]).select(
            "source_file"
        )
    )

    pending = join_stored_dimension(
        incoming, fully_loaded_files, ["source_file"], "left_anti"
    )
    partial_file_matches = join_stored_dimension(
        matched_ids, fully_loaded_files, ["source_file"], "left_anti"
    )
    duplicate_ids = scratch.save(partial_file_matches.select("record_id"))
    return (
        pending
        if fits_broadcast(duplicate_ids)
        else spread(pending, ["record_id"], incoming_count)
    ), duplicate_ids


def stage_missing_records(tables: Snapshot, records: DataFrame) -> DataFrame:
    """Stage the raw records whose ``record_id`` is not in the table, and return the written rows.

    A month reload may already have loaded part of a file. Only the IDs in the affected months
    are read, and no existing data is rewritten.
    """
    with ScratchSpace(records.sparkSession) as scratch:
        incoming = scratch.save(to_silver(records))
        stored_ids = tables.read(
            FLIGHTS,
            "record_id long",
            get_affected_partitions(tables, FLIGHTS, incoming),
        )
        if (incoming_count := incoming.count()) > rows_per_task(incoming):
            pending, duplicate_ids = _exclude_stored_files(
                incoming, incoming_count, stored_ids, scratch
            )
        else:
            pending, incoming_ids = incoming, incoming.select("record_id")
            duplicate_ids = scratch.save(
                join_stored_dimension(
                    stored_ids, incoming_ids, ["record_id"], "left_semi"
                )
            )
        new_records = join_stored_dimension(
            pending, duplicate_ids, ["record_id"], "left_anti"
        )
        mark_files_loaded(tables, incoming)
        return tables.append(FLIGHTS, new_records, flight_partition_label())


def append_missing_records(records: DataFrame, folder: str) -> DataFrame:
    """Append the raw records that are not yet in the table, and return the written rows.

    The records and their loaded-file entries are committed atomically, so a run interrupted at
    any point is safe to retry.
    """
    tables = open_flights(records.sparkSession, folder)
    appended = stage_missing_records(tables, records)
    tables.commit()
    return appended


def append_new_files(records: DataFrame, folder: str) -> DataFrame:
    """Like :func:`append_missing_records`, but skip files already marked as loaded."""
    loaded_files = read_loaded_files(open_flights(records.sparkSession, folder))
    return append_missing_records(
        filter_unloaded_records(records, loaded_files), folder
    )
