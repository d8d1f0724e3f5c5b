"""Late-arriving corrections: upsert flights so that the latest record per flight key is kept.

A record with an incomplete flight key cannot be matched and is treated as a standalone flight.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_set,
    desc,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from airledger.columns import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    AIRLINE,
    DELIVERY_ORDER,
    FLIGHT_FIELDS,
    FLIGHT_KEY,
    FLIGHT_MONTH,
    FLIGHT_NUMBER,
    FLIGHT_STATUS,
    ORIGIN,
    ROUTE,
    SCHEDULED_DEPARTURE,
)
from airledger.functions.text import all_non_empty
from airledger.functions.times import in_year
from airledger.operators.joins import join_stored_dimension
from airledger.operators.keys import latest_per_key
from airledger.operators.sequences import Sequences
from airledger.operators.skew import (
    count_rows_per_bucket,
    hot_key_condition,
    key_bucket,
    rows_per_task,
    scan_partitions_for_rows,
    spread,
)
from airledger.plans.silver.flights import FILE_COLUMNS
from airledger.plans.silver.table import (
    FLIGHTS,
    INVALID_SCHEDULE_SUFFIX,
    to_silver,
    flight_partition_label,
    open_flights,
    read_silver_flights,
    get_stored_schema,
    get_affected_partitions,
)
from airledger.sources.loaded_files import mark_files_loaded
from airledger.sources.snapshot import Snapshot, folder_key, input_folder_key
from airledger.sources.tables import read_table
from airledger.workspace import ScratchSpace, resolve_job_folder

CORRECTABLE_FIELDS = tuple(name for name in FLIGHT_FIELDS if name not in FLIGHT_KEY)
FLIGHT_RECORD_SEQUENCES = Sequences(FLIGHT_KEY, DELIVERY_ORDER)

# Uniquely identifies a flight. The timestamp comes first so each range partition spans few months.
_MERGE_KEY = (
    SCHEDULED_DEPARTURE,
    AIRLINE,
    FLIGHT_NUMBER,
    ORIGIN,
    "invalid_schedule",
    "alone",
)


def _standalone_record_id() -> Column:
    """Return ``record_id`` for silver rows with an incomplete flight key, otherwise null."""
    has_schedule = isnotnull(SCHEDULED_DEPARTURE) | isnotnull("invalid_schedule")
    has_complete_key = all_non_empty(AIRLINE, FLIGHT_NUMBER, ORIGIN) & has_schedule
    return when(has_complete_key, None).otherwise(col("record_id"))


def with_flight_key(df: DataFrame) -> DataFrame:
    """Add the ``flight`` key and the ``recency`` ordering column to silver rows."""
    flight_key = struct(
        *FLIGHT_KEY, "invalid_schedule", _standalone_record_id().alias("alone")
    )
    return df.withColumns({"flight": flight_key, "recency": struct(*DELIVERY_ORDER)})


def _to_merge_candidates(df: DataFrame, folder: Column) -> DataFrame:
    """Add the derived merge key column and the source ``folder`` (null for incoming rows)."""
    return df.withColumns({"alone": _standalone_record_id(), "folder": folder})


def _summarize_batch(
    df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, Counter[int]]:
    """Compute the statistics needed to plan a merge of silver rows, in a single scan.

    Returns the batch metadata (the months in each file and whether they have invalid schedules)
    and the row count per merge key bucket.
    """
    metadata_cols = [
        *(name for name in FILE_COLUMNS if name in df.columns),
        FLIGHT_MONTH,
        "is_invalid",
    ]
    derived_cols = {
        "is_invalid": isnotnull("invalid_schedule"),
        "bucket": key_bucket(df, _MERGE_KEY),
    }
    bucketed = df.withColumn("alone", _standalone_record_id()).withColumns(derived_cols)
    counts = bucketed.groupingSets(
        [metadata_cols, ["bucket"]], *metadata_cols, "bucket"
    ).count()
    summary = counts.coalesce(df.sparkSession.sparkContext.defaultParallelism).persist()
    scratch.callback(summary.unpersist)
    bucket_counts = summary.filter(isnotnull("bucket")).select("bucket", "count")
    return summary.filter(isnull("bucket")).select(metadata_cols), Counter(
        dict(bucket_counts.collect())
    )


def _find_candidate_folders(
    tables: Snapshot, table: str, batch_metadata: DataFrame
) -> list[str]:
    """Return the folders that may contain records matching a flight in the batch."""
    partitions = get_affected_partitions(tables, table, batch_metadata)
    invalid_partitions = [
        label
        for label in tables.parts(table)
        if label.endswith(INVALID_SCHEDULE_SUFFIX)
    ]
    if invalid_partitions and not batch_metadata.filter("is_invalid").isEmpty():
        partitions += invalid_partitions
    return tables.folders(table, partitions)


def _find_source_folders(existing: DataFrame, folders: list[str]) -> list[str]:
    """Return the subset of ``folders`` that the given existing rows were read from."""
    folder_keys = {row.folder for row in existing.select("folder").distinct().collect()}
    return [folder for folder in folders if folder_key(folder) in folder_keys]


def _resolve_regular_keys(candidates: DataFrame, row_count: int) -> DataFrame:
    is_new = isnull("folder")
    recency = struct(*DELIVERY_ORDER)
    recency_window = Window.partitionBy(*_MERGE_KEY).orderBy(
        *map(desc, [*DELIVERY_ORDER, "folder"])
    )
    flight_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_superseded = bool_or(is_new).over(flight_window) & (
        recency < first(recency).over(flight_window)
    )
    return (
        spread(candidates, _MERGE_KEY, row_count, in_ranges=True)
        .withColumns(
            {"beaten": is_superseded, "place": row_number().over(recency_window)}
        )
        .filter(~is_new | (col("place") == 1))
        .drop("place")
    )


def _resolve_hot_keys(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    is_new = isnull("folder")
    recency = struct(*DELIVERY_ORDER)
    latest_incoming = scratch.save(
        latest_per_key(candidates.filter(is_new), _MERGE_KEY, DELIVERY_ORDER)
    )
    combined = (
        candidates.filter(~is_new)
        .unionByName(latest_incoming)
        .withColumn("flight", struct(*_MERGE_KEY))
    )
    latest_version = F.max(struct(recency.alias("recency"), "folder")).alias("best")
    flight_stats = scratch.save(
        combined.groupBy("flight").agg(latest_version, bool_or(is_new).alias("has_new"))
    )
    is_superseded = col("has_new") & (recency < col("best.recency"))
    return (
        join_stored_dimension(combined, flight_stats, ["flight"])
        .filter(~is_new | isnull("best.folder"))
        .select(*candidates.columns, is_superseded.alias("beaten"))
    )


def _resolve_merge_candidates(
    candidates: DataFrame, bucket_counts: Counter[int], scratch: ScratchSpace
) -> DataFrame:
    """Return the incoming rows to insert and all existing rows, flagged ``beaten`` if superseded.

    An existing row takes precedence on a tie and can only be superseded if its flight has an
    incoming row. Regular keys are shuffled once and come out clustered by month; hot keys, which
    have too many records for one task, are resolved by aggregation.
    """
    is_hot_key = hot_key_condition(candidates, _MERGE_KEY, bucket_counts)
    row_count = bucket_counts.total()
    if is_hot_key is None:
        return _resolve_regular_keys(candidates, row_count)
    regular_rows = _resolve_regular_keys(candidates.filter(~is_hot_key), row_count)
    return regular_rows.unionByName(
        _resolve_hot_keys(candidates.filter(is_hot_key), scratch)
    )


def stage_upsert(
    tables: Snapshot,
    table: str,
    schema: StructType,
    updates: DataFrame,
    scratch: ScratchSpace,
    note_files: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Stage an upsert of silver rows, keeping only the latest record of each affected flight.

    Returns the inserted rows and the removed existing rows, the latter backed by ``scratch``.
    Only the affected months are read, and only folders with superseded rows are rewritten, using
    the full ``schema``; a batch of new flights is a plain append. With ``note_files``, the source
    files of all rows in ``updates`` are also staged as loaded.
    """

    def read_existing(folders: list[str]) -> DataFrame:
        return _to_merge_candidates(
            tables.read_folders(folders, schema), input_folder_key()
        )

    def stage_append(resolved: DataFrame, columns: list[str]) -> DataFrame:
        return tables.append(
            table, resolved.select(columns), flight_partition_label(), gather=False
        )

    batch_metadata, batch_counts = _summarize_batch(updates, scratch)
    if note_files:
        mark_files_loaded(tables, batch_metadata)
    batch = _to_merge_candidates(updates, lit(None).cast("string"))
    batch_size = batch_counts.total()
    folders = _find_candidate_folders(tables, table, batch_metadata)
    if folders and batch_size <= rows_per_task(updates):
        # A hash collision only costs an extra folder scan and does not affect the result.
        key_hash = xxhash64(*_MERGE_KEY).alias("flight")
        existing_keys = read_existing(folders).select(key_hash, "folder")
        batch_keys = broadcast(batch.select(key_hash))
        folders = _find_source_folders(
            existing_keys.join(batch_keys, "flight", "left_semi"), folders
        )
    if not folders:
        with scan_partitions_for_rows(updates, batch_size):
            return stage_append(
                _resolve_merge_candidates(batch, batch_counts, scratch), updates.columns
            ), updates.limit(0)

    existing = read_existing(folders)
    candidates = existing.unionByName(batch, allowMissingColumns=True)
    existing_counts = count_rows_per_bucket(existing, _MERGE_KEY)
    with scan_partitions_for_rows(updates, max(batch_size, existing_counts.total())):
        resolved = scratch.save(
            _resolve_merge_candidates(
                candidates, batch_counts + existing_counts, scratch
            )
        )
        removed = resolved.filter("beaten")
        if changed_folders := _find_source_folders(removed, folders):
            is_retained = col("folder").isin(
                list(map(folder_key, changed_folders))
            ) & ~col("beaten")
            tables.retire(table, changed_folders)
            stage_append(resolved.filter(is_retained), schema.names)
        inserted = stage_append(resolved.filter(isnull("folder")), updates.columns)
    return inserted, removed.select(updates.columns)


def upsert_flights(records: DataFrame, folder: str) -> None:
    """Upsert raw records into the silver flights table, keeping one record per affected flight.

    Batches may arrive out of order or be replayed: an older record never replaces a newer one.
    """
    tables = open_flights(records.sparkSession, folder)
    with ScratchSpace(records.sparkSession) as scratch:
        updates = to_silver(records)
        stage_upsert(
            tables,
            FLIGHTS,
            get_stored_schema(tables),
            updates,
            scratch,
            note_files=True,
        )
    tables.commit()


def _find_changed_fields(records: DataFrame) -> DataFrame:
    with_previous = FLIGHT_RECORD_SEQUENCES.with_previous(
        records, ["record_id", *CORRECTABLE_FIELDS]
    )
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col("previous.record_id").alias("previous_record_id"),
            col("previous")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in CORRECTABLE_FIELDS
    ]
    return (
        with_previous.filter(isnotnull("previous"))
        .select("record_id", inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def get_revisions(records: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive raw records of a flight."""
    keyed_records = records.filter(all_non_empty(*FLIGHT_KEY)).select(
        *DELIVERY_ORDER, *FLIGHT_FIELDS
    )
    return FLIGHT_RECORD_SEQUENCES.apply(
        keyed_records,
        _find_changed_fields,
        hot_key_condition(keyed_records, FLIGHT_KEY),
    )


def flights_upsert_latest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the raw records in yearly batches and return the latest record of each flight."""
    records = read_table(spark, data_dir, "flights_raw")
    folder = resolve_job_folder(spark, folder, "latest")
    years = sorted(records.agg(collect_set(F.year("received_at"))).first()[0])
    for batch in [records.filter(in_year("received_at", year)) for year in years] or [
        records
    ]:
        upsert_flights(batch, folder)
    return read_silver_flights(spark, folder).select(
        "record_id",
        AIRLINE,
        FLIGHT_NUMBER,
        *ROUTE,
        SCHEDULED_DEPARTURE,
        ACTUAL_DEPARTURE,
        ACTUAL_ARRIVAL,
        FLIGHT_STATUS,
    )


def flight_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level change feed of flight corrections."""
    return get_revisions(read_table(spark, data_dir, "flights_raw"))
