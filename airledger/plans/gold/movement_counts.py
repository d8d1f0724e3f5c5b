"""Incrementally maintained movement counts per airport and airline code."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from airledger.columns import (
    AIRLINE,
    FLIGHT_STATUS,
    LINE_TYPE,
    REASON,
    SCHEDULED_ARRIVAL,
)
from airledger.functions.text import all_non_empty
from airledger.operators.keys import merge_counts
from airledger.plans.gold.movements import movements
from airledger.plans.silver.corrections import stage_upsert
from airledger.plans.silver.table import to_silver
from airledger.sources.snapshot import Snapshot
from airledger.sources.tables import read_table
from airledger.workspace import ScratchSpace, resolve_job_folder

_GROUP_KEYS = ("icao", AIRLINE)
_MEASURES = ("qtd_partida", "qtd_destino", "net_change")
_UNCOUNTED_FIELDS = ("source_file", LINE_TYPE, SCHEDULED_ARRIVAL, FLIGHT_STATUS, REASON)


def _compute_count_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return a delta per movement: +1 for added records and -1 for replaced records."""
    added = added.withColumn("sign", lit(1))
    retracted = removed.withColumn("sign", lit(-1))
    sign = col("sign").cast("long")
    is_departure = col("is_departure")
    return (
        movements(added.unionByName(retracted), AIRLINE, "sign")
        .filter(all_non_empty(*_GROUP_KEYS))
        .select(
            *_GROUP_KEYS,
            when(is_departure, sign).otherwise(0).alias("qtd_partida"),
            when(is_departure, 0).otherwise(sign).alias("qtd_destino"),
            sign.alias("net_change"),
        )
    )


def refresh_movement_counts(records: DataFrame, folder: str) -> DataFrame:
    """Apply a batch of raw records to the stored counts and return the updated counts.

    Only the latest record per flight is counted. Those records are committed together with the
    counts, so reprocessing a record is idempotent. ``net_change`` is this batch's change to
    the total.
    """
    snapshot = Snapshot(records.sparkSession, folder)
    batch = to_silver(records).drop(*_UNCOUNTED_FIELDS)
    with ScratchSpace(records.sparkSession) as scratch:
        added, removed = stage_upsert(
            snapshot, "counted_records", batch.schema, batch, scratch
        )
        deltas = _compute_count_deltas(added, removed)
        stored_counts = snapshot.read("movement_counts", deltas.schema).withColumn(
            "net_change", lit(0)
        )
        updated_counts = snapshot.replace(
            "movement_counts", merge_counts(stored_counts, deltas, *_MEASURES)
        )
    snapshot.commit()
    return updated_counts


def movements_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2021, 10, 1),
    folder: str | None = None,
) -> DataFrame:
    """Build counts from records received before ``cutoff``, then apply the rest incrementally."""
    records = read_table(spark, data_dir, "flights_raw")
    folder = resolve_job_folder(spark, folder, "movements")
    is_before_cutoff = col("received_at") < cutoff
    refresh_movement_counts(records.filter(is_before_cutoff), folder)
    return refresh_movement_counts(records.filter(~is_before_cutoff), folder)
