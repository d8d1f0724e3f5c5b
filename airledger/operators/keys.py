"""Key-based operations: distinct keys, deduplication, upserts and top-N per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    first,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from airledger.operators.skew import count_rows_per_bucket, hot_key_condition, spread


def distinct_keys(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return the distinct non-empty values across ``columns`` in a single scan."""
    return (
        df.select(explode(array(*columns)).alias(key)).filter(col(key) != "").distinct()
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows like ``distinct``, optimized for mostly unique data.

    Map-side deduplication would make each task hold its entire input for little benefit, so it
    is applied only to heavily duplicated rows.
    """
    bucket_counts = count_rows_per_bucket(df, df.columns)
    is_hot = hot_key_condition(df, df.columns, bucket_counts)
    regular_rows = df if is_hot is None else df.filter(~is_hot)
    deduplicated = spread(regular_rows, df.columns, bucket_counts.total()).distinct()
    return (
        deduplicated
        if is_hot is None
        else deduplicated.unionByName(df.filter(is_hot).distinct())
    )


def merge_counts(
    existing: DataFrame, incoming: DataFrame, *count_cols: str
) -> DataFrame:
    """Union two tables and sum ``count_cols``, grouping by all other columns."""
    keys = incoming.drop(*count_cols).columns
    return (
        existing.unionByName(incoming)
        .groupBy(keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def with_sort_hash(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash of the grouping keys to speed up sort-based aggregation.

    Spark sorts to aggregate structs, comparing a prefix of the first key before full rows.
    A leading hash resolves nearly every comparison on the prefix without changing the groups.
    """
    return [xxhash64(*keys).alias("_hash"), *keys]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Partial aggregation reduces each key to one row per task before the shuffle. If set,
    ``count_as`` names an extra column holding the key's input row count.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*with_sort_hash(keys)).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row"),
        count("*").alias("_rows"),
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return latest.select(
        *columns, *([col("_rows").alias(count_as)] if count_as else [])
    )


def merge_latest(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` (one row per key), keeping the latest row per key.

    ``is_new`` flags rows taken from ``incoming``, and ``replaced`` holds the existing row that
    each one superseded, if any. Existing rows win ties, so a replayed row is not flagged as new.
    """
    row = struct(*existing.columns)
    combined = existing.withColumn("_stored", lit(True)).unionByName(
        incoming.withColumn("_stored", lit(False))
    )
    merged = combined.groupBy(*with_sort_hash(keys)).agg(
        max_by(struct(row.alias("row"), "_stored"), struct(*order_by, "_stored")).alias(
            "_won"
        ),
        first(when(col("_stored"), row), ignorenulls=True).alias("_before"),
    )
    is_new = ~col("_won._stored")
    return merged.select(
        "_won.row.*",
        is_new.alias("is_new"),
        when(is_new, col("_before")).alias("replaced"),
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int = 1,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group. ``order_by`` must break all ties.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    rank_col = rank_as or "_rank"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit).drop("_rank")
