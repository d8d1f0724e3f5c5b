"""Data skew detection and partition sizing.

A key is hot if it alone accounts for half of an average task's rows. Rows are counted per hash
bucket instead of per key, so only a few counts per task are shuffled and collected, regardless of
key cardinality. Other keys in a hot bucket are also treated as hot, which adds a little overhead
but does not affect results.
"""

import math
from collections import Counter
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, pmod, xxhash64

from airledger.functions.constants import numeric_array_literal
from airledger.session import temporary_setting

MIN_HOT_ROWS_SETTING = "spark.airledger.minHotRows"
DEFAULT_MIN_HOT_ROWS = 5000
ROWS_PER_TASK_SETTING = "spark.airledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
_BUCKETS_PER_TASK = 8


def shuffle_tasks(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows that one task should sort or aggregate."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def spread(
    df: DataFrame, keys: Sequence[str], row_count: int, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``.

    Adaptive query execution (AQE) only coalesces partitions, and sizes them by compressed bytes,
    a fraction of their in-memory size. Inputs needing at most one task per core are left to AQE.
    """
    repartition = df.repartitionByRange if in_ranges else df.repartition
    required_partitions = math.ceil(row_count / rows_per_task(df))
    default_partitions = shuffle_tasks(df)
    if required_partitions <= min(
        default_partitions, df.sparkSession.sparkContext.defaultParallelism
    ):
        return repartition(*keys)
    return repartition(max(required_partitions, default_partitions), *keys)


def scan_partitions_for_rows(
    df: DataFrame, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales the minimum scan partition count with ``row_count``.

    Spark splits files by compressed size, but a task that writes to many shuffle partitions
    buffers all its rows uncompressed. A task still reads at least one whole row group.
    """
    spark = df.sparkSession
    conf_key = "spark.sql.files.minPartitionNum"
    current_min = int(
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    return temporary_setting(
        spark, conf_key, str(max(current_min, math.ceil(row_count / rows_per_task(df))))
    )


def key_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression that maps a row's keys to a hash bucket."""
    return pmod(xxhash64(*keys), lit(_BUCKETS_PER_TASK * shuffle_tasks(df))).cast("int")


def count_rows_per_bucket(df: DataFrame, keys: Sequence[str]) -> Counter[int]:
    """Count the rows in each :func:`key_bucket`; the counts sum to the table's row count."""
    return Counter(dict(df.groupBy(key_bucket(df, keys)).count().collect()))


def _bucket_splits(
    df: DataFrame, keys: Sequence[str], bucket_counts: Counter[int] | None = None
) -> tuple[Column, list[int]]:
    """Return the bucket expression and the number of splits for each bucket.

    A hot bucket is split by the ratio of its size to the average; every other bucket gets 1.
    """
    num_buckets = _BUCKETS_PER_TASK * shuffle_tasks(df)
    min_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    if bucket_counts is None:
        bucket_counts = count_rows_per_bucket(df, keys)
    avg_size = bucket_counts.total() / num_buckets
    hot_threshold = max(min_rows, avg_size * _BUCKETS_PER_TASK / 2)
    sizes = (bucket_counts[bucket_id] for bucket_id in range(num_buckets))
    splits = [
        math.ceil(size / avg_size) if size > hot_threshold else 1 for size in sizes
    ]
    return key_bucket(df, keys), splits


def hot_key_condition(
    df: DataFrame, keys: Sequence[str], bucket_counts: Counter[int] | None = None
) -> Column | None:
    """Return a predicate that matches every hot key, or None if there are none.

    Pass ``bucket_counts``, the row counts per :func:`key_bucket`, to avoid scanning the table.
    """
    bucket, splits = _bucket_splits(df, keys, bucket_counts)
    hot_buckets = [
        bucket_id for bucket_id, num_splits in enumerate(splits) if num_splits > 1
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts per key, or None if no key is hot.

    Salt counts are proportional to row counts, so a table replicated once per salt grows to at
    most about twice its size, regardless of the number of hot keys.
    """
    bucket, splits = _bucket_splits(df, keys)
    if max(splits) == 1:
        return None
    return get(numeric_array_literal(splits, "int"), bucket)
