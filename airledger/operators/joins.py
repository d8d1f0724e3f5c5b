"""Joins between a large, potentially skewed fact table and a dimension table."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    sequence,
    struct,
    unix_seconds,
)

from airledger.functions.constants import numeric_array_literal
from airledger.operators.skew import salts_per_key
from airledger.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.airledger.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
MAX_LISTED_KEYS = 5000
_BYTES_PER_FIELD = 16
_MAX_PERIODS = 4096
_PERIODS_PER_VERSION = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the table's measured, uncompressed size is within the broadcast limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(limit)


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str | None,
) -> DataFrame:
    right_keys = {name: f"_right_{name}" for name in keys}
    join_conditions = [col(left) == col(right) for left, right in right_keys.items()]
    if condition:
        join_conditions.append(expr(condition))
    joined = facts.join(dimension.withColumnsRenamed(right_keys), join_conditions, how)
    return joined.drop(*right_keys.values())


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str | None = None,
) -> DataFrame:
    """Join on shared key columns and an optional SQL condition, salting hot keys.

    Supports left, inner, semi and anti joins. Fact rows with hot keys are distributed across many
    tasks, and only the dimension rows for those keys are replicated.
    """
    num_salts = salts_per_key(facts, keys)
    if num_salts is None:
        return _join(facts, dimension, keys, how, condition)
    facts = facts.withColumn("_salt", pmod(F.hash(*facts.columns), num_salts))
    dimension = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _join(facts, dimension, [*keys, "_salt"], how, condition).drop("_salt")


def join_stored_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str | None = None,
) -> DataFrame:
    """Join facts to a materialized dimension, whose size is cheap to measure.

    Small dimensions are broadcast to avoid shuffling the facts. Large ones use :func:`join_salted`
    with a sort-merge hint, because Spark estimates size from compressed files and might otherwise
    broadcast them.
    """
    if fits_broadcast(dimension):
        return _join(facts, broadcast(dimension), keys, how, condition)
    return join_salted(facts, dimension.hint("merge"), keys, how, condition)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str | None = None,
) -> DataFrame:
    """Checkpoint the dimension, then join it using :func:`join_stored_dimension`."""
    return join_stored_dimension(facts, checkpoint(dimension), keys, how, condition)


def filter_by_keys(facts: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the fact rows whose ``key`` appears in ``keys_df``.

    Small key sets use an ``IN`` filter so that the scan can skip non-matching row groups.
    """
    key_values = [row[key] for row in keys_df.select(key).take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return facts.filter(col(key).isin(key_values))
    return join_dimension(facts, keys_df.select(key), [key], "left_semi")


def _period_starts(versions: DataFrame, key: str, valid_from_col: str) -> list[int]:
    """Return period boundaries, in epoch seconds, with about equally many new versions per period.

    The number of periods is limited so that an average version spans only a few of them.
    """
    probabilities = numeric_array_literal(
        (step / _MAX_PERIODS for step in range(_MAX_PERIODS, 0, -1)), "double"
    )
    quantiles = percentile_approx(unix_seconds(valid_from_col), probabilities)
    num_rows, num_keys, starts = versions.agg(
        count("*"), approx_count_distinct(key), quantiles
    ).first()
    if not num_keys:
        return [0]
    return sorted(
        set(
            starts[
                :: math.ceil(_MAX_PERIODS * num_keys / num_rows / _PERIODS_PER_VERSION)
            ]
        )
    )


def _with_period(
    df: DataFrame, time_col: str, starts: Sequence[int], name: str
) -> DataFrame:
    """Add the period index as ``name``: the number of ``starts`` at or before ``time_col``."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *starts, math.inf], inputCol="_second", outputCol=name
    )
    bucketed = bucketizer.transform(df.withColumn("_second", unix_seconds(time_col)))
    return bucketed.withColumn(name, col(name).cast("int")).drop("_second")


def join_as_of(
    facts: DataFrame, versions: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Left join each fact to the latest version of its key at or before ``time_col``.

    ``versions`` must have one row per key and ``valid_from_col``. Each version is replicated to
    the periods in which it is valid, so a fact is compared only with the few versions in its
    period and a key's facts never need to be sorted together. Period boundaries affect
    performance but not the result.
    """
    starts = _period_starts(versions, key, valid_from_col)
    window = Window.partitionBy(key).orderBy(valid_from_col)
    intervals = versions.withColumn("_until", lead(valid_from_col).over(window))
    for bound_col, name in ((valid_from_col, "_first"), ("_until", "_last")):
        intervals = _with_period(intervals, bound_col, starts, name)
    periods = sequence("_first", coalesce("_last", lit(len(starts))))
    joined = join_dimension(
        _with_period(facts, time_col, starts, "_period"),
        intervals.withColumn("_period", explode(periods)).drop("_first", "_last"),
        [key, "_period"],
        condition=f"{valid_from_col} <= {time_col} AND (_until IS NULL OR {time_col} < _until)",
    )
    return joined.drop("_period", "_until")
