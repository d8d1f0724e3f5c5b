"""Time-range sums and event sessionization without self-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    xxhash64,
)

PERIOD_COLUMN = "_period"
IS_COPY_COLUMN = "_is_copy"


def assign_periods(
    df: DataFrame, time_col: str, period_s: int, lookahead_s: int
) -> DataFrame:
    """Bucket rows into periods of ``period_s`` seconds to distribute hot keys across tasks.

    Rows within ``lookahead_s`` seconds of an earlier period are replicated into it and flagged
    with ``IS_COPY_COLUMN``. Drop these copies after computing the sums.
    """
    row_period = floor(col(time_col) / period_s)
    first_period = floor((col(time_col) - lookahead_s) / period_s)
    return df.withColumn(
        PERIOD_COLUMN, explode(sequence(first_period, row_period))
    ).withColumn(IS_COPY_COLUMN, col(PERIOD_COLUMN) != row_period)


def sum_ahead(
    value_col: str, keys: Sequence[str], time_col: str, start: int, end: int
) -> Column:
    """Sum ``value_col`` per key from ``start`` to ``end`` seconds after each row, inclusive.

    Expects the output of :func:`assign_periods`. Subtracting two cumulative sums takes one pass,
    whereas Spark would recompute a sliding window frame for every row.
    """
    window = Window.partitionBy(
        xxhash64(PERIOD_COLUMN, *keys), PERIOD_COLUMN, *keys
    ).orderBy(time_col)

    def sum_up_to(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(value_col).over(frame), lit(0))

    return sum_up_to(end) - sum_up_to(start - 1)


def with_run_number(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add a per-key session number, ``run``, for intervals overlapping or at most ``max_gap`` apart.

    One task processes all of a key's intervals, so pre-aggregate them to one per hour or day.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_opens", coalesce(start - previous_max_end > max_gap, lit(True)))
        .withColumn("run", count_if("_opens").over(window))
        .drop("_opens")
    )
