"""Skew-tolerant lag and running totals over ordered groups.

A window processes each group in a single task, which works for regular groups. Groups with hot
keys are range-partitioned into slices that run in parallel, with one summary row per slice
carrying state forward.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from airledger.operators.skew import shuffle_tasks, spread
from airledger.workspace import materialize

SLICE_COLUMN = "_slice"
# Sorting by a hash of the keys first avoids most full-row comparisons.
_GROUP_HASH_COLUMN = "_group_hash"

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sequences:
    """Window operations over rows grouped by ``keys`` and sorted by ``order``.

    Null keys are grouped like any other value. Only duplicate rows may tie on ``order``.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def apply(
        self,
        df: DataFrame,
        transform: Step,
        is_hot: Column | None,
        deduplicate: Step = lambda rows: rows,
    ) -> DataFrame:
        """Apply ``transform``, which may use this class's window methods, to all groups.

        ``is_hot`` selects the groups to slice. ``deduplicate`` runs first and must operate within
        groups; for regular groups it shares a single shuffle with ``transform``.
        """
        regular_rows = df if is_hot is None else df.filter(~is_hot)
        deduplicated = deduplicate(
            spread(regular_rows, self.keys, regular_rows.count())
        )
        result = transform(
            deduplicated.withColumn(_GROUP_HASH_COLUMN, xxhash64(*self.keys))
        ).drop(_GROUP_HASH_COLUMN)
        if is_hot is None:
            return result
        return result.unionByName(
            self.apply_in_slices(deduplicate(df.filter(is_hot)), transform)
        )

    def apply_in_slices(self, df: DataFrame, transform: Step) -> DataFrame:
        """Apply ``transform`` as in :meth:`apply`, treating every group as hot.

        Range boundaries come from sampling, so the slices are materialized to keep them stable
        across later steps and retries. The result reads those slices and no longer depends on ``df``.
        """
        partitioned = df.repartitionByRange(shuffle_tasks(df), *self.keys, *self.order)
        return transform(
            materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))
        ).drop(SLICE_COLUMN)

    def with_previous(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``previous``: a struct of ``columns`` from the group's preceding row, if any."""
        row = struct(*columns)
        previous = lag(row).over(self._within_slice(df))
        if SLICE_COLUMN in df.columns:
            last_row = max_by(row, struct(*self.order))
            df = self._with_carried(df, lag(last_row).over(self._across_slices()))
            previous = coalesce(previous, "_carried")
        return df.withColumn("previous", previous).drop("_carried")

    def with_running_count(
        self, df: DataFrame, condition: Column, name: str
    ) -> DataFrame:
        """Add column ``name`` with the group's running count of rows matching ``condition``."""
        return self.with_running_sum(df, when(condition, 1).otherwise(0), name)

    def with_running_sum(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the group's running sum of ``value``, which must be non-null."""
        running_window = self._within_slice(df).rowsBetween(
            Window.unboundedPreceding, 0
        )
        total = F.sum(value).over(running_window)
        if SLICE_COLUMN in df.columns:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            df = self._with_carried(df, F.sum(F.sum(value)).over(preceding_slices))
            total += coalesce("_carried", lit(0))
        return df.withColumn(name, total).drop("_carried")

    def _within_slice(self, df: DataFrame) -> WindowSpec:
        leading_col = SLICE_COLUMN if SLICE_COLUMN in df.columns else _GROUP_HASH_COLUMN
        return Window.partitionBy(leading_col, *self.keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def _with_carried(self, df: DataFrame, carryover_expr: Column) -> DataFrame:
        carryover = df.groupBy(SLICE_COLUMN, *self.keys).agg(
            carryover_expr.alias("_carried")
        )
        right_keys = {name: f"_carried_{name}" for name in (SLICE_COLUMN, *self.keys)}
        join_conditions = [
            col(left).eqNullSafe(col(right)) for left, right in right_keys.items()
        ]
        return df.join(carryover.withColumnsRenamed(right_keys), join_conditions).drop(
            *right_keys.values()
        )
