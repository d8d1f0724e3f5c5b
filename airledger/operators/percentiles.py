"""Exact percentiles per group, computed from a histogram instead of sorted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the total ``count`` and the named nearest-rank percentiles for each group.

    ``histogram`` has one row per group and value, with that value's ``count``. Cost therefore
    scales with the number of distinct values rather than the underlying row count.
    """
    window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "_place": F.sum("count").over(window.orderBy(value_col)),
            "_all": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("_place") * 100 >= col("_all") * percent, col(value_col)))

    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(percentile(percent).alias(name) for name, percent in percentiles.items()),
    )
