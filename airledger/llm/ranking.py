"""Scalable global row numbering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airledger.operators.sequences import Sequences


def with_rank(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a 1-based ``rank`` by ascending ``order_by``, numbering row ranges in parallel."""
    sequences = Sequences(["_table"], order_by)
    ranked = sequences.apply_in_slices(
        df.withColumn("_table", lit(0)),
        lambda slice_df: sequences.with_running_count(slice_df, lit(True), "rank"),
    )
    return ranked.drop("_table")
