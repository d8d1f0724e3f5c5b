"""Row-level cleaning transformations that require no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from airledger.functions.headers import NameRule, normalize_column_names
from airledger.functions.text import split_part
from airledger.functions.times import parse_strict_date, strict_time


def rename_columns(df: DataFrame, rule: NameRule) -> DataFrame:
    """Rename every column using ``rule``, rejecting empty or duplicate results."""
    return df.toDF(*normalize_column_names(df.columns, rule))


def split_pair(
    df: DataFrame, pair_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Replace a column of two space-separated codes with two columns, null where missing."""
    return df.withColumns(
        {first_col: split_part(pair_col, 0), second_col: split_part(pair_col, 1)}
    ).drop(pair_col)


def parse_date_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``dd/MM/yyyy`` string columns as dates. Invalid values become null."""
    return df.withColumns({name: parse_strict_date(name) for name in columns})


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but guarantee that it is evaluated only once per row.

    Spark inlines a plain expression into every downstream filter on its column. Wrapping it in
    ``explode`` blocks predicate pushdown for this column, while still allowing it for others.
    """
    return df.withColumn(name, explode(array(value)))


def parse_timestamp_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` string columns as timestamps. Invalid values become null."""
    for name in columns:
        df = with_column_evaluated_once(df, name, strict_time(name))
    return df
