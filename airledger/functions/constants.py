"""Helpers for building large literal columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, split


def numeric_array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from a single string; ``lit`` would make a JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
