"""String column expressions for codes, labels and statuses."""

import operator
import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)

from airledger.columns import FLIGHT_STATUS


def all_non_empty(*col_names: str) -> Column:
    """Check that all the given columns contain non-empty strings."""
    return reduce(operator.and_, (col(name) != "" for name in col_names))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def split_part(text: Column | str, index: int) -> Column:
    """Split on each space and return the part at zero-based ``index``; null if missing or empty."""
    return empty_to_null(F.split_part(text, lit(" "), lit(index + 1)))


def normalize_code(code: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters."""
    return translate(trim(code), string.ascii_lowercase, string.ascii_uppercase)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]", "")


def place(region: Column | str, country: Column | str) -> Column:
    """Format a location as ``region / country``; null if either is null."""
    return concat(region, lit(" / "), country)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; empty if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def is_cancelled() -> Column:
    """Check for a cancelled flight status, ignoring case and surrounding spaces. Never null."""
    return coalesce(col(FLIGHT_STATUS).rlike(r"(?i)\A *CANCELADO *\z"), lit(False))
