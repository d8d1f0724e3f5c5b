"""Strict timestamp and date parsing, and the month labels used to partition tables."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    expr,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    substr,
    try_to_date,
    unix_seconds,
    when,
)

UNKNOWN_MONTH = "unknown"

# Casting is several times faster than a format pattern or regex, but also accepts padding, short
# fields, long years, a "T" separator, fractional seconds and time zones. These checks reject those.
# They operate on bytes, which unlike characters can be indexed without decoding.
_STRICT_TIMESTAMP_SQL = """
    CASE WHEN octet_length({text}) = 19 AND {text} >= '0001'
        AND substr(binary({text}), 5, 1) = binary('-')
        AND substr(binary({text}), 11, 1) = binary(' ')
        AND substr(binary({text}), 17, 1) = binary(':')
        AND contains(binary('0123456789'), substr(binary({text}), 19))
    THEN try_cast({text} AS timestamp_ltz) END
"""
_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d\d\d\d\z"
_YEAR_AND_UNPADDED_MONTH = r"([0-9]{4})([1-9]|1[0-2])"
_FLIGHT_FILE_PATTERN = rf"\AVRA_({_YEAR_AND_UNPADDED_MONTH})_[0-9]+\.json\z"


def strict_time(name: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null for other formats and invalid values."""
    return expr(_STRICT_TIMESTAMP_SQL.format(text=f"`{name}`"))


def parse_strict_date(name: str) -> Column:
    """Parse a ``dd/MM/yyyy`` date; null for other formats and invalid values."""
    text = col(name)
    return when(text.rlike(_DATE_PATTERN), try_to_date(text, "dd/MM/yyyy"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def in_year(name: str, year: int) -> Column:
    """Check that a timestamp is in ``year``, using a range to allow Parquet predicate pushdown."""
    start, end = (
        bound.replace(year, tzinfo=dt.UTC)
        for bound in (dt.datetime.min, dt.datetime.max)
    )
    return col(name).between(start.isoformat(), end.isoformat())


def month_of(time_col: Column | str) -> Column:
    """Format a timestamp or date as a ``yyyyMM`` month label."""
    return date_format(time_col, "yyyyMM")


def month_or_unknown(*time_cols: Column | str) -> Column:
    """Return the month label of the first non-null timestamp, or ``unknown`` if all are null."""
    return coalesce(month_of(coalesce(*time_cols)), lit(UNKNOWN_MONTH))


def extract_file_month(name: str) -> Column:
    """The month label in a flight file's name (``VRA_20211_3.json``: ``202101``), else null."""
    year_month = regexp_extract(name, _FLIGHT_FILE_PATTERN, 1)
    label = concat(left(year_month, lit(4)), lpad(substr(year_month, lit(5)), 2, "0"))
    return when(length(label) == 6, label)


def month_parameter(run_date: dt.date) -> str:
    """The month parameter of a run: year and unpadded month of the day before it."""
    previous_day = run_date - dt.timedelta(days=1)
    return f"{previous_day.year:04d}{previous_day.month}"


def month_label(year_month: str) -> str:
    """Convert a month parameter to a label (``20219`` -> ``202109``), raising if malformed."""
    match = re.fullmatch(_YEAR_AND_UNPADDED_MONTH, year_month)
    if not match:
        raise ValueError(
            f"expected a year and an unpadded month, such as 20219: {year_month!r}"
        )
    return f"{match[1]}{match[2]:0>2}"
