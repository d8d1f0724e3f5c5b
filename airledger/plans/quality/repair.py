"""Repair of invalid flight records where the intended value is unambiguous."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, trim, when

from airledger.columns import AIRLINE, CODES, ROUTE, TIMES
from airledger.functions.text import (
    empty_to_null,
    concat_matching_names,
    all_non_empty,
    normalize_code,
)
from airledger.functions.times import strict_time
from airledger.operators.cleaning import with_column_evaluated_once
from airledger.plans.quality.validation import (
    AIRLINE_CODE_PATTERN,
    AIRPORT_CODE_PATTERN,
    validate_flights,
)
from airledger.sources.tables import read_table

CODE_PATTERNS = {
    AIRLINE: AIRLINE_CODE_PATTERN,
    **dict.fromkeys(ROUTE, AIRPORT_CODE_PATTERN),
}

# Regex replacements for other timestamp formats: day first, "T" separator and missing seconds.
TIMESTAMP_REPLACEMENTS = {
    r"\A(\d\d)/(\d\d)/(\d{4})": "$3-$2-$1",
    r"\A(\d{4}-\d\d-\d\d)T": "$1 ",
    r"\A(\d{4}-\d\d-\d\d \d\d:\d\d)\z": "$1:00",
}


def _normalize_timestamp_text(column_name: str) -> Column:
    text = trim(column_name)
    for pattern, replacement in TIMESTAMP_REPLACEMENTS.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def repair_fields(records: DataFrame) -> DataFrame:
    """Normalize raw codes and timestamps to the feed format, listing changed fields in ``mended``.

    A value is replaced only if the result is valid. Ambiguous values, such as a mistyped code or
    a date without a time, are left unchanged.
    """
    candidates = {name: normalize_code(name) for name in CODES} | {
        n: _normalize_timestamp_text(n) for n in TIMES
    }
    with_candidates = records.withColumns(
        {f"_{name}": value for name, value in candidates.items()}
    )
    is_valid = {
        name: col(f"_{name}").rlike(pattern) for name, pattern in CODE_PATTERNS.items()
    }
    is_valid |= {name: strict_time(f"_{name}").isNotNull() for name in TIMES}
    should_repair = {
        name: is_valid[name] & (col(f"_{name}") != col(name)) for name in candidates
    }
    values = {
        n: when(should_repair[n], col(f"_{n}")).otherwise(col(n)) for n in candidates
    }
    flagged = with_column_evaluated_once(
        with_candidates, "mended", concat_matching_names(should_repair)
    )
    return flagged.withColumns(values).select(*records.columns, "mended")


def get_repaired_records(records: DataFrame) -> DataFrame:
    """Return the invalid records changed by the repair, with any remaining ``faults``."""
    invalid_records = (
        validate_flights(records).filter(all_non_empty("faults")).drop("faults")
    )
    revalidated = validate_flights(
        repair_fields(invalid_records).filter(all_non_empty("mended"))
    )
    return revalidated.withColumn("faults", empty_to_null("faults"))


def flights_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the codes and timestamps of quarantined records so that they can be loaded."""
    repaired = get_repaired_records(read_table(spark, data_dir, "flights_raw"))
    return repaired.select(
        "record_id", "source_file", *CODES, *TIMES, "mended", "faults"
    )
