"""Row-level validation of flight records and registry listings, reporting every failed rule."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, trim, when

from airledger.columns import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    AIRLINE,
    CODE_PAIR,
    DECISION_DATE,
    LEGAL_NAME,
    LICENCE_END,
    ROUTE,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    TIMES,
)
from airledger.functions.tax_number import is_valid_cnpj
from airledger.functions.text import is_cancelled, concat_matching_names, all_non_empty
from airledger.functions.times import parse_strict_date, strict_time
from airledger.operators.cleaning import with_column_evaluated_once
from airledger.sources.schemas import LANDING_SCHEMAS
from airledger.sources.snapshot import Snapshot
from airledger.sources.tables import read_table
from airledger.workspace import resolve_job_folder

AIRLINE_CODE_PATTERN = r"\A[A-Z]{3}\z"
AIRPORT_CODE_PATTERN = r"\A[A-Z0-9]{4}\z"
AIRLINE_CODE_PAIR_PATTERN = r"\A[A-Z]{3}( [A-Z0-9]{2})?\z"
EMAIL_PATTERN = r"\A[^@]*@[^@]*\z"


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _is_null_or_malformed(name: str, pattern: str) -> Column:
    return isnull(name) | ~col(name).rlike(pattern)


def validate_flights(records: DataFrame) -> DataFrame:
    """Add a ``faults`` column listing the rules each raw record fails (empty if valid)."""
    time_cols = {name: col(f"_{name}") for name in TIMES}
    departure = time_cols[ACTUAL_DEPARTURE]
    arrival = time_cols[ACTUAL_ARRIVAL]
    rules = {
        "airline_code": _is_null_or_malformed(AIRLINE, AIRLINE_CODE_PATTERN),
        "airport_code": _any(
            _is_null_or_malformed(name, AIRPORT_CODE_PATTERN) for name in ROUTE
        ),
        "time_format": _any(
            all_non_empty(name) & time_cols[name].isNull() for name in TIMES
        ),
        "time_order": (time_cols[SCHEDULED_ARRIVAL] <= time_cols[SCHEDULED_DEPARTURE])
        | (arrival <= departure),
        "no_departure": time_cols[SCHEDULED_DEPARTURE].isNull() & departure.isNull(),
        "cancelled_but_flown": is_cancelled()
        & (departure.isNotNull() | arrival.isNotNull()),
    }
    parsed = records.withColumns({f"_{name}": strict_time(name) for name in TIMES})
    validated = with_column_evaluated_once(
        parsed, "faults", concat_matching_names(rules)
    )
    return validated.select(*records.columns, "faults")


def quarantine_flights(records: DataFrame, folder: str) -> DataFrame:
    """Write valid and invalid records to separate partitions and return the invalid ones."""
    validated = validate_flights(records)
    tables = Snapshot(records.sparkSession, folder).holding_only("records")
    partition_label = when(all_non_empty("faults"), "quarantined").otherwise("clean")
    tables.clear()
    tables.append("records", validated, partition_label, gather=False)
    tables.commit()
    return tables.read("records", validated.schema, ["quarantined"])


def read_clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records that passed validation in :func:`quarantine_flights`."""
    tables = Snapshot(spark, folder).loaded()
    return tables.read("records", LANDING_SCHEMAS["flights_raw"], ["clean"])


def validate_registry(registry: DataFrame) -> DataFrame:
    """Add a ``faults`` column listing the rules each raw listing fails (empty if valid)."""
    date_cols = {name: col(f"_{name}") for name in (DECISION_DATE, LICENCE_END)}
    rules = {
        "name": isnull(LEGAL_NAME) | (trim(LEGAL_NAME) == ""),
        "code": ~col(CODE_PAIR).rlike(AIRLINE_CODE_PAIR_PATTERN),
        "cnpj": ~is_valid_cnpj("cnpj"),
        "e_mail": ~col("e_mail").rlike(EMAIL_PATTERN),
        "date": _any(isnotnull(name) & date_cols[name].isNull() for name in date_cols),
        "date_order": date_cols[LICENCE_END] < date_cols[DECISION_DATE],
    }
    parsed = registry.withColumns(
        {f"_{name}": parse_strict_date(name) for name in date_cols}
    )
    validated = with_column_evaluated_once(
        parsed, "faults", concat_matching_names(rules)
    )
    return validated.select(*registry.columns, "faults")


def flights_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate and write the flight records; return the quarantined ones with their faults."""
    records = read_table(spark, data_dir, "flights_raw")
    quarantined = quarantine_flights(
        records, resolve_job_folder(spark, folder, "checked-flights")
    )
    return quarantined.select("record_id", "source_file", "faults")


def airlines_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry rows with an invalid name, code pair, tax number, email or date."""
    validated = validate_registry(read_table(spark, data_dir, "airlines_raw"))
    return validated.filter(all_non_empty("faults")).select(
        "row_id", "source_file", "faults"
    )
