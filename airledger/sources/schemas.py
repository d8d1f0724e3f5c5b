"""Explicit schemas, so reads avoid the cost of inference and do not depend on sampled data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from airledger.columns import (
    AIRPORT_FIELDS,
    COORDINATES,
    FLIGHT_FIELDS,
    REGISTRY_FIELDS,
)


def build_schema(names: Iterable[str], **types: DataType) -> StructType:
    """Build a schema from column names, defaulting to string unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


COORDINATE_TYPES = dict.fromkeys(COORDINATES, DoubleType())

LANDING_SCHEMAS = {
    "flights_raw": build_schema(
        ["record_id", "source_file", "received_at", *FLIGHT_FIELDS],
        record_id=LongType(),
        received_at=TimestampType(),
    ),
    "flight_json_lines": build_schema(
        ["source_file", "line_no", "received_at", "line_text"],
        line_no=LongType(),
        received_at=TimestampType(),
    ),
    "airlines_raw": build_schema(
        ["row_id", "source_file", "exported_at", *REGISTRY_FIELDS],
        row_id=LongType(),
        exported_at=TimestampType(),
    ),
    "airline_csv_lines": build_schema(
        ["source_file", "line_no", "line_text"], line_no=LongType()
    ),
    "flight_aircraft": build_schema(
        ["record_id", "registration"], record_id=LongType()
    ),
    "airports": build_schema(AIRPORT_FIELDS, **COORDINATE_TYPES),
    "airport_responses": build_schema(
        ["response_id", "icao", "fetched_at", "body"],
        response_id=LongType(),
        fetched_at=TimestampType(),
    ),
    "lookup_log": build_schema(["icao", "status", "run_date"], run_date=DateType()),
    "load_log": build_schema(
        ["attempt_id", "source_file", "started_at", "status"],
        attempt_id=LongType(),
        started_at=TimestampType(),
    ),
}
