"""Field inventories of the feeds, to detect schema drift before a load loses data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    map_keys,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType

from airledger.columns import REGISTRY_FIELDS
from airledger.functions.headers import camel_name, apply_name_rule
from airledger.functions.json_text import (
    explode_json_fields,
    json_type,
    with_json_records,
)
from airledger.plans.silver.airlines import parse_header_columns
from airledger.sources.tables import read_table
from airledger.sources.text_files import get_first_lines


def _column_name_error(*partition_keys: str) -> Column:
    """Flag a ``column_name`` as ``empty``, or as ``clash`` if duplicated within its partition."""
    occurrences = count("*").over(Window.partitionBy(*partition_keys, "column_name"))
    return when(col("column_name") == "", "empty").when(occurrences > 1, "clash")


def profile_flight_field_names(lines: DataFrame) -> DataFrame:
    """List each JSON field name with its column name, usage counts and validation status."""
    parsed = with_json_records(
        lines, "line_text", MapType(StringType(), StringType()), "records"
    )
    names = flatten(
        transform("records", lambda record: array_distinct(map_keys(record)))
    )
    return (
        parsed.select("source_file", explode(names).alias("raw_name"))
        .groupBy("raw_name")
        .agg(count("*").alias("records"), count_distinct("source_file").alias("files"))
        .withColumn("column_name", apply_name_rule(camel_name, "raw_name"))
        .withColumn("status", _column_name_error().otherwise("ok"))
        .select("raw_name", "column_name", "records", "files", "status")
    )


def build_registry_header_report(lines: DataFrame) -> DataFrame:
    """Validate each file's header columns against the expected registry schema."""
    name = col("column_name")
    status = (
        _column_name_error("source_file")
        .when(name == col("expected_name"), "ok")
        .when(name.isin(*REGISTRY_FIELDS), "moved")
        .otherwise("unknown")
    )
    headers = get_first_lines(lines, "source_file", "line_no")
    return (
        parse_header_columns(headers, "source_file")
        .withColumn("status", status)
        .drop("expected_name")
    )


def profile_response_fields(responses: DataFrame) -> DataFrame:
    """Profile every top-level field and JSON type in successful responses, including rare ones."""
    return (
        explode_json_fields(responses, "body", "icao", "fetched_at")
        .filter(~array_contains("names", "error"))
        .withColumn("json_type", json_type("value"))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("answers"),
            count_distinct("icao").alias("codes"),
            F.min("fetched_at").alias("first_seen"),
        )
    )


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flight files' fields, flagging those that map to empty or duplicate column names."""
    return profile_flight_field_names(read_table(spark, data_dir, "flight_json_lines"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each registry file's header for moved, unknown, empty and duplicate columns."""
    return build_registry_header_report(
        read_table(spark, data_dir, "airline_csv_lines")
    )


def airport_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full schema observed in the airport service's responses."""
    return profile_response_fields(read_table(spark, data_dir, "airport_responses"))
