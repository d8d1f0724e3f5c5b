"""Schema evolution: append flight files whose fields change over time without losing any.

The standard load reads only the eleven known source fields; this one normalizes every field name.
Known fields populate the standard columns. New fields go into the ``extra`` struct column, which
older files simply lack, so no existing data is rewritten.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_size,
    col,
    collect_set,
    element_at,
    explode,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    reverse,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, StringType

from airledger.columns import FLIGHT_FIELDS
from airledger.functions.headers import camel_name, apply_name_rule
from airledger.functions.json_text import unescape_numbers
from airledger.operators.cleaning import with_column_evaluated_once
from airledger.operators.joins import filter_by_keys
from airledger.plans.silver.flights import (
    FILE_COLUMNS,
    parse_json_records,
    stage_feed_records,
)
from airledger.plans.silver.table import (
    EXTRA_COLUMNS,
    extra_columns,
    list_flight_folders,
    open_flights,
    get_stored_schema,
)
from airledger.sources.loaded_files import filter_unloaded_lines
from airledger.sources.snapshot import Snapshot
from airledger.sources.tables import read_table
from airledger.workspace import ScratchSpace, resolve_job_folder

# More distinct field names than this means the feed encodes data in its keys, so the load fails.
MAX_FIELD_NAMES = 2000


def _with_fields(lines: DataFrame) -> DataFrame:
    """Parse each record into a map of non-null ``fields``; duplicate keys take the last value."""
    records = parse_json_records(lines, MapType(StringType(), StringType()))
    names = reverse(map_keys("record"))
    values = reverse(map_values("record"))

    def get_last_entry(name: Column) -> Column:
        value = element_at("values", array_position("names", name).cast("int"))
        return struct(name, unescape_numbers(value))

    fields = map_from_entries(transform(array_distinct("names"), get_last_entry))
    with_reversed_entries = records.withColumns({"names": names, "values": values})
    non_null_fields = map_filter(fields, lambda _, value: value.isNotNull())
    return with_reversed_entries.select(
        *FILE_COLUMNS, "unreadable_line", non_null_fields.alias("fields")
    )


def _collect_name_variants(records: DataFrame) -> dict[str, list[str]]:
    """Map each standard column and valid new column to the raw names that normalize to it."""
    raw_names = records.select(explode(map_keys("fields")).alias("raw")).distinct()
    normalized = with_column_evaluated_once(
        raw_names, "name", apply_name_rule(camel_name, "raw")
    )
    valid_names = normalized.filter(~col("name").isin("", "source_file")).take(
        MAX_FIELD_NAMES + 1
    )
    if len(valid_names) > MAX_FIELD_NAMES:
        raise ValueError(f"the files have more than {MAX_FIELD_NAMES} field names")
    name_variants = {name: [] for name in FLIGHT_FIELDS}
    for raw_name, name in sorted(valid_names):
        name_variants.setdefault(name, []).append(raw_name)
    return name_variants


def _unambiguous_raw_name(raw_names: Sequence[str]) -> Column:
    """Return the one name from ``raw_names`` in a record, or null if it has none or several."""
    present_names = array_intersect(map_keys("fields"), lit(list(raw_names)))
    return when(array_size(present_names) == 1, present_names[0])


def _fields_to_columns(
    records: DataFrame, name_variants: Mapping[str, Sequence[str]]
) -> DataFrame:
    resolved = with_column_evaluated_once(
        records, "used", array(*map(_unambiguous_raw_name, name_variants.values()))
    )
    column_exprs = {
        name: try_element_at("fields", col("used")[index]).alias(name)
        for index, name in enumerate(name_variants)
    }
    new_names = [name for name in name_variants if name not in FLIGHT_FIELDS]
    non_null_counts = resolved.agg(
        array(*(F.count(column_exprs[name]) for name in new_names))
    ).first()[0]
    extra_fields = [
        column_exprs[name] for name, count in zip(new_names, non_null_counts) if count
    ]
    mapped_names = array_compact("used")
    unmapped_fields = F.filter(
        map_entries("fields"), lambda field: ~array_contains(mapped_names, field.key)
    )
    return resolved.select(
        *FILE_COLUMNS,
        "unreadable_line",
        *(column_exprs[name] for name in FLIGHT_FIELDS),
        unmapped_fields.alias("set_aside"),
        *([struct(*extra_fields).alias("extra")] if extra_fields else []),
    )


def stage_all_fields(tables: Snapshot, lines: DataFrame) -> None:
    """Stage records from unloaded JSON files with all their fields, and register new columns.

    A field whose normalized name is empty, is ``source_file``, or collides with another field in
    the same record is preserved in ``set_aside`` under its raw name.
    """
    spark = lines.sparkSession
    with ScratchSpace(spark) as scratch:
        records = scratch.save(_with_fields(filter_unloaded_lines(tables, lines)))
        flights = _fields_to_columns(records, _collect_name_variants(records))
        stage_feed_records(tables, flights)
    if "extra" in flights.columns:
        extra_names = sorted(
            {*extra_columns(tables), *flights.select("extra.*").columns}
        )
        tables.replace(
            EXTRA_COLUMNS,
            spark.range(1).select(explode(lit(extra_names)).alias("name")),
        )


def append_all_fields(lines: DataFrame, folder: str) -> None:
    """Append records from unloaded files using :func:`stage_all_fields`, then commit."""
    tables = open_flights(lines.sparkSession, folder)
    stage_all_fields(tables, lines)
    tables.commit()


def read_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``source_file``, the standard fields and any columns added by schema evolution."""
    tables = open_flights(spark, folder).loaded()
    flights = tables.read_folders(
        list_flight_folders(tables), get_stored_schema(tables)
    )
    extra_fields = ["extra.*"] if "extra" in flights.columns else []
    return flights.select("source_file", *FLIGHT_FIELDS, *extra_fields)


def flights_schema_evolution(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append the JSON files with all fields in yearly batches; count values by file and column."""
    lines = read_table(spark, data_dir, "flight_json_lines")
    lines = lines.withColumn("file_name", col("source_file"))
    folder = resolve_job_folder(spark, folder, "all-fields")
    with ScratchSpace(spark) as scratch:
        first_year = F.year(F.min("received_at")).alias("year")
        files = scratch.save(lines.groupBy("source_file").agg(first_year))
        years = sorted(files.agg(collect_set("year")).first()[0])
        for batch in [files.filter(col("year") == year) for year in years] or [files]:
            append_all_fields(filter_by_keys(lines, batch, "source_file"), folder)
    flights = read_all_fields(spark, folder)
    as_strings = flights.select(
        *(col(name).cast("string").alias(name) for name in flights.columns)
    )
    entries = (
        struct(lit(name), col(name).alias("value")) for name in as_strings.columns[1:]
    )
    unpivoted = as_strings.select(
        "source_file", inline(array(*entries)).alias("column_name", "value")
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("records"))
