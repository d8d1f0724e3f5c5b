"""Load the silver airlines table from the registry's semicolon-delimited exports.

Spark's CSV reader applies one file's header to all files and cannot reject a single file, so an
export with swapped columns would load silently, and a line with thousands of fields fails the job.
The files are read as text lines instead, and each file is validated against its own header.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DateType

from airledger.columns import CODE_PAIR, DECISION_DATE, REGISTRY_FIELDS
from airledger.functions.headers import label_name, apply_name_rule
from airledger.functions.text import empty_to_null
from airledger.operators.cleaning import split_pair, parse_date_columns
from airledger.operators.joins import join_stored_dimension
from airledger.sources.delimited import SEPARATOR
from airledger.sources.loaded_files import (
    LOADED_FILES,
    mark_files_loaded,
    filter_unloaded_lines,
)
from airledger.sources.schemas import build_schema
from airledger.sources.snapshot import Snapshot
from airledger.sources.text_files import get_first_lines, read_lines, with_position
from airledger.workspace import ScratchSpace, materialize

_LISTINGS = "listings"
_ACCEPTED = "accepted"
_REFUSED = "refused"

SILVER_AIRLINES_SCHEMA = build_schema(
    [
        *(name for name in REGISTRY_FIELDS if name != CODE_PAIR),
        "icao",
        "iata",
        "source_file",
    ],
    **{DECISION_DATE: DateType()},
)
REJECTED_LINES_SCHEMA = build_schema(["source_file", "fault", "refused_line"])


def parse_header_columns(headers: DataFrame, file_col: str) -> DataFrame:
    """Explode each file's header into one row per column, with normalised and expected names."""
    header_fields = posexplode(split("line_text", SEPARATOR)).alias("index", "raw_name")
    return headers.select(file_col, header_fields).select(
        file_col,
        (col("index") + 1).alias("column_no"),
        "raw_name",
        apply_name_rule(label_name, "raw_name").alias("column_name"),
        get(lit(list(REGISTRY_FIELDS)), "index").alias("expected_name"),
    )


def _with_header(
    lines: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the file's normalised header ``names`` and an ``is_header`` flag to each line."""
    lines = materialize_fn(lines)
    headers = get_first_lines(lines, "file_path", "position").select(
        struct("file_path", col("position").alias("header_position")).alias("file"),
        "line_text",
    )
    column_names = sort_array(collect_list(struct("column_no", "column_name")))[
        "column_name"
    ]
    file_headers = (
        parse_header_columns(headers, "file")
        .groupBy("file")
        .agg(column_names.alias("names"))
    )
    joined = join_stored_dimension(
        lines,
        materialize_fn(file_headers.select("file.*", "names")),
        ["file_path"],
        "inner",
    )
    return joined.withColumn("is_header", col("position") == col("header_position"))


def scan_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse all non-blank data lines into string columns, using each file's own header.

    Unlike a load, this rejects no lines. A field is null if it is empty, if the line is too short,
    or if its name is missing from or duplicated in the header.
    """
    lines = _with_header(with_position(read_lines(spark, landing_dir)), materialize)
    rows = lines.filter(~col("is_header") & (trim("line_text") != ""))
    fields = []
    for name in REGISTRY_FIELDS:
        is_unique = array_size("names") - array_size(array_remove("names", name)) == 1
        value = get("fields", array_position("names", name).cast("int") - 1)
        fields.append(when(is_unique, empty_to_null(value)).alias(name))
    return rows.withColumn("fields", split("line_text", SEPARATOR)).select(fields)


def _parse_silver_rows(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed rows; invalid lines keep their raw text and get a ``fault``."""
    validated = lines.withColumn(
        "header_ok", col("names") == lit(list(REGISTRY_FIELDS))
    )
    is_valid_header = col("header_ok") & col("is_header")
    rejection_reason = when(~col("header_ok"), "header").when(
        array_size("fields") != len(REGISTRY_FIELDS), "field_count"
    )
    rows = (
        validated.filter(~is_valid_header)
        .withColumn("fields", split("line_text", SEPARATOR))
        .withColumn("fault", rejection_reason)
        .select(
            *(
                when(isnull("fault"), empty_to_null(get("fields", index))).alias(name)
                for index, name in enumerate(REGISTRY_FIELDS)
            ),
            "source_file",
            "file_name",
            "fault",
            when(isnotnull("fault"), col("line_text")).alias("refused_line"),
        )
    )
    return parse_date_columns(
        split_pair(rows, CODE_PAIR, "icao", "iata"), [DECISION_DATE]
    )


def open_airlines(spark: SparkSession, folder: str) -> Snapshot:
    """Open the table in ``folder`` for staging changes; fail if it has an unexpected layout."""
    return Snapshot(spark, folder).holding_only(_LISTINGS, LOADED_FILES, "streams")


def stage_registry_lines(tables: Snapshot, lines: DataFrame) -> None:
    """Stage the listings and rejected lines from new files, and mark those files as loaded."""
    new_lines = filter_unloaded_lines(tables, with_position(lines))
    with ScratchSpace(lines.sparkSession) as scratch:
        rows = _parse_silver_rows(_with_header(new_lines, scratch.save))
        partition_label = when(isnull("fault"), _ACCEPTED).otherwise(_REFUSED)
        mark_files_loaded(
            tables, tables.append(_LISTINGS, rows, partition_label, gather=False)
        )


def load_airlines(spark: SparkSession, landing_dir: str, folder: str) -> DataFrame:
    """Overwrite the silver airlines table with the listings from all files in ``landing_dir``."""
    tables = open_airlines(spark, folder)
    tables.clear()
    stage_registry_lines(tables, read_lines(spark, landing_dir))
    tables.commit()
    return read_silver_airlines(spark, folder)


def read_silver_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted listings; fail if no load has completed."""
    return (
        open_airlines(spark, folder)
        .loaded()
        .read(_LISTINGS, SILVER_AIRLINES_SCHEMA, [_ACCEPTED])
    )


def read_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines rejected during loading for an invalid ``header`` or ``field_count``."""
    return open_airlines(spark, folder).read(
        _LISTINGS, REJECTED_LINES_SCHEMA, [_REFUSED]
    )
