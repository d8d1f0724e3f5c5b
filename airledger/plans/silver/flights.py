"""Load the flight feed's JSON files into the silver flights table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when
from pyspark.sql.types import DataType

from airledger.functions.headers import camel_name, normalize_column_names
from airledger.functions.json_text import (
    escape_numbers,
    unescape_numbers,
    with_json_records,
)
from airledger.operators.cleaning import with_column_evaluated_once
from airledger.plans.silver.table import (
    FLIGHTS,
    UNREADABLE,
    to_silver,
    flight_partition_label,
    open_flights,
    read_silver_flights,
)
from airledger.sources.loaded_files import mark_files_loaded, filter_unloaded_lines
from airledger.sources.schemas import build_schema
from airledger.sources.snapshot import Snapshot
from airledger.sources.text_files import read_lines

# The field names in the flight feed's JSON files.
FEED_FIELDS = (
    "ICAOEmpresaAérea",
    "NúmeroVoo",
    "CódigoTipoLinha",
    "ICAOAeródromoOrigem",
    "ICAOAeródromoDestino",
    "PartidaPrevista",
    "PartidaReal",
    "ChegadaPrevista",
    "ChegadaReal",
    "SituaçãoVoo",
    "CódigoJustificativa",
)

FILE_COLUMNS = ("source_file", "file_name")
UNREADABLE_LINES_SCHEMA = build_schema(["source_file", "unreadable_line"])


def parse_json_records(lines: DataFrame, schema: DataType) -> DataFrame:
    """Parse JSON lines into one row per ``record`` using ``schema``, leaving numbers escaped.

    A malformed line instead yields one row with its text in ``unreadable_line``, so each line is
    parsed only once, whether or not it is valid.
    """
    escaped = with_column_evaluated_once(
        lines, "json", escape_numbers(col("line_text"))
    )
    parsed = with_json_records(escaped, "json", schema, "records")
    malformed_line = when(isnull("records"), coalesce("line_text", lit("")))
    flagged = parsed.select(
        *FILE_COLUMNS, malformed_line.alias("unreadable_line"), "records"
    )
    record = explode(coalesce("records", array(lit(None))))
    return flagged.select(*FILE_COLUMNS, "unreadable_line", record.alias("record"))


def parse_feed_records(lines: DataFrame) -> DataFrame:
    """Parse the known feed fields into snake-case string columns via :func:`parse_json_records`."""
    name_pairs = zip(FEED_FIELDS, normalize_column_names(FEED_FIELDS, camel_name))
    fields = (
        unescape_numbers(col("record")[raw_name]).alias(name)
        for raw_name, name in name_pairs
    )
    records = parse_json_records(lines, build_schema(FEED_FIELDS))
    return records.select(*FILE_COLUMNS, *fields, "unreadable_line")


def stage_feed_records(tables: Snapshot, records: DataFrame) -> None:
    """Stage parsed records and malformed lines, and mark their source files as loaded.

    Each file covers roughly one month, so no shuffle is needed.
    """
    partition = when(isnull("unreadable_line"), flight_partition_label()).otherwise(
        UNREADABLE
    )
    mark_files_loaded(
        tables, tables.append(FLIGHTS, to_silver(records), partition, gather=False)
    )


def stage_flight_lines(tables: Snapshot, lines: DataFrame) -> None:
    """Stage records from unloaded JSON files, keeping only the known fields."""
    stage_feed_records(tables, parse_feed_records(filter_unloaded_lines(tables, lines)))


def load_flights(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Overwrite the silver flights table with the records of all JSON files in ``landing``."""
    tables = open_flights(spark, folder)
    tables.clear()
    stage_flight_lines(tables, read_lines(spark, landing))
    tables.commit()
    return read_silver_flights(spark, folder)


def read_unreadable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the malformed lines quarantined by previous loads."""
    return open_flights(spark, folder).read(
        FLIGHTS, UNREADABLE_LINES_SCHEMA, [UNREADABLE]
    )
