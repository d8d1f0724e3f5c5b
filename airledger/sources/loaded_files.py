"""Manifest of the source files loaded into a table, committed atomically with their rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airledger.operators.joins import join_stored_dimension
from airledger.sources.snapshot import Snapshot

LOADED_FILES = "loaded_files"

# A delivery (``source_file``) may span several files. A null ``loaded_name`` matches all of them.
_SCHEMA = "source_file string, loaded_name string"
_SAME_FILE_CONDITION = "loaded_name IS NULL OR loaded_name = file_name"


def read_loaded_files(snapshot: Snapshot) -> DataFrame:
    """Read the manifest, which lists every ``source_file`` marked as loaded."""
    return snapshot.read(LOADED_FILES, _SCHEMA)


def mark_files_loaded(snapshot: Snapshot, df: DataFrame) -> None:
    """Stage a manifest entry for each ``source_file``, scoped to ``file_name`` if present."""
    name = col("file_name") if "file_name" in df.columns else lit(None).cast("string")
    snapshot.append(
        LOADED_FILES, df.select("source_file", name.alias("loaded_name")).distinct()
    )


def filter_loaded_lines(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Return the lines from files marked as loaded."""
    return join_stored_dimension(
        lines,
        read_loaded_files(snapshot),
        ["source_file"],
        "left_semi",
        _SAME_FILE_CONDITION,
    )


def filter_unloaded_lines(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Return the lines from files not yet marked as loaded."""
    if not snapshot.parts(LOADED_FILES):
        return lines
    return join_stored_dimension(
        lines,
        read_loaded_files(snapshot),
        ["source_file"],
        "left_anti",
        _SAME_FILE_CONDITION,
    )
