"""Read landing text files as lines tagged with their source file name.

A landing folder stores each source file either as a plain file or as a Spark-written
``source_file=<name>`` partition directory of part files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from airledger.session import configure, bulk_file_listing

# Spark's directory name for an empty partition value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def _source_file_name() -> Column:
    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = col("_metadata.file_path")
    file_name = col("_metadata.file_name")
    partition = substring_index(substring_index(path, "/source_file=", -1), "/", 1)
    # The directory name is escaped twice: as a partition value and as part of a URI.
    unescaped = when(partition.contains("%"), unescape(unescape(partition)))
    partition = unescaped.when(partition == _DEFAULT_PARTITION, "").otherwise(partition)
    file_name = when(file_name.contains("%"), unescape(file_name)).otherwise(file_name)
    return when(path.contains("/source_file="), partition).otherwise(file_name)


def _select_lines(raw_df: DataFrame) -> DataFrame:
    text = col("value")
    without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return raw_df.select(
        _source_file_name().alias("source_file"),
        without_cr.alias("line_text"),
        *(
            f"_metadata.{name}"
            for name in ("file_name", "file_path", "file_block_start")
        ),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under a folder as ``source_file``, ``line_text`` and file metadata columns.

    Lines end in LF or CRLF; any other carriage return is preserved. A byte-order mark at the
    start of a file identifies its encoding and is stripped from the first line.
    """
    with bulk_file_listing(spark):
        return _select_lines(
            configure(spark).read.options(**_READ_OPTIONS).text(folder)
        )


def stream_lines(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Stream lines from files as they arrive in the folder; see :func:`read_lines`."""
    with bulk_file_listing(spark):
        return _select_lines(
            configure(spark).readStream.options(**_READ_OPTIONS, **options).text(folder)
        )


def with_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` sort key for lines within a file. Call this directly after reading.

    Positions are only valid within one scan, so materialize the result before reusing it.
    """
    row_id = monotonically_increasing_id().alias("row")
    return lines.withColumn("position", struct("file_block_start", row_id))


def get_first_lines(lines: DataFrame, file_col: str, position_col: str) -> DataFrame:
    """Return the position and text of each file's first line, treating null text as empty."""
    first_line = F.min(
        struct(position_col, coalesce("line_text", lit("")).alias("line_text"))
    )
    return (
        lines.groupBy(file_col)
        .agg(first_line.alias("first"))
        .select(file_col, "first.*")
    )
