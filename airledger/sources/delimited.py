"""Read and write semicolon-delimited CSV with a header, preserving whitespace and quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger.session import configure

SEPARATOR = ";"

_DIALECT = {
    "header": "true",
    "sep": SEPARATOR,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | bool
) -> DataFrame:
    """Read semicolon-delimited files with an explicit schema; empty fields become null."""
    return (
        configure(spark)
        .read.schema(schema)
        .options(**{**_DIALECT, **options})
        .csv(path)
    )


def write_delimited_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Write semicolon-delimited files, overwriting only the partitions present in ``df``."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.options(**_DIALECT).csv(path, mode="overwrite")
