"""Parquet tables and SQL views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger.session import configure
from airledger.sources.schemas import LANDING_SCHEMAS


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return configure(spark).read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landing table ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", LANDING_SCHEMAS[name])


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can recognise as empty."""
    return configure(spark).createDataFrame([], schema).limit(0)


def publish_as_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
