"""Corpus table schemas and readers, and expressions for identifying and sampling documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, struct, xxhash64

from airledger.sources.tables import read_parquet

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Spark's default batch sizes assume small rows. These limit task memory usage on long texts.
LONG_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def apply_long_row_settings(spark: SparkSession) -> SparkSession:
    """Apply any ``LONG_ROW_SETTINGS`` not already set on the session. Results are unaffected."""
    for key, value in LONG_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table at ``<data_dir>/<name>.parquet``."""
    return read_parquet(
        apply_long_row_settings(spark),
        f"{data_dir}/{name}.parquet",
        CORPUS_TABLES[name],
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def text_checksum() -> Column:
    """Hash ``text`` so a document's result is not applied to different text with the same ID."""
    return F.hash("text").alias("version")


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value strictly between 0 and 1, determined only by the seed and keys.

    Unlike ``rand``, it is independent of partitioning, so task retries and reruns are reproducible.
    """
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(1 << 52)


def pack_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the keys and nest all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(*keys, struct("*").alias("row"))
