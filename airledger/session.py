"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Required for correctness: source timestamps are UTC, and JSON objects may have duplicate keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this encoding has statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative and streaming jobs repeat stages; these let identical stages reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression more than doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode the data is small and fixed overhead dominates: task counts, zeroing large memory
# pages, and the subprocess that Hadoop spawns for every local file and checksum file.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.artifact.isolation.enabled": "false",
}


def is_local(master: str) -> bool:
    """Return whether a master URL selects single-process local mode."""
    return master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results. Called by every reader in this package."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting for the duration of the ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core in the ``with`` block, unless already configured.

    By default Spark starts one task per path, whose overhead outweighs the file name it returns.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    parallelism = spark.conf.get(name, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return temporary_setting(spark, name, parallelism)


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the current config plus overrides, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    runtime_overrides = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    for name, value in {**runtime_overrides, **settings}.items():
        new_session.conf.set(name, value)
    return new_session


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs; ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("airledger").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return configure(builder.config(map=dict(settings or {})).getOrCreate())
