"""Read flight records as a stream and apply each micro-batch exactly once.

Records can arrive months late and must not be dropped, so a watermark could never evict operator
state. Instead, the jobs persist state in their own tables, and each batch reads only the monthly
partitions it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from airledger.session import configure, bulk_file_listing
from airledger.sources.schemas import LANDING_SCHEMAS
from airledger.sources.snapshot import Snapshot

# Process a backlog in batches of about this size to limit the work lost on an interruption.
BATCH_LIMIT = {"maxBytesPerTrigger": 256 * 2**30}

BatchUpdate = Callable[[Snapshot, DataFrame], object]


def stream_records(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream raw flight records from Parquet files as they arrive in a folder."""
    reader = configure(spark).readStream.schema(LANDING_SCHEMAS["flights_raw"])
    return reader.options(**(options or BATCH_LIMIT)).parquet(path)


def read_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flights landing table; the glob allows either a single file or a folder."""
    return stream_records(spark, data_dir + "/{flights_raw.parquet}")


def run_stream(writer: DataStreamWriter, folder: str, every: str | None = None) -> None:
    """Process all available files and return, or keep running with trigger interval ``every``.

    The streaming checkpoint is stored in ``folder``, alongside the tables it tracks.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_batches(
    stream: DataFrame, folder: str, update_fn: BatchUpdate, every: str | None = None
) -> Snapshot:
    """Stage each batch's changes with ``update_fn`` and commit them to the tables in ``folder``.

    Spark replays the last batch after an interruption. The batch ID is committed with the changes,
    so a replayed batch is applied only if it has not already been committed.

    Spark does not prune stream columns based on what ``update_fn`` uses, so select them beforehand.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = Snapshot(batch_df.sparkSession, folder)
        if batch_id < tables.last_batch:
            raise RuntimeError(
                f"the stream's progress is older than the tables in {folder}"
            )
        if batch_id > tables.last_batch:
            update_fn(tables, batch_df)
            tables.commit(batch_id)

    with bulk_file_listing(stream.sparkSession):
        run_stream(stream.writeStream.foreachBatch(process_batch), folder, every)
    return Snapshot(stream.sparkSession, folder)
