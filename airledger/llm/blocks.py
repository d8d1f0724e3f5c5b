"""Shuffle large numbers of small records as compressed blocks instead of individual Spark rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from airledger.llm.batches import run_start_mask

BLOCK_SCHEMA = "bucket long, block binary"
# Bytes each task buffers before partitioning, to produce fewer blocks that compress well.
_BUFFER_BYTES = 32 << 20

HashedRecords = tuple[np.ndarray, np.ndarray]


def _blocks(batches: list[HashedRecords], num_buckets: int) -> pa.RecordBatch:
    records, hashes = map(np.concatenate, zip(*batches))
    bucket_ids = ((hashes >> 32) % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    compress = zstandard.ZstdCompressor().compress
    blocks = [
        compress(records.take(indices).tobytes())
        for indices in np.split(order, starts)[1:]
    ]
    block_bucket_ids = bucket_ids[order[starts]].astype(np.int64)
    return pa.record_batch(
        {"bucket": block_bucket_ids, "block": pa.array(blocks, pa.binary())}
    )


def partition_by_hash(
    batches: Iterable[HashedRecords], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition structured arrays into compressed blocks, yielding ``BLOCK_SCHEMA`` batches."""
    buffer, buffered_bytes = [], 0
    for records, hashes in batches:
        buffer.append((records, hashes))
        buffered_bytes += records.nbytes + hashes.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield _blocks(buffer, num_buckets)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _blocks(buffer, num_buckets)


def apply_per_bucket(
    blocks_df: DataFrame,
    dtype: np.dtype,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Decompress each bucket's blocks and apply ``func`` to its records."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        return func(
            np.frombuffer(b"".join(map(decompress, bucket["block"].to_pylist())), dtype)
        )

    return blocks_df.groupBy("bucket").applyInArrow(process_bucket, schema)
