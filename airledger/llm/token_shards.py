"""Sharded storage for a tokenised corpus, supporting full reads and search without decoding.

A shard is one zstandard-compressed Parquet file with a single row. It stores the token ids of
consecutive whole documents as the ``planes`` of a wavelet matrix, with ``doc_ids`` and ``doc_ends``
marking document boundaries. Spark writes the files, so a lost executor leaves no partial output.
A small manifest records each shard's start offset in the global token stream.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, spark_partition_id
from tokenizers import Tokenizer

from airledger.llm.batches import (
    binary_array,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    iter_text_chunks,
)
from airledger.llm.wavelet import WaveletMatrix
from airledger.llm.words import encode_texts, broadcast_tokenizer
from airledger.operators.joins import join_dimension
from airledger.operators.skew import shuffle_tasks
from airledger.sources.tables import read_parquet

SHARD_TOKENS = 1 << 21

_SHARD_KEY = ["part", "shard"]
_SHARD_SCHEMA = (
    "part int, shard int, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "planes array<binary>"
)
_MANIFEST_SCHEMA = "part int, shard int, start long"


class _Shard(NamedTuple):
    start: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix


def _group_into_shards(
    documents: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Group consecutive documents into shards, closing each once it reaches ``shard_tokens``."""
    pending, remaining = [], shard_tokens
    for batch in documents:
        while len(batch):
            cumulative_tokens = np.cumsum(
                batch["token_ids"].value_lengths().to_numpy() + 1
            )
            num_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining)) + 1, len(batch)
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining = remaining - cumulative_tokens[num_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], shard_tokens
    if pending:
        yield pa.Table.from_batches(pending)


def _build_shard_row(shard_id: int, documents: pa.Table, eos_id: int) -> pa.RecordBatch:
    ids, offsets = flatten_lists(documents["token_ids"].combine_chunks())
    matrix = WaveletMatrix.of(np.insert(ids, offsets[1:], eos_id))
    list_offsets = sizes_to_offsets([len(documents)])
    return pa.record_batch(
        {
            "part": pa.array([documents["part"][0]], pa.int32()),
            "shard": pa.array([shard_id], pa.int32()),
            "n_tokens": [matrix.length],
            "doc_ids": list_array(documents["doc_id"].to_numpy(), list_offsets),
            "doc_ends": list_array(
                sizes_to_offsets(np.diff(offsets) + 1)[1:], list_offsets
            ),
            "planes": pa.array([matrix.planes], pa.list_(pa.binary())),
        }
    )


def _build_manifest(shards: DataFrame) -> DataFrame:
    """Compute each shard's ``start`` from prefix sums within partitions and over their totals."""
    size = col("n_tokens")
    parts = shards.groupBy("part").agg(F.sum(size).alias("n_tokens"))
    parts = parts.select(
        "part", (F.sum(size).over(Window.orderBy("part")) - size).alias("before")
    )
    local_offset = F.sum(size).over(Window.partitionBy("part").orderBy("shard")) - size
    return shards.join(parts, "part").select(
        *_SHARD_KEY, (local_offset + col("before")).alias("start")
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each text's token ids and ``eos_id`` to a new ``folder``, by ascending ``doc_id``.

    Null or empty text produces only ``eos_id``. Duplicate rows are preserved, and rows with a null
    id are dropped. The manifest is written last, so its presence means the output is complete.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)

    def encode(chunk: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = encode_texts(chunk["text"], tokenizer_bc.value)
        return chunk.drop_columns("text").append_column("token_ids", token_ids)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _group_into_shards(
            map(encode, iter_text_chunks(batches)), shard_tokens
        )
        for shard_id, documents in enumerate(shards):
            yield _build_shard_row(shard_id, documents, eos_id)

    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .filter(isnotnull("doc_id"))
        .repartitionByRange(shuffle_tasks(docs), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", spark_partition_id())
    )
    writer = sorted_docs.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.parquet(f"{folder}/shards", compression="zstd")
    _build_manifest(
        read_parquet(spark, f"{folder}/shards", _SHARD_SCHEMA)
    ).write.parquet(f"{folder}/manifest")


def _map_shards(
    spark: SparkSession,
    folder: str,
    func: Callable[[_Shard], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which yields column batches, to each shard in the task that reads it."""

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            matrix = WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py())
            offsets = np.append(0, row["doc_ends"].values.to_numpy())
            shard = _Shard(
                row["start"].as_py(), row["doc_ids"].values.to_numpy(), offsets, matrix
            )
            yield from map(pa.record_batch, func(shard))

    shards = read_parquet(spark, f"{folder}/shards", _SHARD_SCHEMA)
    manifest = read_parquet(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)
    return join_dimension(shards, manifest, _SHARD_KEY, "inner").mapInArrow(
        process_shards, schema
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset and token ``ids``, including EOS.

    The ids are packed as little-endian unsigned 32-bit integers, the format trainers memory-map.
    """

    def decode(shard: _Shard) -> Iterator[dict]:
        data = shard.matrix.decode().astype("<u4").view(np.uint8)
        ids = binary_array(data, 4 * shard.offsets)
        yield {
            "doc_id": shard.doc_ids,
            "start": shard.start + shard.offsets[:-1],
            "ids": ids,
        }

    return _map_shards(spark, folder, decode, "doc_id long, start long, ids binary")


def count_tokens(
    spark: SparkSession, folder: str, token_ids: Sequence[int]
) -> DataFrame:
    """Count each given token with two rank queries per plane and shard, omitting zero counts."""
    unique_ids = sorted(set(token_ids))

    def count(shard: _Shard) -> Iterator[dict]:
        counts = np.array(
            [shard.matrix.count(token_id) for token_id in unique_ids], np.int64
        )
        yield {
            "token_id": np.array(unique_ids, np.int64)[counts > 0],
            "count": counts[counts > 0],
        }

    counts = _map_shards(spark, folder, count, "token_id long, count long")
    return counts.groupBy("token_id").agg(F.sum("count").alias("count"))


def find_token(spark: SparkSession, folder: str, token_id: int) -> DataFrame:
    """Return the ``doc_id``, in-document ``offset`` and global ``position`` of each occurrence."""

    def locate(shard: _Shard) -> Iterator[dict]:
        positions = shard.matrix.locate(token_id)
        doc_idx = np.searchsorted(shard.offsets, positions, "right") - 1
        offset = positions - shard.offsets[doc_idx]
        yield {
            "doc_id": shard.doc_ids[doc_idx],
            "offset": offset,
            "position": shard.start + positions,
        }

    return _map_shards(spark, folder, locate, "doc_id long, offset long, position long")


def tokens_at(spark: SparkSession, folder: str, positions: Sequence[int]) -> DataFrame:
    """Return the ``token_id`` at each global ``position``, skipping out-of-range positions."""
    requested = np.unique(np.array(positions, np.int64))

    def access(shard: _Shard) -> Iterator[dict]:
        in_shard = requested[
            (shard.start <= requested) & (requested < shard.start + shard.matrix.length)
        ]
        yield {
            "position": in_shard,
            "token_id": shard.matrix.access(in_shard - shard.start),
        }

    return _map_shards(spark, folder, access, "position long, token_id long")
