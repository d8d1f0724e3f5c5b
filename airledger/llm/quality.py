"""Quality filtering by importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on target documents and
one on the whole raw corpus. A document's importance weight is its likelihood ratio, normalized
to a common length. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement in proportion to their weights (Xie, Santurkar, Ma and Liang, "Data selection
for language models via importance resampling", 2023).

Both models are fitted on deduplicated texts. Otherwise a heavily duplicated text would dominate the
raw model with its own n-grams, and appear dissimilar to the target for that reason alone.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, log, struct, xxhash64
from xxhash import xxh3_64_intdigest

from airledger.llm.batches import (
    split_into_segments,
    flatten_bytes,
    run_start_mask,
    splitmix64,
    iter_text_chunks,
)
from airledger.llm.corpus import pack_rows, text_checksum, deterministic_uniform
from airledger.llm.ranking import with_rank
from airledger.operators.joins import fits_broadcast
from airledger.workspace import ScratchSpace, checkpoint

BUCKETS = 1 << 16
MAX_TARGET_DOCUMENTS = 200_000
# Pseudo-counts that shrink each bucket's ratio towards 1, limiting the influence of rare n-grams.
SMOOTHING = 16.0
# Each text's weight is normalized to this many n-grams; otherwise length would dominate sampling.
COMMON_LENGTH = 512
# The raw corpus is mostly good text too, so good documents have a ratio slightly above or below 1.
# The default sample size is the number of documents whose per-n-gram ratio meets this threshold.
MIN_IMPORTANCE_RATIO = 0.8

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_KINDS = np.array(
    [
        _WORD if byte > 127 or chr(byte).isalnum() else _SYMBOL if byte > 32 else _SPACE
        for byte in range(256)
    ],
    np.uint8,
)
_START_OF_TEXT, _SAME_AS_PREVIOUS = 1, 2


def ngram_buckets(
    texts: pa.Array, n_buckets: int = BUCKETS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row index and a two-row array of its unigram and bigram hash buckets.

    Tokens are case-sensitive runs of alphanumeric characters or of symbols. Any token that repeats
    its predecessor maps to a shared sentinel, so the model learns repetition as its own feature.
    """
    data, offsets = flatten_bytes(texts)
    kinds = _BYTE_KINDS[data]
    segments = split_into_segments(
        data, offsets, run_start_mask(kinds) & (kinds != _SPACE)
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(bytes.strip, segments.distinct)), np.uint64
    )
    row = np.repeat(np.arange(len(texts)), np.diff(segments.offsets))
    tokens = hashes[segments.which]
    is_first = run_start_mask(row)
    tokens[~run_start_mask(tokens) & ~is_first] = _SAME_AS_PREVIOUS
    previous = np.where(is_first, _START_OF_TEXT, np.roll(tokens, 1))
    return row, (np.stack([tokens, splitmix64(previous) ^ tokens]) % n_buckets).astype(
        np.intp
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate on ``text``, setting ``is_target`` if it is set on any row with that text.

    If the duplicate checksums are small enough to broadcast, only their texts are shuffled.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("text").agg(F.max("is_target").alias("is_target"))

    checksums = texts.groupBy(xxhash64("text").alias("checksum")).count()
    duplicates = checkpoint(checksums.filter(col("count") > 1).select("checksum"))
    if not fits_broadcast(duplicates):
        return deduplicate(texts)
    join_cond = xxhash64("text") == col("checksum")
    unique = texts.join(broadcast(duplicates), join_cond, "left_anti")
    return unique.unionByName(
        deduplicate(texts.join(broadcast(duplicates), join_cond, "left_semi"))
    )


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    n_buckets: int = BUCKETS,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
) -> np.ndarray:
    """Return each bucket's log probability ratio of the target model to the raw model.

    The raw model counts every distinct text in ``docs`` once. The target model counts those whose
    ``doc_id`` is in ``target_ids``, limited to a deterministic sample of ``max_target_documents``
    ids. If there is no target text, all log ratios are 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, n_buckets), np.int64)
        for chunk in iter_text_chunks(batches):
            row, ngrams = ngram_buckets(chunk["text"], n_buckets)
            is_target = chunk["is_target"].to_numpy(zero_copy_only=False)[row]
            raw += np.bincount(ngrams.ravel(), minlength=n_buckets)
            target += np.bincount(ngrams[:, is_target].ravel(), minlength=n_buckets)
        seen = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw[seen], "target": target[seen]}
        )

    ids = target_ids.select(col("doc_id").alias("target_id")).distinct()
    sample = ids.orderBy(xxhash64("target_id")).limit(max_target_documents)
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), col("doc_id") == col("target_id"), "left")
        .select("text", isnotnull("target_id").alias("is_target"))
    )
    counts = (
        _deduplicate_texts(texts)
        .mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw"), F.sum("target"))
        .toArrow()
    )
    seen, raw, target = (column.to_numpy() for column in counts.columns)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(n_buckets)
    log_ratios[seen] = np.log((target + SMOOTHING) / (expected + SMOOTHING))
    return log_ratios


def importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``version`` (text checksum), ``n_ngrams`` and ``log_weight`` per row."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            row, ngrams = ngram_buckets(chunk["text"], len(log_ratios))
            log_ratio_sums = np.bincount(
                row, log_ratios[ngrams].sum(axis=0), len(chunk)
            )
            ngram_counts = len(ngrams) * np.bincount(row, minlength=len(chunk))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "version": chunk["version"],
                    "n_ngrams": ngram_counts,
                    "log_weight": COMMON_LENGTH
                    * log_ratio_sums
                    / np.maximum(ngram_counts, 1),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_checksum(), "text")
    return texts.mapInArrow(
        score_batches, "doc_id long, version int, n_ngrams long, log_weight double"
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add each row's ``rank`` in a seeded weighted sample, and a ``keep`` flag for the top ``k``.

    Rows without n-grams rank last and are never kept.
    """
    noise = -log(-log(deterministic_uniform(seed, "doc_id", "version")))
    keyed = weights.withColumns(
        {"is_empty": col("n_ngrams") == 0, "key": -(col("log_weight") + noise)}
    )
    ranked = with_rank(keyed, "is_empty", "key", "doc_id")
    is_sampled = (col("rank") <= k) & ~col("is_empty")
    return ranked.select(*weights.columns, "rank", is_sampled.alias("keep"))


def resample_by_importance(
    docs: DataFrame, target_ids: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return ``doc_id, version, n_ngrams, log_weight, rank, keep`` for each row of ``docs``.

    ``k`` documents are kept. It defaults to the number that meet ``MIN_IMPORTANCE_RATIO``, which is
    all of them if there is no target. Null and empty texts are never kept. Duplicate rows and rows
    with a null id are scored like any other.
    """
    log_ratios = fit_log_ratios(docs, target_ids)
    with ScratchSpace(docs.sparkSession) as scratch:
        weights = scratch.save(importance_weights(docs, log_ratios))
        if k is None:
            meets_threshold = col("log_weight") >= COMMON_LENGTH * math.log(
                MIN_IMPORTANCE_RATIO
            )
            k = weights.filter((col("n_ngrams") > 0) & meets_threshold).count()
        return gumbel_top_k(weights, k, seed)


def filter_by_importance(
    docs: DataFrame, target_ids: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the full rows of ``docs`` selected by :func:`resample_by_importance`."""
    sampled = resample_by_importance(docs, target_ids, k, seed).filter("keep")
    join_key = struct(col("doc_id").cast("long").alias("id"), "version").alias(
        "identity"
    )
    packed_rows = pack_rows(docs, "doc_id", text_checksum()).select(join_key, "row")
    return packed_rows.join(sampled.select(join_key), "identity", "left_semi").select(
        "row.*"
    )
