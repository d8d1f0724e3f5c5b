"""Exact substring deduplication across documents, using a suffix array of the corpus.

The corpus is parsed into prefix-free phrases (see ``prefix_free``), and its suffix array is built
in independent partitions, one per bucket of triggers:

1. Count triggers and filter out phrases whose trigger occurs in only one document.
2. Shuffle the remaining phrases, with their trailing context, by closing trigger.
3. In each bucket, combine the suffix arrays of the dictionary and the parse into corpus order.
   Equal windows are then adjacent; mark all but those with the smallest ``doc_id`` as duplicates.
4. Merge the duplicate windows into spans per document and remove them from its text.

Hashes are only used for partitioning; equality is checked on bytes. Phrases are deduplicated
map-side, so only the earliest occurrence is sent to its trigger's bucket. If a trigger is still
hot, its suffixes are partitioned individually by their full window, which avoids skew however
much of the corpus contains the same boilerplate.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from airledger.llm.batches import (
    expand_counts,
    flatten_bytes,
    flatten_lists,
    list_array,
    run_start_mask,
    splitmix64,
    iter_text_chunks,
)
from airledger.llm.blocks import (
    BLOCK_SCHEMA,
    HashedRecords,
    partition_by_hash,
    apply_per_bucket,
)
from airledger.llm.corpus import pack_rows, text_checksum
from airledger.llm.prefix_free import PrefixFreeParser, slice_padded_rows, hash_rows
from airledger.operators.skew import shuffle_tasks
from airledger.session import temporary_setting
from airledger.workspace import ScratchSpace, materialize

MIN_BYTES = 50
# These settings tune the amount of work per group and do not affect results.
TEXT_BYTES_PER_BUCKET = 4 << 20
PHRASES_PER_BUCKET = 16_000
MAX_HOT_TRIGGERS = 1 << 20

_BUCKETS_PER_TASK = 4
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A trigger occurrence in a document. After map-side aggregation, one record holds the totals;
# the others have ``documents`` set to 0, are known to be shared and always pass the filter.
_TRIGGER_COUNT_DTYPE = np.dtype(
    [("key", "<i4"), ("documents", "<i4"), ("count", "<i4"), ("doc_id", "<i8")]
)
_SHARED_TRIGGERS_SCHEMA = (
    "doc_id long, triggers array<int>, crowded_key int, count long"
)
_DUPLICATE_SPANS_SCHEMA = "doc_id long, version int, start int, end int"


def _phrase_dtype(parser: PrefixFreeParser) -> np.dtype:
    """Return the dtype of a phrase occurrence.

    A ``lead`` of 0 marks the whole phrase as a known duplicate from an earlier document. A record
    can also represent a run of nearby repeats, the last starting ``extent`` bytes after the first.
    """
    location_fields = [
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("extent", "<i4"),
    ]
    return np.dtype(
        [
            *location_fields,
            ("lead", "<i2"),
            ("size", "<i2"),
            ("text", "u1", parser.width),
        ]
    )


def _num_buckets(df: DataFrame, min_buckets: float) -> int:
    return max(math.ceil(min_buckets), _BUCKETS_PER_TASK * shuffle_tasks(df))


def _has_key_in(hashes: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    keys = hashes.astype(np.int32)
    return np.searchsorted(sorted_keys, keys) != np.searchsorted(
        sorted_keys, keys, "right"
    )


def _hash_doc_ids(records: np.ndarray) -> np.ndarray:
    return splitmix64(records["doc_id"].astype(np.uint64))


def _extract_triggers(
    batches: Iterable[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[HashedRecords]:
    """Yield blocks of trigger occurrence records with their hashes."""
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        for parsed in parser.parse(data, offsets):
            hashes = parser.trigger_hashes(data, parsed.start + parsed.lead)
            records = np.ones(len(hashes), _TRIGGER_COUNT_DTYPE)
            records["key"], records["doc_id"] = (
                hashes,
                chunk["doc_id"].to_numpy()[parsed.row],
            )
            yield records, hashes


def _combine_trigger_counts(blocks: Iterable[HashedRecords]) -> Iterator[HashedRecords]:
    """Pre-aggregate to one record per trigger and document, with totals on each trigger's first.

    That record is buffered while the trigger keeps recurring, so a task emits a hot key once.
    """
    pending = np.empty(0, _TRIGGER_COUNT_DTYPE), np.empty(0, np.uint64)
    for block in blocks:
        records, hashes = map(np.concatenate, zip(pending, block))
        order = np.argsort(hashes, kind="stable")
        records = records.take(order)
        hashes = hashes[order]
        counts = np.add.reduceat(
            records["count"], np.flatnonzero(run_start_mask(hashes))
        )
        pair_starts = np.flatnonzero(
            run_start_mask(hashes) | run_start_mask(records["doc_id"])
        )
        records = records.take(pair_starts)
        hashes = hashes[pair_starts]
        group_starts = np.flatnonzero(run_start_mask(hashes))
        doc_counts = np.add.reduceat(records["documents"], group_starts)
        records["documents"] = records["count"] = 0
        records["documents"][group_starts], records["count"][group_starts] = (
            doc_counts,
            counts,
        )
        is_pending = np.zeros(len(records), bool)
        is_pending[group_starts] = np.diff(group_starts, append=len(records)) > 1
        pending = records.compress(is_pending), hashes[is_pending]
        yield records.compress(~is_pending), hashes[~is_pending]
    yield pending


def _filter_shared_triggers(records: np.ndarray, hot_threshold: int) -> pa.Table:
    """Return the keys of each document's shared ``triggers``, plus one row per hot trigger."""
    keys, key_idx = np.unique(records["key"], return_inverse=True)
    counts = np.bincount(key_idx, records["count"]).astype(np.int64)
    doc_counts = np.bincount(key_idx, records["documents"])
    shared = records[(doc_counts[key_idx] > 1) | (records["documents"] == 0)]
    shared = shared.take(np.argsort(shared["doc_id"]))
    starts = np.flatnonzero(run_start_mask(shared["doc_id"]))
    triggers = list_array(shared["key"].copy(), np.append(starts, len(shared)))
    doc_triggers = pa.table({"doc_id": shared["doc_id"][starts], "triggers": triggers})
    is_hot = counts > hot_threshold
    hot_triggers = pa.table({"crowded_key": keys[is_hot], "count": counts[is_hot]})
    return pa.concat_tables([doc_triggers, hot_triggers], promote_options="default")


def _find_shared_triggers(
    texts: DataFrame, parser: PrefixFreeParser, hot_threshold: int
) -> DataFrame:
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = _num_buckets(texts, total_bytes / TEXT_BYTES_PER_BUCKET)

    def partition_triggers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hashed_records = (
            (
                records,
                np.where(records["documents"] > 0, hashes, _hash_doc_ids(records)),
            )
            for records, hashes in _combine_trigger_counts(
                _extract_triggers(batches, parser)
            )
        )
        return partition_by_hash(hashed_records, num_buckets)

    blocks = texts.select("doc_id", "text").mapInArrow(partition_triggers, BLOCK_SCHEMA)
    return apply_per_bucket(
        blocks,
        _TRIGGER_COUNT_DTYPE,
        lambda records: _filter_shared_triggers(records, hot_threshold),
        _SHARED_TRIGGERS_SCHEMA,
    )


def _extract_shared_phrases(
    chunk: pa.RecordBatch, parser: PrefixFreeParser
) -> Iterator[np.ndarray]:
    """Yield the phrase occurrences whose closing trigger is in the chunk's ``triggers``."""
    data, offsets = flatten_bytes(chunk["text"])
    shared_keys = np.unique(flatten_lists(chunk["triggers"])[0])
    for parsed in parser.parse(data, offsets):
        is_shared = _has_key_in(
            parser.trigger_hashes(data, parsed.start + parsed.lead), shared_keys
        )
        row, start, lead, size = (field[is_shared] for field in parsed)
        phrases = np.zeros(len(row), _phrase_dtype(parser))
        for name in ("doc_id", "version"):
            phrases[name] = chunk[name].to_numpy()[row]
        phrases["start"], phrases["lead"], phrases["size"] = (
            start - offsets[row],
            lead,
            size,
        )
        phrases["text"] = slice_padded_rows(data, start, size, parser.width)
        yield phrases


def _mark_local_duplicates(
    blocks: Iterable[np.ndarray], parser: PrefixFreeParser
) -> Iterator[np.ndarray]:
    """Set ``lead`` to 0 for phrases also found in an earlier document in the block or buffer.

    The earliest occurrence is buffered while duplicates keep arriving, so a task emits a hot phrase
    once. Equal occurrences at most a window apart, as in a long run of one character, are merged.
    """
    pending = np.empty(0, _phrase_dtype(parser))
    for block in blocks:
        phrases = np.concatenate([pending, block.compress(block["lead"] > 0)])
        sort_keys = (
            phrases["start"],
            phrases["version"],
            phrases["doc_id"],
            hash_rows(phrases["text"]),
        )
        phrases = phrases.take(np.lexsort(sort_keys))
        is_group_start = run_start_mask(phrases["size"])
        is_group_start[1:] |= (phrases["text"][1:] != phrases["text"][:-1]).any(axis=1)
        group = np.cumsum(is_group_start) - 1
        group_starts = np.flatnonzero(is_group_start)
        is_duplicate = (
            phrases["doc_id"]
            > np.minimum.reduceat(phrases["doc_id"], group_starts)[group]
        )
        is_pending = (
            is_group_start
            & ~is_duplicate
            & np.logical_or.reduceat(is_duplicate, group_starts)[group]
        )
        phrases["lead"][is_duplicate] = phrases["text"][is_duplicate] = 0

        has_gap = np.diff(phrases["start"], prepend=0) > parser.window
        breaks_run = (
            run_start_mask(phrases["doc_id"])
            | run_start_mask(phrases["version"])
            | has_gap
        )
        run_starts = np.flatnonzero(is_group_start | breaks_run)
        last_starts = np.maximum.reduceat(
            phrases["start"] + phrases["extent"], run_starts
        )
        phrases = phrases.take(run_starts)
        is_pending = is_pending[run_starts]
        phrases["extent"] = last_starts - phrases["start"]
        pending = phrases.compress(is_pending)
        yield np.concatenate(
            [block.compress(block["lead"] == 0), phrases.compress(~is_pending)]
        )
    yield pending


def _hash_closing_triggers(phrases: np.ndarray, parser: PrefixFreeParser) -> np.ndarray:
    starts = np.arange(len(phrases)) * parser.width + phrases["lead"]
    return parser.trigger_hashes(phrases["text"].ravel(), starts)


def _split_hot_phrases(
    phrases: np.ndarray, parser: PrefixFreeParser, hot_keys: np.ndarray
) -> np.ndarray:
    """Split phrases with a hot trigger into one record per window, leaving the rest unchanged."""
    is_hot = (phrases["lead"] > 0) & _has_key_in(
        _hash_closing_triggers(phrases, parser), hot_keys
    )
    phrase_idx, offsets = expand_counts((phrases["size"] - parser.window + 1) * is_hot)
    windows = phrases.take(phrase_idx)
    windows["start"] += offsets
    windows["lead"] -= offsets
    windows["size"] = parser.window
    starts = phrase_idx * parser.width + offsets
    windows["text"] = slice_padded_rows(
        phrases["text"].ravel(), starts, parser.window, parser.width
    )
    return np.concatenate([phrases.compress(~is_hot), windows])


def _partition_hashes(
    phrases: np.ndarray, parser: PrefixFreeParser, hot_keys: np.ndarray
) -> np.ndarray:
    trigger_hashes = _hash_closing_triggers(phrases, parser)
    content_hashes = np.where(
        _has_key_in(trigger_hashes, hot_keys),
        hash_rows(phrases["text"]),
        trigger_hashes,
    )
    return np.where(phrases["lead"] > 0, content_hashes, _hash_doc_ids(phrases))


def _find_bucket_duplicates(phrases: np.ndarray, parser: PrefixFreeParser) -> pa.Table:
    """Return, per phrase in a bucket, the span of its windows that occur in an earlier document."""
    leads = phrases["lead"].astype(np.intp)
    sizes = phrases["size"].astype(np.intp)
    is_known_duplicate, (candidates,) = leads == 0, np.nonzero(leads)
    first = np.where(is_known_duplicate, 0, sizes)
    last = np.where(is_known_duplicate, sizes - parser.window, -1)

    texts = phrases["text"][candidates]
    candidate_idx, offsets = parser.corpus_order(
        texts, leads[candidates], sizes[candidates]
    )
    starts = candidate_idx * parser.width + offsets
    windows = slice_padded_rows(texts.ravel(), starts, parser.window, parser.window)
    is_group_start = run_start_mask(windows.view(f"S{parser.window}").ravel())
    doc_ids = phrases["doc_id"][candidates][candidate_idx]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
    is_duplicate = doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]
    # A phrase's windows overlap, so its first and last duplicate windows cover all those between.
    np.minimum.at(first, candidates[candidate_idx[is_duplicate]], offsets[is_duplicate])
    np.maximum.at(last, candidates[candidate_idx[is_duplicate]], offsets[is_duplicate])

    spans = {
        "doc_id": phrases["doc_id"],
        "version": phrases["version"],
        "start": (phrases["start"] + first).astype(np.int32),
        "end": (phrases["start"] + phrases["extent"] + last + parser.window).astype(
            np.int32
        ),
    }
    return pa.table({name: values[last >= 0] for name, values in spans.items()})


def _find_duplicate_windows(
    texts: DataFrame,
    shared_triggers: DataFrame,
    parser: PrefixFreeParser,
    bucket_size: int,
) -> DataFrame:
    hot_triggers = shared_triggers.filter(isnotnull("crowded_key")).orderBy(
        desc("count")
    )
    keys = (
        hot_triggers.limit(MAX_HOT_TRIGGERS)
        .select("crowded_key")
        .toArrow()[0]
        .to_numpy()
    )
    hot_keys = texts.sparkSession.sparkContext.broadcast(np.sort(keys))
    doc_triggers = shared_triggers.filter(isnotnull("doc_id"))
    total_triggers = doc_triggers.agg(F.sum(array_size("triggers"))).first()[0] or 0
    num_buckets = _num_buckets(texts, total_triggers / bucket_size)

    def partition_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        phrases = (
            block
            for chunk in iter_text_chunks(batches)
            for block in _extract_shared_phrases(chunk, parser)
        )
        marked = _mark_local_duplicates(phrases, parser)
        split = (_split_hot_phrases(block, parser, hot_keys.value) for block in marked)
        output_blocks = _mark_local_duplicates(split, parser)
        return partition_by_hash(
            (
                (block, _partition_hashes(block, parser, hot_keys.value))
                for block in output_blocks
            ),
            num_buckets,
        )

    doc_triggers = doc_triggers.groupBy("doc_id").agg(
        flatten(collect_list("triggers")).alias("triggers")
    )
    blocks = texts.join(doc_triggers, "doc_id").mapInArrow(
        partition_phrases, BLOCK_SCHEMA
    )
    return apply_per_bucket(
        blocks,
        _phrase_dtype(parser),
        lambda phrases: _find_bucket_duplicates(phrases, parser),
        _DUPLICATE_SPANS_SCHEMA,
    )


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent byte ranges into a sorted ``spans`` array per text."""
    window = Window.partitionBy("doc_id", "version").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_span_start = isnull("reached") | (col("start") > col("reached"))
    span_starts = collect_list(when(is_span_start, struct("start", "reached")))
    texts = (
        duplicates.withColumn("reached", prev_max_end)
        .groupBy("doc_id", "version")
        .agg(sort_array(span_starts).alias("openings"), F.max("end").alias("end"))
    )
    ends = array_append(array_compact("openings.reached"), col("end"))
    spans = zip_with(
        "openings.start",
        ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return texts.select("doc_id", "version", spans.alias("spans"))


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    phrases_per_bucket: int = PHRASES_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, text ``version`` and ``spans`` for each document with duplicate text.

    A span is a maximal range of UTF-8 bytes (zero-based, end-exclusive) covered by substrings of
    length ``min_bytes`` that also occur in a document with a smaller id. Rows with the same id are
    not treated as duplicates of each other, and rows with a null id are ignored.
    """
    spark = docs.sparkSession
    parser = PrefixFreeParser(min_bytes)
    texts = docs.select(col("doc_id").cast("long"), text_checksum(), "text").dropna()
    with ScratchSpace(spark) as scratch, temporary_setting(
        spark, _SHUFFLE_CLEANUP_SETTING, "true"
    ):
        shared_triggers = scratch.save(
            _find_shared_triggers(texts, parser, phrases_per_bucket // 2)
        )
        duplicates = scratch.save(
            _find_duplicate_windows(texts, shared_triggers, parser, phrases_per_bucket)
        )
        return materialize(_merge_spans(duplicates))


def _with_duplicate_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each input ``row`` as a struct, with its text's ``bytes`` and duplicate ``spans``."""
    rows = pack_rows(docs, col("doc_id").cast("long"), text_checksum())
    return rows.join(
        find_duplicate_spans(docs, min_bytes), ["doc_id", "version"], "left"
    ).select(
        "row",
        coalesce("row.text", lit("")).cast("binary").alias("bytes"),
        coalesce("spans", array()).alias("spans"),
    )


def _align_to_char_boundary(offset: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``bytes`` in the direction of ``step``."""
    result = offset + 3 * step
    for candidate in (offset + 2 * step, offset + step, offset):
        is_continuation = substring("bytes", candidate + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        result = when(is_continuation, result).otherwise(candidate)
    return result


def _text_outside_spans(whole_characters: bool) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        if whole_characters:
            start = _align_to_char_boundary(start, 1)
            end = _align_to_char_boundary(end, -1)
        return substring("bytes", start + 1, end - start).cast("string")

    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", octet_length("bytes"))
    return array_join(zip_with(starts, ends, slice_text), "")


def strip_duplicate_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, duplicate ``spans`` and remaining bytes (``kept``) per row.

    Spans come from :func:`find_duplicate_spans`. ``kept`` is binary, since a span may begin or end
    inside a character. Null text is treated as empty.
    """
    return _with_duplicate_spans(docs, min_bytes).select(
        "row.doc_id",
        octet_length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans(whole_characters=False).cast("binary").alias("kept"),
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate spans from ``text``, including any characters they partially cover.

    Documents that lose all their text are dropped. Documents without duplicates are unchanged.
    """
    is_unchanged = array_size("spans") == 0
    text = when(is_unchanged, col("row.text")).otherwise(
        _text_outside_spans(whole_characters=True)
    )
    rows = _with_duplicate_spans(docs, min_bytes).withColumn("text", text)
    deduplicated = rows.filter(is_unchanged | (col("text") != ""))
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
