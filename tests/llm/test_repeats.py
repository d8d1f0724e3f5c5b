"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import prefix_free
from airledger.llm.batches import flatten_bytes
from airledger.llm.prefix_free import PrefixFreeParser, slice_padded_rows
from airledger.llm.queries import repeated_passages
from airledger.llm.repeats import (
    strip_duplicate_spans,
    deduplicate_substrings,
    find_duplicate_spans,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
)


def compute_expected_span_removals(docs: list[tuple], window: int = 50) -> list[tuple]:
    """Return the id, byte size, removed spans and remaining bytes of each document."""
    encoded_docs = [(n, (text or "").encode()) for n, text in docs]
    first_seen = {}
    removals = []
    for doc_id, text in sorted(encoded_docs):
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if first_seen.setdefault(text[i : i + window], doc_id) < doc_id:
                mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        removals.append((doc_id, len(text), spans, remaining))
    return removals


def generate_overlapping_docs(seed: int, num_docs: int) -> list[tuple[int, str]]:
    """Generate documents with unordered ids from shared passages, repeated patterns and noise."""
    rng = random.Random(seed)
    passages = [
        generate_text(seed, 60),
        "a" * 200,
        "ab" * 99,
        "\0" * 120,
        "é中😀" * 40,
        "0123456789abc" * 30,
    ]

    def sample_substring() -> str:
        passage = rng.choice([*passages, generate_text(rng.getrandbits(30), 9)])
        start = rng.randrange(len(passage))
        return passage[start : start + rng.randint(1, 160)]

    doc_ids = rng.sample(range(-num_docs, num_docs), num_docs)
    return [
        (doc_id << 35, "".join(sample_substring() for _ in range(6)))
        for doc_id in doc_ids
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é", max_size=90), min_size=1), st.sampled_from([8, 13, 50])
)
def test_prefix_free_parse_yields_all_windows_in_sorted_order(texts, window):
    parser, (data, offsets), actual = (
        PrefixFreeParser(window),
        flatten_bytes(pa.array(texts)),
        [],
    )
    for _, start, lead, size in parser.parse(data, offsets):
        phrases = slice_padded_rows(data, start, size, parser.width)
        occurrence, suffix_offset = parser.corpus_order(phrases, lead, size)
        actual += [
            data[i : i + window].tobytes() for i in start[occurrence] + suffix_offset
        ]
    encoded = [text.encode() for text in texts]
    windows = (
        text[i : i + window] for text in encoded for i in range(len(text) - window + 1)
    )
    assert actual == sorted(windows)


@pytest.mark.parametrize(("window", "bucket"), [(50, 16_000), (50, 40), (17, 200)])
def test_spans_match_reference_with_and_without_skewed_triggers(spark, window, bucket):
    docs = generate_overlapping_docs(window + bucket, 120)
    actual = find_duplicate_spans(documents(spark, docs), window, bucket).collect()
    expected = {
        doc_id: spans
        for doc_id, _, spans, _ in compute_expected_span_removals(docs, window)
        if spans
    }
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected


def test_data_buffered_between_blocks_is_not_lost(spark, monkeypatch):
    monkeypatch.setattr(prefix_free, "BLOCK_BYTES", 700)
    boilerplate = "the same short line in every document\n"
    docs = [
        (doc_id, f"{text[:70]}{boilerplate}{text[70:]}")
        for doc_id, text in generate_overlapping_docs(5, 90)
    ]
    actual = find_duplicate_spans(
        documents(spark, docs + docs[:9]), phrases_per_bucket=60
    ).collect()
    expected = {
        doc_id: spans
        for doc_id, _, spans, _ in compute_expected_span_removals(docs)
        if spans
    }
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected


def test_span_removal_handles_edge_case_rows_and_boundary_conditions(spark):
    text = generate_text(1, 40)
    long_text = generate_text(2, 90_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + n, edge_case) for n, edge_case in enumerate(EDGE_CASE_TEXTS)),
        *[(40, text + text)] * 2,
        (41, f"#{text[:49]}#"),
        (42, f"%{text[:50]}%"),
        (42, "another text under the same id, of which nothing may be cut"),
        *(
            (43 + n, part)
            for n, part in enumerate(["Q" * 30, "R" * 30, "Q" * 30 + "R" * 30])
        ),
        (50, long_text),
        (51, f"start {long_text[:540_000]} end"),
    ]
    result = strip_duplicate_spans(documents(spark, docs)).collect()
    actual = [
        (n, size, list(map(tuple, spans)), bytes(remaining))
        for n, size, spans, remaining in result
    ]
    assert sorted(actual) == sorted(compute_expected_span_removals(docs))


def test_deduplication_preserves_utf8_boundaries_and_other_columns(spark):
    shared = generate_text(3, 30)
    # In UTF-8, the characters before the passage share a last byte; those after it share a prefix.
    docs = [(1, f"é{shared}中"), (2, f"a©{shared}丮b"), (3, shared)]
    docs += [(4, None), (5, ""), (None, shared)]
    docs_df = documents(spark, docs)
    deduped_df = deduplicate_substrings(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        docs[5],
        docs[0],
        (2, "ab"),
        (4, None),
        (5, ""),
    ]


def test_repeated_passages_query_matches_reference(spark, small_dir):
    removals = compute_expected_span_removals(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        repeated_passages(spark, small_dir),
        [
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
            for doc_id, size, spans, remaining in removals
        ],
    )
