"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import base64
import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_text,
    encode_documents,
    tokenizer_from_ranks,
)
from airledger.llm.queries import BYTE_BPE_RANKS, token_round_trip
from airledger.llm.words import encode_texts, vocabulary_path, create_word_encoder
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    documents,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_from_ranks(vocabulary_path(BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def plain_encode():
    lines = map(
        bytes.split, Path(vocabulary_path(BYTE_BPE_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return create_word_encoder(tokenizer)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_encode, texts):
    encoded = encode_texts(pa.array(texts, pa.string()), encoder)
    assert encoded.to_pylist() == list(map(plain_encode, texts))


def test_edge_cases_round_trip_and_match_tokenizer_offsets(
    spark, tokenizer, plain_encode
):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|>b"]),
        (3, "one"),
        (None, "no id"),
    ]
    encoded_df = encode_documents(documents(spark, docs), tokenizer)
    actual = encoded_df.withColumn(
        "text", decode_text("token_ids", tokenizer)
    ).collect()
    assert len(actual) == len(docs)
    for row in actual:
        assert row.text == (dict(docs)[row.doc_id] or "")
        assert row.token_ids == plain_encode(row.text)
        assert list(zip(row.starts, row.ends)) == tokenizer.encode(row.text).offsets


def test_truncated_utf8_decodes_to_replacement_character(spark, tokenizer):
    encoded_df = encode_documents(documents(spark, [(1, "a😀")]), tokenizer)
    assert rows(
        encoded_df.select(decode_text(F.slice("token_ids", 1, 2), tokenizer))
    ) == [("a�",)]


def test_token_round_trip_query_matches_reference(spark, small_dir, plain_encode):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = plain_encode(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        token_round_trip(spark, small_dir), [build_expected_row(*row) for row in docs]
    )
