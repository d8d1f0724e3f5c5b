"""Tests for wavelet-matrix shards against plain lists of token ids."""

import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm.queries import SHARD_VOCABULARY, stored_tokens
from airledger.llm.token_shards import (
    count_tokens,
    find_token,
    read_documents,
    tokens_at,
    write_shards,
)
from airledger.llm.wavelet import WaveletMatrix
from airledger.llm.words import encode_texts, vocabulary_path, create_word_encoder
from tests.builders import get_data_file_mtimes
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    documents,
    generate_text,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(SHARD_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return create_word_encoder(tokenizer)


def compute_expected_token_stream(
    docs: list[tuple], tokenizer: Tokenizer
) -> list[tuple[int, int, list[int]]]:
    stream, start = [], 0
    for doc_id, text in sorted((n, text or "") for n, text in docs if n is not None):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        stream.append((doc_id, start, ids))
        start += len(ids)
    return stream


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("alphabet", [1, 2, 7, 256, 70_000])
def test_wavelet_matrix_operations_match_numpy(length, alphabet):
    ids = np.random.default_rng(length).integers(alphabet, size=length)
    matrix = WaveletMatrix(WaveletMatrix.of(ids).planes, length)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in [*ids[:5].tolist(), 0, -1, alphabet, 1 << 20]:
        assert (
            matrix.locate(token_id).tolist() == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id) == (ids == token_id).sum()


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encode_texts(pa.array(texts, pa.string()), encoder).to_pylist() == expected


def test_reads_and_searches_shards_with_edge_case_rows(spark, tokenizer, tmp_path):
    docs = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs += [(-n << 40, generate_text(n, 30)) for n in range(1, 40)]
    write_shards(
        documents(spark, docs),
        output_dir := str(tmp_path),
        tokenizer,
        1,
        shard_tokens=400,
    )
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in get_data_file_mtimes(tmp_path / "shards")
    ]
    assert len(row_counts) > 5 and set(row_counts) == {1}

    stream = compute_expected_token_stream(docs, tokenizer)
    assert rows(read_documents(spark, output_dir)) == [
        (n, start, pack_token_ids(ids)) for n, start, ids in stream
    ]
    all_ids = [token_id for _, _, ids in stream for token_id in ids]
    target_id = all_ids[3]
    counts_df = count_tokens(spark, output_dir, [target_id, 1, 1, 60_000])
    assert rows(counts_df) == [
        (1, all_ids.count(1)),
        (target_id, all_ids.count(target_id)),
    ]
    assert rows(find_token(spark, output_dir, target_id)) == sorted(
        (n, i, start + i)
        for n, start, ids in stream
        for i, token_id in enumerate(ids)
        if token_id == target_id
    )
    positions = [*range(0, len(all_ids) - 1, 97), len(all_ids) - 1]
    result_df = tokens_at(spark, output_dir, [-1, *positions, len(all_ids)])
    assert rows(result_df) == [(position, all_ids[position]) for position in positions]


def test_stored_tokens_query_matches_reference(spark, small_dir, tokenizer):
    stream = compute_expected_token_stream(
        read_stored_rows(small_dir, "documents", "doc_id", "text"), tokenizer
    )
    assert_same_rows(
        stored_tokens(spark, small_dir),
        [
            (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
            for doc_id, start, ids in stream
        ],
    )
