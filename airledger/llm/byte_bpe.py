"""Byte-level BPE over Arrow batches, using the tokenizers library.

The library operates on characters, so each byte is mapped to a printable character. Decoding
reverses the mapping and concatenates the token bytes before interpreting them as UTF-8, since a
character may span multiple tokens.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from airledger.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    iter_text_chunks,
)
from airledger.llm.words import encode_texts, broadcast_tokenizer

# Pre-tokenization pattern for the rank files: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _build_byte_to_char() -> dict[int, int]:
    """Map visible Latin-1 bytes to themselves and the rest, in order, to U+0100 and up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + i for i, byte in enumerate(remapped_bytes)
    }


BYTE_TO_CHAR = _build_byte_to_char()
CHAR_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHAR.items()}


def tokenizer_from_ranks(path: str) -> Tokenizer:
    """Build a tokenizer from a rank file with one base64-encoded token and its ID per line.

    Any two tokens whose concatenation is in the vocabulary can merge, lowest merged ID first.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    vocabulary = {
        base64.b64decode(token).decode("latin-1").translate(BYTE_TO_CHAR): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for i in range(1, len(token))
        if token[:i] in vocabulary and token[i:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token, indexed by token ID."""
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    vocab_bytes = [
        (token or "").translate(CHAR_TO_BYTE).encode("latin-1") for token in tokens
    ]
    return pa.array(vocab_bytes, pa.large_binary())


def character_offsets(
    token_ids: pa.Array, vocab_bytes: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Return token start and end offsets in code points; tokens sharing a character all span it."""
    data, vocab_offsets = flatten_bytes(vocab_bytes)
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    lead_byte_counts = np.diff(
        sizes_to_offsets(~is_continuation)[vocab_offsets]
    ).astype(np.int32)
    ids, offsets = flatten_lists(token_ids)
    char_offsets = sizes_to_offsets(lead_byte_counts[ids])
    ends = (
        char_offsets[1:] - np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
    ).astype(np.int32)
    starts = ends - (lead_byte_counts + is_continuation[vocab_offsets[:-1]])[ids]
    return list_array(starts, offsets), list_array(ends, offsets)


def encode_documents(
    docs_df: DataFrame, tokenizer: Tokenizer, offsets: bool = True
) -> DataFrame:
    """Tokenize documents into ``doc_id, token_ids``, plus ``starts, ends`` if ``offsets`` is set.

    Null text yields no tokens, and special token strings are encoded as ordinary text. Each row
    is encoded independently, regardless of its ID, and no shuffle is needed.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer)
    vocab_bytes = token_bytes(tokenizer) if offsets else None
    array_cols = ["token_ids", "starts", "ends"] if offsets else ["token_ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            token_ids = encode_texts(chunk["text"], tokenizer_broadcast.value)
            spans = character_offsets(token_ids, vocab_bytes) if offsets else ()
            yield pa.record_batch(
                [chunk["doc_id"], token_ids, *spans], ["doc_id", *array_cols]
            )

    schema = ", ".join(["doc_id long", *(f"{name} array<int>" for name in array_cols)])
    return docs_df.select(col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_bytes(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token IDs to their exact bytes. Null yields empty bytes; unknown IDs raise an error."""
    vocab_bytes = token_bytes(tokenizer)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        data, token_offsets = flatten_bytes(vocab_bytes.take(ids))
        return binary_array(data, token_offsets[offsets])

    return decode(token_ids)


def decode_text(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token IDs to text, replacing incomplete UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(decode_bytes(token_ids, tokenizer).cast("string"))


def pack_ids(token_ids: Column | str) -> Column:
    """Pack token IDs as little-endian uint32 values so trainers can memory-map them."""

    @arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        return binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)

    return pack(token_ids)
