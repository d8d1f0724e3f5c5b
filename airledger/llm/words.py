"""Word-level tokenization of Arrow batches, with a per-worker cache of encoded words."""

import os
import re
import string
from array import array
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airledger.llm.batches import split_into_segments, flatten_bytes, list_array

MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48

_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = b".,;:!?"
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"
# Upper bound of the Latin, Greek and Cyrillic blocks, whose letters never combine with each other.
_ALPHABET_CODE_POINT_LIMIT = 0x500

# A plain tuple, because broadcasts do not ship class definitions to the workers.
WordEncoder = tuple[Tokenizer, dict[str, str], dict[bytes, bytes]]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def create_word_encoder(tokenizer: Tokenizer) -> WordEncoder:
    """Return the tokenizer, its pre-tokenized character map and an empty word cache."""
    return tokenizer, _pretokenize_characters(tokenizer), {}


def broadcast_tokenizer(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast an encoder from :func:`create_word_encoder`. Each worker fills its own cache."""
    return spark.sparkContext.broadcast(create_word_encoder(tokenizer))


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that common BPE split patterns never match or look across.

    It is safe to split before a space followed by a visible character, between a letter and
    punctuation or a newline, and before a letter preceded by punctuation and a single newline.
    """
    raw_bytes = data.tobytes()

    def byte_mask(values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(b in values for b in range(256))), bool
        )

    is_letter = byte_mask(_LETTERS)
    is_punct = byte_mask(_PUNCTUATION)
    is_newline = data == ord("\n")
    boundaries = data == ord(" ")
    boundaries[:-1] &= ~byte_mask(_WHITESPACE_LEAD_BYTES)[1:]
    boundaries[offsets[offsets > 0] - 1] = False
    boundaries[1:] |= is_letter[:-1] & (is_punct | is_newline)[1:]
    boundaries[2:] |= is_punct[:-2] & is_newline[1:-1] & is_letter[2:]
    return boundaries


def _pretokenize_characters(tokenizer: Tokenizer) -> dict[str, str]:
    """Map a leading space and in-word letters to their normalized, pre-tokenized forms."""

    def pretokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = filter(str.isalpha, map(chr, range(_ALPHABET_CODE_POINT_LIMIT)))
    probes = {character: pretokenize(f"{character}a") for character in [" ", *letters]}
    return {
        character: words[0][:-1]
        for character, words in probes.items()
        if len(words) == 1
    }


def _encode_words(
    words: list[bytes], tokenizer: Tokenizer, char_map: dict[str, str]
) -> Iterator[bytes]:
    """Yield packed token IDs per word. Alphabetic words go directly to the model for speed."""
    space = " ?" * (" " in char_map)
    letters = "".join(char_map).strip()
    is_alphabetic = re.compile(f"{space}[{letters}]+").fullmatch
    table = str.maketrans(char_map)
    tokenize_word = tokenizer.model.tokenize
    for word in words:
        text = word.decode(errors="replace")
        if is_alphabetic(text):
            ids = [token.id for token in tokenize_word(text.translate(table))]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        yield array("i", ids).tobytes()


def encode_texts(texts: pa.Array, encoder: WordEncoder) -> pa.Array:
    """Encode each text as token IDs without adding special tokens. Null texts produce no tokens.

    The result matches encoding the whole text at once, provided the tokenizer splits at the
    positions returned by :func:`_find_safe_boundaries`.
    """
    tokenizer, char_map, cache = encoder
    data, offsets = flatten_bytes(texts)
    words = split_into_segments(data, offsets, _find_safe_boundaries(data, offsets))
    cache_misses = list(filterfalse(cache.__contains__, words.distinct))
    cache.update(zip(cache_misses, _encode_words(cache_misses, tokenizer, char_map)))
    packed_ids = pa.array(
        list(map(cache.__getitem__, words.distinct)), pa.large_binary()
    )
    for word in cache_misses:
        if len(cache) > MAX_CACHED_WORDS or len(word) > _MAX_CACHED_WORD_BYTES:
            del cache[word]

    ids, word_offsets = flatten_bytes(packed_ids.take(words.which))
    return list_array(ids.view(np.int32), word_offsets[words.offsets] // 4)
