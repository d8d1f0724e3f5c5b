"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample text. A document compresses
best with the dictionary that shares its vocabulary. If the runner-up does nearly as well, the
prediction is rejected: the document is too short, multilingual or in an unknown language.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airledger.llm.corpus import text_or_empty
from airledger.operators.joins import join_dimension
from airledger.operators.keys import top_per_group

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1000
DICTIONARY_BYTES = 1 << 16
# Together with the dictionary size, this bounds the data collected to the driver and broadcast.
MAX_LANGUAGES = 512
MIN_MARGIN = 0.02

# Lower compression levels miss word-length matches. Fixing the parameters for a typical size
# keeps a document's result independent of the documents compressed before it.
_LEVEL, _TYPICAL_BYTES = 5, 4096
_SLOTS_PER_DOCUMENT = 16
_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from a deterministic sample of documents containing a letter.

    Each lists the lowercase words with the highest document frequency, most frequent last, where
    back-references are cheapest. Document frequency keeps one repetitive text from dominating.
    """
    texts = labelled_docs.select(
        xxhash64("doc_id").alias("draw"), "lang", "text"
    ).filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    # Pre-aggregate to the minimum hash per bucket, so no task gets all the ids of a large language.
    bucket = pmod("draw", lit(_SLOTS_PER_DOCUMENT * sample_documents))
    minima = (
        texts.groupBy("lang", bucket)
        .agg(F.min("draw").alias("draw"))
        .select("lang", "draw")
    )
    sample_keys = top_per_group(minima, ["lang"], ["draw"], sample_documents)
    sample = join_dimension(texts, sample_keys, ["lang", "draw"], "left_semi")
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]{1,64}"), 0)
    )
    counts = (
        sample.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word")
    )
    sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)["word"]
    dictionaries = (
        counts.withColumn(
            "filled", F.sum(octet_length("word") + 1).over(frequency_window)
        )
        .filter(col("filled") < dictionary_bytes)
        .groupBy("lang")
        .agg(array_join(sorted_words, " "))
        .take(MAX_LANGUAGES + 1)
    )
    if len(dictionaries) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {lang: f" {content} ".encode() for lang, content in sorted(dictionaries)}


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, source_size=_TYPICAL_BYTES, dict_size=DICTIONARY_BYTES
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _distinct_words(text: bytes) -> bytes:
    """Deduplicate words in order. Repeats compress equally in all languages and shrink margins."""
    return (
        b" "
        + b" ".join(dict.fromkeys(text.translate(_NON_LETTERS_TO_SPACES).split()))
        + b" "
    )


def _compressed_size(words: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Return the total compressed size, compressing each chunk as a separate frame.

    A long frame soon references itself instead of the dictionary, so only its start would count.
    """
    starts = range(0, len(words), _TYPICAL_BYTES)
    return sum(
        len(compressor.compress(words[start : start + _TYPICAL_BYTES]))
        for start in starts
    )


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id, best_lang, margin, lang`` for each row, using only its full ``text``.

    ``best_lang`` gives the smallest compressed size for the distinct words of the entire text;
    ties go to the first in code-point order. ``margin`` is the size reduction relative to the
    runner-up; a single language is compared with a blank dictionary. ``lang`` is ``best_lang``, or
    ``und`` if the margin is below ``min_margin``.
    Both are ``und``, with margin 0, for null text, text without letters, or no dictionaries.
    """
    languages = sorted(dictionaries)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded_dictionaries = broadcast.value + [b" "] * (2 - len(languages))
        compressors = [_create_compressor(content) for content in padded_dictionaries]
        for batch in batches:
            texts = pc.utf8_lower(batch["text"]).cast(pa.binary()).to_pylist()
            sizes = [
                [_compressed_size(w, c) for c in compressors]
                for w in map(_distinct_words, texts)
            ]
            sizes = np.array(sizes).reshape(len(texts), len(compressors))
            rows = np.arange(len(texts))
            best = sizes[:, : len(languages) or 1].argmin(axis=1)
            margin = 1 - sizes[rows, best] / np.sort(sizes, axis=1)[:, 1]
            results = {"best": best.astype(np.int32), "margin": margin}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "known": batch["known"], **results}
            )

    is_scorable = text_or_empty().rlike(r"\p{L}") & lit(bool(languages))
    texts = docs.select(
        col("doc_id").cast("long"), is_scorable.alias("known"), text_or_empty()
    )
    scored = texts.mapInArrow(
        score_batches, "doc_id long, known boolean, best int, margin double"
    )
    best_lang = when(col("known"), get(lit(languages), "best")).otherwise(UNDETERMINED)
    margin = when(col("known"), col("margin")).otherwise(0.0)
    return scored.select(
        "doc_id",
        best_lang.alias("best_lang"),
        margin.alias("margin"),
        when(margin >= min_margin, best_lang).otherwise(UNDETERMINED).alias("lang"),
    )
