"""Fuzzy matching of words against a vocabulary, within an edit distance of one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    flatten,
    left,
    length,
    lit,
    sequence,
    substr,
    transform,
)


def _wildcard_patterns(word_col: str) -> Column:
    """Return all single-wildcard patterns of a word as ``[prefix, suffix]`` pairs."""
    word = col(word_col)

    def split_at(pos: Column, skip_chars: int) -> Column:
        return array(left(word, pos), substr(word, pos + skip_chars + 1))

    positions = sequence(lit(0), length(word))
    return flatten(
        transform(positions, lambda pos: array(split_at(pos, 0), split_at(pos, 1)))
    )


def within_one_edit(
    words: DataFrame, word_col: str, vocabulary: DataFrame, vocab_col: str
) -> DataFrame:
    """Return distinct (word, vocabulary term) pairs within one edit, with distance in ``edits``.

    Two words are within one edit if and only if they share a wildcard pattern, so an equi-join
    on the pattern finds all matches with no false positives.
    """
    max_length = vocabulary.agg(F.max(length(vocab_col))).scalar()
    candidates = words.select(word_col).filter(length(word_col) <= max_length + 1)
    word_patterns = candidates.withColumn(
        "_pattern", explode(_wildcard_patterns(word_col))
    )
    vocab_patterns = vocabulary.select(
        vocab_col, explode(_wildcard_patterns(vocab_col)).alias("_pattern")
    )
    pairs = (
        word_patterns.join(vocab_patterns, "_pattern")
        .select(word_col, vocab_col)
        .distinct()
    )
    return pairs.withColumn("edits", (col(word_col) != col(vocab_col)).cast("int"))
