"""Prefix-free parsing and suffix sorting of a corpus.

A rolling hash marks some substrings as triggers. A phrase runs from the start of one trigger to the
end of the next, so no phrase suffix longer than a trigger is a proper prefix of another. Corpus
suffixes therefore sort first by their phrase suffix, ranked by the suffix array of the dictionary
of distinct phrases, and then by the suffix of the parse that follows (Boucher,
Gagie, Kuhnle, Langmead, Manzini and Mun, "Prefix-free parsing for building big BWTs", 2019).

Here a substring is a trigger if its 4-byte n-gram with the minimum hash lies at either end
(Edgar, "Syncmers are more sensitive than minimizers", 2021). Unlike a modulus, this bounds the
phrase length, so every window of the target length contains a complete trigger. The first phrases
of equal windows then end in the same trigger, so suffixes can be sorted independently per trigger.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airledger.llm.batches import expand_counts, sizes_to_offsets, splitmix64

BLOCK_BYTES = 1 << 19
_NGRAM_SIZE = 4


class PhraseOccurrences(NamedTuple):
    """Phrases in flattened texts: text row, start, bytes before the closing trigger, and size.

    The size extends into the following phrases to cover every window that starts in this phrase.
    """

    row: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    size: np.ndarray


def slice_padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int, width: int
) -> np.ndarray:
    """Return a matrix with one byte slice per start and size, zero-padded to ``width`` columns."""
    min_start = starts.min(initial=len(data))
    max_start = starts.max(initial=0)
    padded = np.append(data[min_start : max_start + width], np.zeros(width, np.uint8))
    rows = sliding_window_view(padded, width)[starts - min_start]
    rows *= np.tri(width + 1, width, -1, np.uint8)[sizes]
    return rows


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a uint64 hash of each row of a byte matrix. The width must be a multiple of 8."""
    hashes = np.ones(len(rows), np.uint64)
    for words in np.ascontiguousarray(rows).view("<u8").T:
        hashes = splitmix64(hashes ^ words)
    return hashes


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}").ravel()


def _align_to_word_size(size: int) -> int:
    return -(-size // 8) * 8


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser using the longest trigger length for which every ``window`` bytes contain one."""

    window: int

    def __post_init__(self) -> None:
        if not 8 <= self.window <= 1000:
            raise ValueError("the window must be between 8 and 1000 bytes")

    @property
    def trigger(self) -> int:
        """The trigger length in bytes."""
        return (self.window + _NGRAM_SIZE) // 2

    @property
    def max_lead(self) -> int:
        """The maximum distance between the starts of two consecutive triggers."""
        return self.trigger - _NGRAM_SIZE

    @property
    def width(self) -> int:
        """The word-aligned row width that fits the longest phrase occurrence."""
        return _align_to_word_size(self.max_lead + self.window - 1)

    def find_triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the trigger start offsets. ``data`` must be at least one trigger long."""
        ngrams = np.ndarray(len(data) - _NGRAM_SIZE + 1, "<u4", data, strides=(1,))
        hashes = ngrams * np.uint32(0x9E3779B1)
        mins = _sliding_minimum(hashes, self.max_lead + 1)
        return np.flatnonzero(
            (mins == hashes[: len(mins)]) | (mins == hashes[self.max_lead :])
        )

    def parse(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[PhraseOccurrences]:
        """Yield the phrases of flattened texts by block; each window starts in exactly one lead."""
        for block_start in range(0, len(data) - self.window + 1, BLOCK_BYTES):
            block = data[block_start : block_start + BLOCK_BYTES + self.window - 1]
            bounds = np.clip(offsets, block_start, block_start + len(block))
            triggers = block_start + self.find_triggers(block)
            row = np.repeat(
                np.arange(len(bounds) - 1), np.diff(np.searchsorted(triggers, bounds))
            )
            start = np.maximum(np.append(block_start, triggers)[:-1], bounds[row])
            size = np.minimum(triggers + self.window - 1, bounds[row + 1]) - start
            has_window = size >= self.window
            yield PhraseOccurrences(
                *(col[has_window] for col in (row, start, triggers - start, size))
            )

    def trigger_hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the hash of the trigger at each start offset."""
        return hash_rows(
            slice_padded_rows(
                data, starts, self.trigger, _align_to_word_size(self.trigger)
            )
        )

    def corpus_order(
        self, texts: np.ndarray, leads: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array, sorted to ``window`` bytes, as occurrence indices and offsets.

        ``texts`` has one row of ``width`` bytes per occurrence. Only suffixes of distinct phrases
        and one parse suffix per occurrence are compared as strings; the rest are sorted by rank.
        """
        data = texts.ravel()
        starts = np.arange(len(texts)) * self.width
        phrases = slice_padded_rows(data, starts, leads + self.trigger, self.window)
        _, dictionary, parse = np.unique(_as_strings(phrases), True, True)

        entry, offset = expand_counts(leads[dictionary])
        rows = dictionary[entry]
        lengths = leads[rows] - offset + self.trigger
        suffixes = _as_strings(
            slice_padded_rows(data, starts[rows] + offset, lengths, self.window)
        )
        _, dictionary_rank = np.unique(suffixes, return_inverse=True)

        parse_suffixes = slice_padded_rows(
            data, starts + leads, sizes - leads, self.window
        )
        parse_order = np.argsort(_as_strings(parse_suffixes), kind="stable")

        parse_rank, offset = expand_counts(sizes[parse_order] - self.window + 1)
        occurrence = parse_order[parse_rank]
        rank = dictionary_rank[
            sizes_to_offsets(leads[dictionary])[parse[occurrence]] + offset
        ]
        order = np.argsort(rank, kind="stable")
        return occurrence[order], offset[order]
