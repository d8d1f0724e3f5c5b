"""Moving between Arrow columns and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches with ``CHUNK_BYTES`` of ``text`` and one more row at most."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            run_start_mask(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and beside it the numbers 0 to count - 1."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - sizes_to_offsets(counts)[owner]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed by the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and the offsets of the lists; null counts as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`; the bytes are not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class TextSegments(NamedTuple):
    """Cut texts: the ``distinct`` pieces, ``which`` of them each is, and the texts' ``offsets``."""

    distinct: list[bytes]
    which: np.ndarray
    offsets: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, cut_before: np.ndarray
) -> TextSegments:
    """Cut flat texts before the marked bytes, so that Python need see only the distinct pieces."""
    cuts = np.append(cut_before, True)
    cuts[offsets] = True
    bounds = np.flatnonzero(cuts)
    coded = binary_array(data, bounds).dictionary_encode()
    return TextSegments(
        coded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        coded.indices.to_numpy(),
        np.searchsorted(bounds, offsets),
    )
