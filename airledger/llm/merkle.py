"""Document fingerprints as Merkle trees with three levels: root, sections and paragraphs.

Equal roots mean equal texts. When roots differ, the comparison descends only into sections and
then paragraphs whose hashes differ. Each paragraph stores short hashes of its sentences, which
locate edits more precisely and allow long texts without line breaks to be compared.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line, or after a
paragraph selected by its hash (one in four). Boundaries are therefore content-defined, and
inserting a paragraph leaves all other sections unchanged. Trees are built and compared one level
at a time for a whole batch of texts.
"""

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh3_64_intdigest

from airledger.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    run_start_mask,
    splitmix64,
)

_PARAGRAPHS_PER_SECTION = 4
_HASH_BYTES = sha256().digest_size
_IDEOGRAPHIC_STOP = "。".encode()

# Sentences are stored as packed bytes and only unpacked if their paragraph differs.
_SENTENCE_DTYPE = np.dtype([("hash", "<u8"), ("start", "<i4"), ("end", "<i4")])
_PARAGRAPH_SCHEMA = "struct<hash: binary, start: int, end: int, sentences: binary>"
_SECTION_SCHEMA = f"struct<hash: binary, paragraphs: array<{_PARAGRAPH_SCHEMA}>>"
_TREE_SCHEMA = (
    f"struct<root: string, n_chars: long, sections: array<{_SECTION_SCHEMA}>>"
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_COMPARISON_SCHEMA = (
    f"struct<likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}>"
)


def _struct_array(
    mask: pa.Array | None = None, **fields: pa.Array | np.ndarray
) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields), mask=mask)


def _find_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph and sentence byte offsets of flattened texts."""

    def offsets_after(is_delimiter: np.ndarray) -> np.ndarray:
        is_delimiter[offsets[offsets > 0] - 1] = False
        return np.flatnonzero(is_delimiter) + 1

    def merge_offsets(*offset_arrays: np.ndarray) -> np.ndarray:
        sorted_offsets = np.sort(np.concatenate(offset_arrays))
        return sorted_offsets[run_start_mask(sorted_offsets)]

    lines = offsets_after(data == ord("\n"))
    paragraphs = merge_offsets(offsets, lines[~np.isin(data[lines], list(b"\r\n"))])
    stops = offsets_after((data == ord(".")) | (data == ord("!")) | (data == ord("?")))
    first, second, third = _IDEOGRAPHIC_STOP
    cjk_stops = offsets_after(data == third)
    cjk_stops = cjk_stops[
        (data[cjk_stops - 3] == first) & (data[cjk_stops - 2] == second)
    ]
    return paragraphs, merge_offsets(
        paragraphs, stops[data[stops] == ord(" ")] + 1, cjk_stops
    )


def _split_bytes(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return binary_array(data, offsets).to_numpy(zero_copy_only=False).tolist()


def _hash_segments(prefix: bytes, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return concatenated segment hashes. A per-level prefix stops text forging an inner node."""
    digests = [
        sha256(prefix + segment).digest() for segment in _split_bytes(data, offsets)
    ]
    return np.frombuffer(b"".join(digests), np.uint8)


def _hash_array(hashes: np.ndarray) -> pa.Array:
    return binary_array(hashes, np.arange(0, len(hashes) + 1, _HASH_BYTES))


def _build_trees(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    paragraph_offsets, sentence_offsets = _find_boundaries(data, offsets)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def to_spans(byte_offsets: np.ndarray) -> np.ndarray:
        origins = to_char_offsets(offsets)[
            np.searchsorted(offsets, byte_offsets[:-1], "right") - 1
        ]
        char_offsets = to_char_offsets(byte_offsets)
        return (np.stack([char_offsets[:-1], char_offsets[1:]]) - origins).astype(
            np.int32
        )

    sentences = np.empty(len(sentence_offsets) - 1, _SENTENCE_DTYPE)
    sentences["hash"] = np.fromiter(
        map(xxh3_64_intdigest, _split_bytes(data, sentence_offsets)), np.uint64
    )
    sentences["start"], sentences["end"] = to_spans(sentence_offsets)
    packed_offsets = _SENTENCE_DTYPE.itemsize * np.searchsorted(
        sentence_offsets, paragraph_offsets
    )
    packed = binary_array(sentences.view(np.uint8), packed_offsets)

    leaves, (start, end) = _hash_segments(b"P", data, paragraph_offsets), to_spans(
        paragraph_offsets
    )
    paragraphs = _struct_array(
        hash=_hash_array(leaves), start=start, end=end, sentences=packed
    )

    line_breaks = np.diff(
        np.searchsorted(np.flatnonzero(data == ord("\n")), paragraph_offsets)
    )
    is_last = np.isin(paragraph_offsets[1:], offsets) | (line_breaks > 1)
    is_hash_boundary = leaves[::_HASH_BYTES] % _PARAGRAPHS_PER_SECTION == 0
    section_offsets = np.append(0, np.flatnonzero(is_last | is_hash_boundary) + 1)
    branches = _hash_segments(b"S", leaves, _HASH_BYTES * section_offsets)
    sections = _struct_array(
        hash=_hash_array(branches), paragraphs=list_array(paragraphs, section_offsets)
    )

    tree_offsets = np.searchsorted(paragraph_offsets[section_offsets], offsets)
    roots = _hash_array(_hash_segments(b"R", branches, _HASH_BYTES * tree_offsets))
    return _struct_array(
        root=pa.array(map(bytes.hex, roots.to_pylist()), pa.string()),
        n_chars=np.diff(to_char_offsets(offsets)),
        sections=list_array(sections, tree_offsets),
    )


class _Level(NamedTuple):
    """A set of ``nodes`` at one depth, with their trees' ``rows`` and their 64-bit ``hashes``."""

    nodes: pa.Array | np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def children(self, field_name: str) -> "_Level":
        lists = self.nodes.field(field_name)
        nodes = lists.flatten()
        rows = np.repeat(self.rows, lists.value_lengths().to_numpy())
        hashes, _ = flatten_bytes(nodes.field("hash"))
        return _Level(nodes, rows, hashes.view(np.uint64)[:: _HASH_BYTES // 8])

    def sentences(self) -> "_Level":
        data, offsets = flatten_bytes(self.nodes.field("sentences"))
        nodes = data.view(_SENTENCE_DTYPE)
        counts = np.diff(offsets) // _SENTENCE_DTYPE.itemsize
        return _Level(nodes, np.repeat(self.rows, counts), nodes["hash"])

    def keys(self) -> np.ndarray:
        return self.hashes ^ splitmix64(self.rows.astype(np.uint64))

    def without(self, other: "_Level") -> "_Level":
        """Return the multiset difference ``self - other``, matching nodes on row and hash."""
        keys = self.keys()
        other_keys = np.sort(other.keys())
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        duplicate_rank = np.arange(len(keys)) - np.searchsorted(keys, keys)
        n_matches = np.searchsorted(other_keys, keys, "right") - np.searchsorted(
            other_keys, keys
        )
        unmatched = np.sort(order[duplicate_rank >= n_matches])
        return _Level(*(column.take(unmatched) for column in self))


def _edited_spans(sentences: _Level, n_trees: int) -> tuple[pa.Array, np.ndarray]:
    """Merge adjacent sentences into spans and return each tree's spans and their total length."""
    rows = sentences.rows
    start = sentences.nodes["start"]
    end = sentences.nodes["end"]
    is_span_start = run_start_mask(rows) | (start != np.roll(end, 1))
    spans = _struct_array(
        start=start[is_span_start], end=end[np.roll(is_span_start, -1)]
    )
    offsets = sizes_to_offsets(np.bincount(rows[is_span_start], minlength=n_trees))
    return list_array(spans, offsets), np.bincount(rows, end - start, n_trees)


def _compare_tree_arrays(old: pa.Array, new: pa.Array) -> pa.Array:
    root_differs = pc.not_equal(
        pc.struct_field(old, "root"), pc.struct_field(new, "root")
    )
    rows = np.flatnonzero(root_differs.fill_null(False).to_numpy(zero_copy_only=False))
    before, after = (
        _Level(trees.take(rows), rows, np.empty(0)) for trees in (old, new)
    )
    for field_name in ("sections", "paragraphs"):
        before = before.children(field_name)
        after = after.children(field_name)
        before, after = before.without(after), after.without(before)
    before = before.sentences()
    after = after.sentences()
    removed, removed_chars = _edited_spans(before.without(after), len(old))
    added, added_chars = _edited_spans(after.without(before), len(old))
    total_chars = (
        pc.add(old.field("n_chars"), new.field("n_chars")).fill_null(0).to_numpy()
    )
    similarity = 1 - (removed_chars + added_chars) / np.maximum(total_chars, 1)
    return _struct_array(
        root_differs.is_null(), likeness=similarity, removed=removed, added=added
    )


def merkle_tree(text: Column | str) -> Column:
    """Build a text's tree: hex ``root``, ``n_chars`` and ``sections``. Null is treated as empty."""
    return arrow_udf(_build_trees, _TREE_SCHEMA)(text)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees without reading their texts. Return null if either tree is null.

    ``removed`` and ``added`` are zero-based, end-exclusive code point spans of sentences missing
    from the other text. ``likeness`` is the fraction of both texts outside these spans, so it is
    1 for equal texts and for sentences that were only reordered. A sentence ends with its
    paragraph, after one of ``.!?`` followed by a space, or after an ideographic full stop.
    """
    return arrow_udf(_compare_tree_arrays, _COMPARISON_SCHEMA)(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``tree``, which can be stored for later change detection.

    Null and empty texts have the same root and no sections. Duplicate rows and rows with a null id
    are preserved, and other columns are ignored.
    """
    return docs.select("doc_id", merkle_tree("text").alias("tree"))


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``likeness``, ``removed`` and ``added`` for each document whose root hash changed.

    Both inputs come from :func:`fingerprint_documents`; ids present in only one are excluded.
    """
    pairs = old.selectExpr("doc_id", "tree AS old").join(
        new.selectExpr("doc_id", "tree AS new"), "doc_id"
    )
    changed = pairs.filter(col("old.root") != col("new.root"))
    return changed.select("doc_id", compare_trees("old", "new").alias("edits")).select(
        "doc_id", "edits.*"
    )
