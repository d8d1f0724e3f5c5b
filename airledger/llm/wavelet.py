"""A wavelet matrix: a sequence of ids stored as bit-planes that can be searched without decoding.

Plane 0 holds the most significant bit of every id. The ids are then stably partitioned, zeros
before ones, and plane 1 holds the next bit in that order, and so on. Counting ones (rank) maps a
position down through the planes, and finding the nth one (select) maps it back up (see "The wavelet
matrix", Information Systems 47, 2015). Partitioning also groups equal ids, which helps compression.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

_BLOCK_BITS = 512
# Row n has the first n bits of a block set.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1).view(
    np.uint64
)


class BitPlane:
    """A packed bit vector with a prefix popcount per 512-bit block (12.5% space overhead)."""

    def __init__(self, packed: bytes, length: int):
        self._length = length
        padded = packed.ljust((length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self._bytes = np.frombuffer(padded, np.uint8)
        self._blocks = self._bytes.view(np.uint64).reshape(-1, _BLOCK_BITS // 64)
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(ones) - ones
        self.zeros = length - int(ones.sum())

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(self._bytes, count=self._length).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self._bytes[positions // 8] >> (7 - positions % 8) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        popcounts = np.bitwise_count(self._blocks[block] & _PREFIX_MASKS[bit_offset])
        ones = self._ones_before[block] + popcounts.sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the nth occurrence of ``bit`` for each zero-based n in ``ranks``.

        Finds the block from the prefix counts, then uses binary search within it.
        """
        starts = np.arange(len(self._blocks)) * _BLOCK_BITS
        prefix_counts = self._ones_before if bit else starts - self._ones_before
        positions = starts[np.searchsorted(prefix_counts, ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the positions of ids with the given bit to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """A sequence of ``length`` ids stored as packed bit ``planes``, most significant bit first."""

    def __init__(self, planes: Sequence[bytes], length: int):
        self.planes, self.length = planes, length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=0))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(np.packbits(bits).tobytes())
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes, len(ids))

    @cached_property
    def _levels(self) -> list[tuple[int, BitPlane]]:
        """The ``(bit shift, plane)`` pairs, most significant bit first."""
        shifts = reversed(range(len(self.planes)))
        return [
            (shift, BitPlane(plane, self.length))
            for shift, plane in zip(shifts, self.planes)
        ]

    def decode(self) -> np.ndarray:
        """Return all ids in their original order by undoing the stable partitions in reverse."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in reversed(self._levels):
            bits = plane.bits()
            partitioned = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            ids[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for shift, plane in self._levels:
            bits = plane.get(positions)
            ids = ids | bits << shift
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token_id: int) -> int:
        """Count the occurrences of ``token_id``."""
        start, end = self._run(token_id)
        return int(end - start)

    def locate(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        positions = np.arange(*self._run(token_id))
        for shift, plane in reversed(self._levels):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _run(self, token_id: int) -> np.ndarray:
        """Return the ``[start, end)`` range of ``token_id`` after the last stable partition."""
        bounds = np.array(
            [0, self.length if 0 <= token_id < 1 << len(self.planes) else 0]
        )
        for shift, plane in self._levels:
            bounds = plane.descend(token_id >> shift & 1, bounds)
        return bounds
