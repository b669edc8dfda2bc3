"""Vectorised NumPy helpers for processing a batch of rows within a task."""

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row where any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run, given a mask of run starts."""
    bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    return bounds[:-1], bounds[1:]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last element, is below ``limit``."""
    for start, end in zip(
        *run_bounds(changes(lengths_to_offsets(sizes)[:-1] // limit)), strict=True
    ):
        yield slice(int(start), int(end))


class SpanHasher:
    """Computes a position-independent 64-bit rolling hash for any span of a sequence.

    Equal spans hash to the same value in every task, so no shared dictionary is needed.
    """

    def __init__(self, values: np.ndarray):
        terms = _powers(_BASE, len(values))
        terms *= values + np.uint64(1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = _powers(_INVERSE_BASE, len(values) + 1)

    def between(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each span ``[start, end)``."""
        return splitmix64((self._sums[end] - self._sums[start]) * self._shifts[start])

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of size ``width``, ordered by start position."""
        return self.between(slice(None, -width), slice(width, None))


def _powers(base: int, count: int) -> np.ndarray:
    """Compute consecutive powers modulo 2**64 as the outer product of two small tables."""
    fine = np.cumprod(np.full(512, base, np.uint64))
    coarse = np.cumprod(np.full(count // 512 + 1, fine[-1]))
    return np.multiply.outer(coarse, fine).ravel()[:count]


def pack_positions(hashes: np.ndarray) -> np.ndarray:
    """Replace each hash's low 32 bits with its position, so a minimum also gives the argmin."""
    return (hashes & 0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)


def unpack_positions(packed: np.ndarray) -> np.ndarray:
    """Extract the positions stored by :func:`pack_positions`."""
    return (packed & 0xFFFFFFFF).view(np.int64)
