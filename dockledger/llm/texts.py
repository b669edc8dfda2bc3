"""Text batches as flat arrays, for vectorized processing without per-character or per-word loops."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockledger.llm.arrays import lengths_to_offsets, chunk_slices, concat_ranges

# Small enough that the arrays built from one chunk fit in the CPU cache.
CHUNK_BYTES = 128 * 1024


class Spans(NamedTuple):
    """Spans of a flat array. Spans ``offsets[i]`` up to ``offsets[i + 1]`` belong to text ``i``."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Concatenated texts: text ``i`` is ``units[offsets[i]:offsets[i + 1]]``."""

    units: np.ndarray
    offsets: np.ndarray

    def translate(
        self, convert: Callable[[str], int], dtype: type = np.uint32
    ) -> "Texts":
        """Map each code point to ``convert(character)``, called once per distinct character."""
        distinct_codes = np.flatnonzero(np.bincount(self.units, minlength=1))
        lookup = np.zeros(distinct_codes.max(initial=0) + 1, dtype)
        lookup[distinct_codes] = [
            convert(chr(code)) for code in distinct_codes.tolist()
        ]
        return Texts(lookup.take(self.units), self.offsets)


def text_chunk_slices(
    column: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each. A longer text is never split."""
    return chunk_slices(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, target_bytes
    )


def to_byte_strings(column: pa.Array) -> list[bytes]:
    """Convert each text to bytes, treating nulls as empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def as_bytes(column: pa.Array) -> Texts:
    """Return a zero-copy byte view of a string or binary column, treating nulls as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    units = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Texts(units, offsets - offsets[0])


def as_code_points(column: pa.Array) -> Texts:
    """Decode a string column to code points, replacing invalid UTF-8 with U+FFFD."""
    values = [value.decode(errors="replace") for value in to_byte_strings(column)]
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    return Texts(
        np.frombuffer("".join(values).encode("utf-32-le"), "<u4"),
        lengths_to_offsets(lengths),
    )


def dictionary_encode(data: bytes | np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode byte strings as collision-free, zero-based IDs in order of first appearance."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    strings = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return strings.dictionary_encode().indices.to_numpy()


def maximal_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values in ``mask``, splitting at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    start = np.flatnonzero(mask & ~continues_run[:-1])
    end = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(start, end, np.searchsorted(start, offsets))


def split_words(texts: Texts) -> Spans:
    """Split texts into word spans on spaces, tabs and ASCII line breaks."""
    units = texts.units
    return maximal_runs((units != 32) & ((units < 9) | (units > 13)), texts.offsets)


def sliding_windows(offsets: np.ndarray, width: int) -> Spans:
    """Return every span of ``width`` consecutive units within a single text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    start = concat_ranges(offsets[:-1], counts)
    return Spans(start, start + width, lengths_to_offsets(counts))
