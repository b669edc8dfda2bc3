"""Deduplicate long byte substrings using longest previous factor (LPF) arrays.

Among all suffixes that start earlier, the one with the longest common prefix (LCP) is a suffix's
previous or next smaller position in suffix order (Crochemore and Ilie, 2008). A position whose LPF
reaches the minimum length starts a duplicate of an earlier substring.

This does not require a corpus-wide suffix array. Suffixes are sharded by the minimizer of their
leading bytes, so those with a long enough common prefix land in the same shard, and each shard
builds its own array.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from dockledger.llm.arrays import (
    changes,
    splitmix64,
    unpack_positions,
    run_bounds,
    pack_positions,
)
from dockledger.llm.repeats import (
    repeated_byte_mask,
    mask_to_spans,
    with_repeated_spans,
)
from dockledger.llm.texts import (
    Spans,
    Texts,
    as_bytes,
    dictionary_encode,
    sliding_windows,
    text_chunk_slices,
)

# Multiplying by an odd number is a bijection and mixes every byte into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, shard_fragments: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a lower id, or at a lower offset in the same one. Substrings
    may overlap, never cross documents, and are matched against the original input. Returns one row
    per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans, and the ``kept``
    UTF-8 bytes. Removing a span may split a multi-byte character. ``shard_fragments`` bounds
    per-task memory and does not affect the result.

    A null text is treated as empty, and a null id sorts last. Rows with the same id and text count
    as one document and each receive its result; other rows that share an id are ordered by a hash
    of their text. Other columns are ignored, and an empty input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    annotated = with_repeated_spans(
        documents, _PreviousFactorMethod(min_bytes), shard_fragments
    )
    return annotated.selectExpr("CAST(doc_id AS BIGINT)", "text", "repeats").mapInArrow(
        _remove_spans_from_batches,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary",
    )


def longest_previous_factors(prefixes: np.ndarray) -> np.ndarray:
    """Return each suffix's maximum LCP length with any earlier suffix.

    Row ``i`` holds the leading bytes of suffix ``i``, so lengths are capped at the row width.
    """
    n_suffixes, width = prefixes.shape
    order = suffix_array(prefixes)
    lcp = lcp_array(prefixes.take(order, axis=0))
    # Ties are ordered by position, so a tied suffix directly follows its previous smaller value.
    factors = np.full(n_suffixes, width)
    untied = np.flatnonzero(lcp < width)
    order = order[untied].astype(np.int32)
    lcp = lcp[untied]
    prev_lcp = _lcp_with_previous_smaller(order, lcp)
    next_lcp = _lcp_with_previous_smaller(order[::-1], np.roll(lcp[::-1], 1))[::-1]
    factors[order] = np.maximum(prev_lcp, next_lcp)
    return factors


def suffix_array(prefixes: np.ndarray) -> np.ndarray:
    """Return suffix indices sorted by leading bytes, with ties broken by position.

    A fast presort on integer keys that pack the leading bits and position leaves the input nearly
    sorted for the merge sort on full rows.
    """
    n_suffixes, width = prefixes.shape
    leading = np.zeros((n_suffixes, 8), np.uint8)
    index_bits = n_suffixes.bit_length()
    leading[:, :width] = prefixes[:, :8]
    keys = leading.view(">u8").ravel() >> index_bits << index_bits | np.arange(
        n_suffixes, dtype=np.uint64
    )
    presorted = (np.sort(keys) & (1 << index_bits) - 1).view(np.int64)
    return presorted[
        np.argsort(prefixes.view(f"S{width}").ravel().take(presorted), kind="stable")
    ]


def lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or zero for the first row."""
    mismatches = np.ones(rows.shape, bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:])
    lcp = mismatches.argmax(axis=1).astype(np.min_scalar_type(rows.shape[1]))
    lcp[(lcp == 0) & ~mismatches[:, 0]] = rows.shape[1]
    return lcp


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1 if there is none.

    Values must be distinct and non-negative. All searches run together using binary lifting, so
    the number of steps is logarithmic for any input.
    """
    padded = np.insert(values, 0, -1)
    minima = _build_min_sparse_table(padded)
    idx = np.arange(len(values))
    for level in reversed(range(len(minima))):
        idx -= (minima[level].take(idx) > padded[1:]).astype(np.int64) << level
    return idx - 1


def _lcp_with_previous_smaller(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with its previous smaller value: the range minimum of ``lcp``."""
    prev_rank = previous_smaller(order)
    rank = np.arange(len(order))
    level = np.frexp(rank - prev_rank)[1].astype(np.int64) - 1
    minima = _build_min_sparse_table(lcp)
    row_offset = level * len(order)
    return np.minimum(
        minima.take(row_offset + rank),
        minima.take(row_offset + prev_rank + (1 << level)),
    )


def _build_min_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a table whose row ``k`` is the minimum of the ``2**k`` values ending at each index."""
    minima = np.empty((len(values).bit_length(), len(values)), values.dtype)
    minima[:1] = values
    for level, (prev_row, next_row) in enumerate(pairwise(minima)):
        step = 1 << level
        next_row[:step] = prev_row[:step]
        np.minimum(prev_row[step:], prev_row[:-step], out=next_row[step:])
    return minima


@dataclass(frozen=True)
class _PreviousFactorMethod:
    """Anchors ``width``-byte windows by minimizers and flags all but the first occurrence."""

    width: int

    @property
    def anchor_sizes(self) -> tuple[int, ...]:
        return (self.width + 2) // 3, (3 * self.width + 3) // 4, self.width

    def anchors(self, texts: Texts, size: int) -> tuple[Spans, np.ndarray, np.ndarray]:
        """Anchor each window by its leftmost ``size``-byte substring with minimal prefix hash."""
        hashes = _prefix_hashes(texts.units, size)
        minima = pack_positions(hashes)
        range_size = 1
        n_candidates = self.width - size + 1
        while step := min(range_size, n_candidates - range_size):
            minima = np.minimum(minima[:-step], minima[step:])
            range_size = range_size + step
        windows = sliding_windows(texts.offsets, self.width)
        position = unpack_positions(minima.take(windows.start))
        first, end = run_bounds(changes(position))
        minimizer_idx = position[first]
        anchor_hashes = np.zeros(len(first), np.uint64)
        for shift in (*range(0, size - 8, 8), max(size - 8, 0)):
            anchor_hashes = splitmix64(
                anchor_hashes + hashes.take(minimizer_idx + shift)
            )
        return windows, np.repeat(anchor_hashes, end - first), position

    def compare(self, texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray]:
        """Flag the windows that duplicate an earlier window.

        Identical fragments are sorted only once, since every window of a later copy is a duplicate.
        Only suffixes with tied prefix hashes are sorted on the full window.
        """
        windows = sliding_windows(texts.offsets, self.width)
        is_new_fragment = changes(np.maximum.accumulate(dictionary_encode(*texts)))
        is_duplicate = np.repeat(~is_new_fragment, np.diff(windows.offsets))
        candidates = np.flatnonzero(~is_duplicate)
        hashes = _prefix_hashes(texts.units, self.width).take(windows.start[candidates])
        sorted_keys = np.sort(pack_positions(hashes))
        same_hash = ~changes(sorted_keys >> 32)
        tied = candidates[
            np.sort(unpack_positions(sorted_keys[same_hash | np.roll(same_hash, -1)]))
        ]
        prefixes = sliding_window_view(texts.units, self.width)[windows.start[tied]]
        is_duplicate[tied] = longest_previous_factors(prefixes) >= self.width
        return windows, ~is_duplicate, is_duplicate


def _prefix_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``min(size, 8)`` bytes starting at each position."""
    padded = np.append(units, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(units), "<u8", padded, strides=(1,))
    return uint64_view * np.uint64((_HASH_MULTIPLIER << 8 * max(8 - size, 0)) % 2**64)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_chunk_slices(batch["text"], 2**20):
            documents = batch[rows]
            texts = as_bytes(documents["text"])
            remove_mask = repeated_byte_mask(texts, documents["repeats"])
            byte_slices = map(slice, texts.offsets[:-1], texts.offsets[1:])
            deduped_texts = [
                texts.units[byte_slice][~remove_mask[byte_slice]].tobytes()
                for byte_slice in byte_slices
            ]
            yield pa.record_batch(
                {
                    "doc_id": documents["doc_id"],
                    "n_bytes": np.diff(texts.offsets),
                    "removed": mask_to_spans(remove_mask, texts.offsets),
                    "kept": pa.array(deduped_texts, pa.binary()),
                }
            )
