"""An edit-distance LSH index over word sequences, using CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step
emits the current word, and a random bit that depends only on the step and the word decides whether
to advance. Walks over similar sequences realign after each edit, so a small edit distance maps to a
small Hamming distance. Each repetition uses its own random bits and samples a few positions as a
hash key.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from dockledger.llm.arrays import (
    SpanHasher,
    splitmix64,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)

# Longer sequences are indexed in parts. At least one part has no more than the overall edit rate.
_MAX_PART_LENGTH = 64

_SAMPLED_POSITIONS = 4
_REPETITIONS_PER_BATCH = 16
_TRIALS = 400
_WALKS_PER_BATCH = 2**11
_PADDING = np.uint64(0)


class _LookupTable(NamedTuple):
    """Sorted hash keys for the parts of one length, with each part's item ID and offset in it."""

    repetitions: int
    keys: np.ndarray
    part_of_key: np.ndarray
    items: np.ndarray
    shifts: np.ndarray


class CgkIndex:
    """Finds the windows of a text that are within ``max_edit_rate`` edits per word of an item.

    For each item length, repetitions are added until the target ``recall`` is reached on simulated
    copies with the maximum allowed edits. Exact copies always collide with their original.
    """

    def __init__(
        self, items: Sequence[np.ndarray], max_edit_rate: float, recall: float
    ):
        self._max_edit_rate = max_edit_rate
        parts_by_length: dict[int, list[tuple[int, int, np.ndarray]]] = {}
        for item_id, words in enumerate(items):
            for part in np.array_split(
                np.arange(len(words)), -(-len(words) // _MAX_PART_LENGTH)
            ):
                parts_by_length.setdefault(len(part), []).append(
                    (item_id, part[0], words[part])
                )
        # Maps a bigram hash to a bitmask of the lengths of the parts that contain the bigram.
        self._pair_lengths = np.zeros(
            1 << max(16, (4 * sum(map(len, items))).bit_length()), "u8"
        )
        self._tables: dict[int, _LookupTable] = {}
        for length, parts in parts_by_length.items():
            item_ids, offsets, words = map(np.array, zip(*parts, strict=True))
            repetitions = estimate_repetitions(
                length, self.edits_allowed(length), recall
            )
            keys = sampled_keys(words, range(repetitions)).ravel()
            order = np.argsort(keys)
            part_of_key = (order // repetitions).astype(np.int32)
            self._tables[length] = _LookupTable(
                repetitions, keys[order], part_of_key, item_ids, offsets
            )
            self._pair_lengths[self._pair_cells(words.ravel())] |= np.uint64(
                1 << length - 1
            )

    def edits_allowed(self, length: int) -> int:
        """Return the maximum edit distance allowed for an item of ``length`` words."""
        return int(self._max_edit_rate * length + 1e-9)

    def candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield rows of (text index, item ID, implied item start offset) for colliding windows."""
        hasher = SpanHasher(words)
        for length, start in self._plausible_windows(words):
            table = self._tables[length]
            text_idx = np.searchsorted(offsets, start, "right") - 1
            end = np.minimum(start + length, offsets[text_idx + 1])
            # Deduplicate windows so that repeated text is embedded only once.
            hashes = hasher.between(start, end)
            _, unique_idx, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            hits, part_idx = self._collisions(
                words, start[unique_idx], end[unique_idx], length
            )
            num_matches = np.bincount(hits, minlength=len(unique_idx))
            window_idx = np.repeat(np.arange(len(start)), num_matches[inverse])
            part_idx = part_idx[
                concat_ranges(
                    lengths_to_offsets(num_matches)[inverse], num_matches[inverse]
                )
            ]
            item_start = start[window_idx] - table.shifts[part_idx]
            yield np.column_stack(
                [text_idx[window_idx], table.items[part_idx], item_start]
            )

    def _collisions(
        self, words: np.ndarray, start: np.ndarray, end: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window, part) pairs that share a key in any repetition, sorted by window."""
        repetitions, keys, part_of_key, item_ids, _ = self._tables[length]
        pairs = []
        for chunk in chunk_slices(np.full(len(start), repetitions), _WALKS_PER_BATCH):
            positions = start[chunk, None] + np.arange(length)
            windows = np.where(
                positions < end[chunk, None],
                words.take(positions, mode="clip"),
                _PADDING,
            )
            probes = sampled_keys(windows, range(repetitions)).ravel()
            low = np.searchsorted(keys, probes)
            hits = np.flatnonzero(keys.take(low, mode="clip") == probes)
            num_matches = np.searchsorted(keys, probes[hits], "right") - low[hits]
            window_idx = chunk.start + np.repeat(hits // repetitions, num_matches)
            pairs.append(
                np.unique(
                    window_idx * len(item_ids)
                    + part_of_key[concat_ranges(low[hits], num_matches)]
                )
            )
        return np.divmod(np.concatenate(pairs), len(item_ids))

    def _plausible_windows(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed length with the start offsets of windows that pass the bigram filter.

        An edit breaks at most two bigrams, which gives a lower bound on the bigrams a match shares
        with items of its length. Skipping windows below that bound causes no false negatives.
        """
        length_masks = self._pair_lengths.take(self._pair_cells(words))
        hits = np.flatnonzero(length_masks)
        length_masks = length_masks[hits]
        for length in self._tables:
            min_bigrams = length - 1 - 2 * self.edits_allowed(length)
            if min_bigrams < 1 <= len(words):
                yield length, np.arange(len(words))
                continue
            bigram_positions = hits[length_masks & np.uint64(1 << length - 1) != 0]
            min_start = np.maximum(
                bigram_positions[min_bigrams - 1 :] - (length - 2), 0
            )
            num_starts = bigram_positions[: len(min_start)] - min_start + 1
            if (is_valid := num_starts > 0).any():
                yield length, np.unique(
                    concat_ranges(min_start[is_valid], num_starts[is_valid])
                )

    def _pair_cells(self, words: np.ndarray) -> np.ndarray:
        return (SpanHasher(words).sliding(2) & (len(self._pair_lengths) - 1)).view(
            np.int64
        )


def embed(sequences: np.ndarray, repetitions: range, num_steps: int) -> np.ndarray:
    """Return the word position of each random walk, indexed by (step, sequence, repetition).

    Words are 64-bit hashes. One bit of the word's per-repetition hash decides whether to advance.
    A walk that passes the end of its sequence stays on the padding, whose bits are all zero.
    """
    num_rows, length = sequences.shape
    padded = np.column_stack([sequences, np.full(num_rows, _PADDING)])
    row_start = np.arange(num_rows * len(repetitions), dtype=np.int64) * (length + 1)
    walks = np.empty((num_steps, len(row_start)), np.int64)
    position = row_start.copy()
    for step in range(num_steps):
        if step % 64 == 0:
            multipliers = _random_bits(repetitions, step) | 1
            advance_bits = (padded[:, None, :] * multipliers[:, None]).ravel()
            advance_bits = (advance_bits ^ advance_bits >> 32).view(np.int64)
        walks[step] = position
        position += advance_bits.take(position) >> step % 64 & 1
    return (walks - row_start).reshape(num_steps, num_rows, len(repetitions))


def sampled_keys(sequences: np.ndarray, repetitions: range) -> np.ndarray:
    """Hash sampled embedding positions for each sequence (row) and repetition (column)."""
    num_rows, length = sequences.shape
    num_steps = 2 * length
    col_idx = np.arange(len(repetitions))
    keys = np.tile(_random_bits(repetitions, -1), (num_rows, 1))
    for chunk in chunk_slices(np.full(num_rows, len(repetitions)), _WALKS_PER_BATCH):
        walks = embed(sequences[chunk], repetitions, num_steps)
        padded = np.column_stack([sequences[chunk], np.full(walks.shape[1], _PADDING)])
        for sample in range(_SAMPLED_POSITIONS):
            step = _random_bits(repetitions, -2 - sample) % num_steps
            keys[chunk] = splitmix64(
                keys[chunk] + np.take_along_axis(padded, walks[step, :, col_idx].T, 1)
            )
    return keys


def estimate_repetitions(length: int, num_edits: int, recall: float) -> int:
    """Estimate the repetitions needed for ``recall`` on copies with ``num_edits`` random edits."""
    if not num_edits:
        return 1
    rng = np.random.default_rng(length)
    text = rng.integers(1, 2**64, (_TRIALS, length + num_edits), np.uint64)
    originals, copies = text[:, :length], text
    col_idx = np.arange(length + num_edits)
    for _ in range(num_edits):
        edit_position = rng.integers(length, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, (_TRIALS, 1))
        source_idx = np.clip(
            col_idx + shift * (col_idx >= edit_position), 0, col_idx[-1]
        )
        new_word = rng.integers(1, 2**64, (_TRIALS, 1), np.uint64)
        copies = np.take_along_axis(copies, source_idx, 1)
        copies = np.where((col_idx == edit_position) & (shift <= 0), new_word, copies)
    copies = copies[:, :length]
    for num_repetitions in count(0, _REPETITIONS_PER_BATCH):
        if len(originals) <= (1 - recall) * _TRIALS:
            return num_repetitions
        batch = range(num_repetitions, num_repetitions + _REPETITIONS_PER_BATCH)
        missed = (sampled_keys(originals, batch) != sampled_keys(copies, batch)).all(
            axis=1
        )
        originals = originals[missed]
        copies = copies[missed]


def _random_bits(repetitions: range, seed: int) -> np.ndarray:
    return splitmix64(
        splitmix64(np.array(repetitions, np.uint64) + 1) + np.uint64(seed % 2**64)
    )
