"""Remove every occurrence of long repeated passages using recompression (Jez, 2015).

Alternating rounds replace each run of equal symbols, and then each pair of a "left" and a "right"
symbol, with a new symbol. Symbol ids and left/right assignments are content hashes, so they are
globally consistent without a dictionary and all rounds for all documents run in one Spark stage.
Equal passages compress identically except at their boundaries: a window's *interior*, which is
what remains after trimming the boundary symbols in every round, is independent of its context. A
few consecutive high-level symbols of the interior form the window's anchor, and windows that share
an anchor are verified word for word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.llm.arrays import (
    SpanHasher,
    changes,
    splitmix64,
    lengths_to_offsets,
    unpack_positions,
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
    split_words,
    text_chunk_slices,
)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 35,
    levels: int = 3,
    shard_fragments: int = 2048,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one document, and duplicates are detected on the original
    input. Returns one row per document: ``doc_id``, ``n_words``, the maximal ``removed`` spans of
    word indices, and the ``kept`` words joined by single spaces. ``levels`` is the number of
    run-then-pair compression passes and ``shard_fragments`` bounds per-task memory. Neither
    affects the result.

    A null text has no words, and a null id is treated like any other id. Rows with the same id and
    text count as one document and each receive its result. Other columns are ignored, and an empty
    input returns an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    annotated = with_repeated_spans(
        documents, _RecompressionMethod(min_words, levels), shard_fragments
    )
    deduped = annotated.selectExpr(
        "CAST(doc_id AS BIGINT)", "text", "repeats"
    ).mapInArrow(
        _remove_spans_from_batches,
        "doc_id bigint, n_words bigint, removed array<struct<start: int, end: int>>, kept binary",
    )
    return deduped.withColumn("kept", F.col("kept").cast("string"))


@dataclass(frozen=True)
class Level:
    """The symbol sequence at one compression level, with the interior of each window.

    Symbol ``i`` covers the words from ``bounds[i]`` to ``bounds[i + 1]``. An interior is the
    half-open symbol range ``[first, end)``, and is empty once ``end <= first``.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def compress_runs(self) -> "Level":
        """Replace each run of equal symbols with one symbol.

        Interiors drop their first and last runs, which may extend beyond the window.
        """
        is_start = changes(self.symbols)
        offsets = np.append(np.flatnonzero(is_start), len(is_start))
        symbols = self.symbols[offsets[:-1]]
        lengths = np.diff(offsets).view(np.uint64)
        long_runs = np.flatnonzero(lengths > 1)
        symbols[long_runs] = splitmix64(
            symbols[long_runs] + splitmix64(lengths[long_runs])
        )
        group_ids = np.cumsum(is_start) - 1
        return self._regrouped(symbols, offsets, group_ids + 1, group_ids)

    def compress_pairs(self, salt: int) -> "Level":
        """Replace each left-right pair with one symbol.

        Interiors drop any boundary symbol that could pair with a symbol outside them.
        """
        is_left = splitmix64(self.symbols + np.uint64(salt)).view(np.int64) < 0
        is_start = np.ones(len(is_left), bool)
        is_start[1:] = is_left[1:] | ~is_left[:-1]
        offsets = np.append(np.flatnonzero(is_start), len(is_start))
        symbols = self.symbols[offsets[:-1]]
        paired = np.flatnonzero(np.diff(offsets) > 1)
        symbols[paired] = splitmix64(
            splitmix64(symbols[paired]) + self.symbols[offsets[paired] + 1]
        )
        group_ids = np.cumsum(is_start) - 1
        return self._regrouped(
            symbols, offsets, group_ids + ~is_left, group_ids + ~is_left
        )

    def lowest_phrases(
        self, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each interior's minimizer among the symbol sequences spanning ``min_words`` words.

        Returns a mask of the interiors that have one, and each minimizer's hash and word position.
        """
        ends = np.searchsorted(self.bounds, self.bounds[:-1] + min_words)
        ends = ends[ends < len(self.bounds)]
        hashes = SpanHasher(self.symbols).between(np.arange(len(ends)), ends)
        cumulative_ends = np.cumsum(np.bincount(ends, minlength=len(self.bounds)))
        n_candidates = cumulative_ends[self.end] - self.first
        has_phrase = n_candidates > 0
        first = self.first[has_phrase]
        n_candidates = n_candidates[has_phrase]
        minima = pack_positions(hashes)
        range_size = 1
        best = np.empty(len(first), np.uint64)
        while range_size <= n_candidates.max(initial=0):
            idx = np.flatnonzero(
                (n_candidates >= range_size) & (n_candidates < 2 * range_size)
            )
            best[idx] = np.minimum(
                minima[first[idx]], minima[(first + n_candidates)[idx] - range_size]
            )
            minima = np.minimum(minima[:-range_size], minima[range_size:])
            range_size = 2 * range_size
        minimizer_idx = unpack_positions(best)
        return has_phrase, hashes[minimizer_idx], self.bounds[minimizer_idx]

    def _regrouped(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        new_first: np.ndarray,
        new_end: np.ndarray,
    ) -> "Level":
        is_nonempty = self.first < self.end
        first = new_first.take(self.first, mode="clip")
        end = new_end.take(self.end - 1, mode="clip") * is_nonempty
        return Level(symbols, self.bounds[offsets], first, end)


@dataclass(frozen=True)
class _RecompressionMethod:
    """Anchors ``width``-word windows by interior symbols and flags every copy of a duplicate."""

    width: int
    levels: int

    @property
    def anchor_sizes(self) -> tuple[int, ...]:
        return (self.width + 4) // 5, (3 * self.width + 3) // 4, self.width

    def anchors(self, texts: Texts, size: int) -> tuple[Spans, np.ndarray, np.ndarray]:
        """Compute each window's anchor.

        Falls back to the window's words if its top-level interior is too short, as in a long run.
        """
        words = split_words(texts)
        windows = sliding_windows(words.offsets, self.width)
        word_hashes = SpanHasher(texts.units).between(words.start, words.end)
        bounds = np.arange(len(word_hashes) + 1)
        top_level = Level(word_hashes, bounds, windows.start, windows.end)
        for level in range(self.levels):
            top_level = top_level.compress_runs().compress_pairs(salt=level + 1)
        anchor = np.empty(len(windows.start), np.uint64)
        position = np.empty_like(windows.start)
        has_phrase, *minimizers = top_level.lowest_phrases(size)
        anchor[has_phrase], position[has_phrase] = minimizers
        word_level = Level(
            word_hashes, bounds, windows.start[~has_phrase], windows.end[~has_phrase]
        )
        _, anchor[~has_phrase], position[~has_phrase] = word_level.lowest_phrases(size)
        return _to_byte_spans(windows, words), anchor, position

    def compare(self, texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray]:
        words = split_words(texts)
        windows = sliding_windows(words.offsets, self.width)
        word_bytes = texts.units.tobytes().translate(None, b" \t\n\v\f\r")
        word_ids = dictionary_encode(
            word_bytes, lengths_to_offsets(words.end - words.start)
        )
        sequences = sliding_window_view(word_ids, self.width)[windows.start]
        passage_ids = dictionary_encode(
            sequences, np.arange(len(sequences) + 1) * sequences[0].nbytes
        )
        is_first = changes(np.maximum.accumulate(passage_ids))
        return (
            _to_byte_spans(windows, words),
            is_first,
            np.bincount(passage_ids)[passage_ids] > 1,
        )


def _to_byte_spans(windows: Spans, words: Spans) -> Spans:
    return Spans(
        words.start[windows.start], words.end[windows.end - 1], windows.offsets
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_chunk_slices(batch["text"], 2**20):
            documents = batch[rows]
            texts = as_bytes(documents["text"])
            words = split_words(texts)
            remove_mask = repeated_byte_mask(texts, documents["repeats"])[words.start]
            text_bytes, keep_mask = texts.units.tobytes(), (~remove_mask).tobytes()
            byte_slices = map(slice, texts.offsets[:-1], texts.offsets[1:])
            word_slices = map(slice, words.offsets[:-1], words.offsets[1:])
            deduped_texts = [
                b" ".join(
                    compress(text_bytes[byte_slice].split(), keep_mask[word_slice])
                )
                for byte_slice, word_slice in zip(byte_slices, word_slices, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": documents["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "removed": mask_to_spans(remove_mask, words.offsets),
                    "kept": pa.array(deduped_texts, pa.binary()),
                }
            )
