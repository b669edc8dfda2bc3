"""Detect documents that contain exact or fuzzy matches of benchmark items.

Every item-sized window of every document is looked up in a CGK index of the items, and each
candidate is verified by exact edit distance. The corpus is scanned without a shuffle. Items short
enough to occur in ordinary prose are matched only against whole lines and sentences.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.llm.arrays import (
    SpanHasher,
    changes,
    offsets_to_segment_ids,
    concat_ranges,
    run_bounds,
)
from dockledger.llm.cgk import CgkIndex
from dockledger.llm.selection import text_hash, exclude_documents
from dockledger.llm.shipping import broadcast_model
from dockledger.llm.texts import Spans, as_code_points, maximal_runs, text_chunk_slices

log = logging.getLogger(__name__)

_MATCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id bigint, edits int, start int, end int"
)
_CHUNK_BYTES = 1024**2

# Half-open code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x3040, 0xA000),  # Kana and Han
    (0xF900, 0xFB00),  # Han, compatibility forms
    (0x20000, 0x40000),  # Han, supplementary planes
)

# Line and sentence delimiters: line and cell breaks, terminal punctuation, colons, double quotes.
_BOUNDARY_CODE_POINTS = [
    *map(ord, '\n\r\v\f\x85\u2028\u2029\t|.!?…:;"“”„«»。．！？：；「」؟۔।॥།။។')
]


class _PhraseIndex(NamedTuple):
    """Sorted hashes of short items with the same word count, and their indices in the block."""

    names: np.ndarray
    items: np.ndarray


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items: CGK-indexed items first, then short items indexed by length."""

    ids: list[int | None]
    words: list[np.ndarray]
    index: CgkIndex
    phrases: dict[int, _PhraseIndex]


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.15,
    recall: float = 0.99,
    min_words: int = 6,
    block_bytes: int = 2 * 1024**2,
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair.

    Texts are tokenised into lowercase alphanumeric words. In scripts without spaces, such as
    Chinese, Japanese and Thai, each character is a word. A passage matches an item if their
    word-level edit distance is at most ``max_edit_rate`` times the item's word count. Exact matches
    are always found, matches at the threshold are found with probability ``recall``, and nothing
    beyond it is returned. The output has ``doc_id``, ``text_hash``, ``item_id``, and the ``edits``,
    ``start`` and exclusive ``end`` (in code points) of the closest passage. Ties go to the first.

    Items are indexed and broadcast in blocks of about ``block_bytes`` of text, with one corpus scan
    per block. Items shorter than ``min_words`` can occur in any prose, so they must match exactly
    and span whole lines, sentences or quotations, optionally after a label such as ``Q:``. Their
    count is logged as a warning. Null and empty texts never match, and null ids are preserved.
    Duplicate documents each match, while duplicate items are deduplicated. Other columns are
    ignored, and empty input produces an empty result.
    """
    if not (0 <= max_edit_rate <= 0.3 and 0 < recall < 1 and min_words > 0):
        raise ValueError(
            "max_edit_rate must be in [0, 0.3], recall in (0, 1), min_words positive"
        )
    items = benchmark.selectExpr("CAST(item_id AS BIGINT)", "text").distinct()
    total_bytes = items.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + 16 * count(*)"
    ).first()[0]
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    corpus = documents.select(F.col("doc_id").cast("bigint"), text_hash(), "text")
    block_matches = []
    for block_idx in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        )
        block = _build_benchmark_block(
            block_items.toArrow(), max_edit_rate, recall, min_words
        )
        block_broadcast = broadcast_model(documents.sparkSession, block)
        block_matches.append(
            corpus.mapInArrow(partial(_search_batches, block_broadcast), _MATCH_SCHEMA)
        )
    return reduce(DataFrame.union, block_matches)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_matches`, preserving all columns."""
    return exclude_documents(
        documents, find_benchmark_matches(documents, benchmark, **options)
    )


def find_closest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``words`` closest to ``item``.

    Each dynamic programming cell encodes its cost and alignment start as ``cost * scale + start``.
    """
    scale = len(words) + 1
    row = np.arange(scale)
    insertion_costs = row * scale
    for word in item:
        best = row + scale
        np.minimum(best[1:], row[:-1] + scale * (words != word), out=best[1:])
        row = np.minimum.accumulate(best - insertion_costs) + insertion_costs
    end = int(np.argmin(row))
    return *divmod(int(row[end]), scale), end


def _build_benchmark_block(
    items: pa.Table, max_edit_rate: float, recall: float, min_words: int
) -> _BenchmarkBlock:
    word_hashes, spans = _hash_words(items["text"].combine_chunks())
    lengths = np.diff(spans.offsets)
    long_items = np.flatnonzero(lengths >= min_words)
    short_items = np.flatnonzero((lengths > 0) & (lengths < min_words))
    if len(short_items):
        message = "%d benchmark items have under %d words and match only whole lines or sentences"
        log.warning(message, len(short_items), min_words)
    nonempty_items = np.hstack([long_items, short_items])
    words = [
        word_hashes[spans.offsets[item] : spans.offsets[item + 1]]
        for item in nonempty_items
    ]
    ids = items["item_id"].take(nonempty_items).to_pylist()
    phrase_hashes = SpanHasher(word_hashes).between(
        spans.offsets[short_items], spans.offsets[short_items + 1]
    )
    order, phrases = np.argsort(phrase_hashes), {}
    for length in np.unique(lengths[short_items]).tolist():
        indices = order[lengths[short_items[order]] == length]
        phrases[length] = _PhraseIndex(
            phrase_hashes[indices], len(long_items) + indices
        )
    return _BenchmarkBlock(
        ids, words, CgkIndex(words[: len(long_items)], max_edit_rate, recall), phrases
    )


def _hash_words(column: pa.Array) -> tuple[np.ndarray, Spans]:
    """Tokenise the texts and return each word's hash and its span within its text."""
    texts = as_code_points(column).translate(
        lambda c: ord(c.lower()[0]) if c.isalnum() else 0
    )
    candidates = np.flatnonzero(texts.units >= _UNSPACED_SCRIPT_RANGES[0][0])
    unspaced = candidates[
        np.searchsorted(
            np.ravel(_UNSPACED_SCRIPT_RANGES), texts.units[candidates], "right"
        )
        % 2
        == 1
    ]
    start, end, _ = maximal_runs(
        texts.units != 0, np.hstack([texts.offsets, unspaced, unspaced + 1])
    )
    offsets = np.searchsorted(start, texts.offsets)
    text_start = np.repeat(texts.offsets[:-1], np.diff(offsets))
    return SpanHasher(texts.units).between(start, end), Spans(
        start - text_start, end - text_start, offsets
    )


def _search_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = shared.value
    for batch in batches:
        for chunk_slice in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            documents = batch[chunk_slice]
            if matches := _find_fuzzy_matches(block, documents["text"]):
                text_indices, item_indices = np.array(list(matches)).T
                edits, start, end = np.array(list(matches.values()), np.int32).T
                item_ids = pa.array(
                    [block.ids[item_idx] for item_idx in item_indices], pa.int64()
                )
                doc_keys = documents.select(["doc_id", "text_hash"]).take(text_indices)
                yield pa.record_batch(
                    [*doc_keys.columns, item_ids, edits, start, end],
                    [*doc_keys.column_names, "item_id", "edits", "start", "end"],
                )


def _find_fuzzy_matches(
    block: _BenchmarkBlock, texts: pa.Array
) -> dict[tuple[int, int], tuple[int, ...]]:
    """Map each matching (text index, item index) to its closest passage's (edits, start, end)."""
    word_hashes, spans = _hash_words(texts)
    candidates = np.vstack(
        [np.empty((0, 3), int), *block.index.candidates(word_hashes, spans.offsets)]
    )
    text_indices, item_indices, positions = candidates[np.lexsort(candidates.T[::-1])].T
    is_run_start = changes(text_indices, item_indices) | (
        np.diff(positions, prepend=0) > 256
    )
    matches = (
        _find_sentence_matches(block, texts, word_hashes, spans)
        if block.phrases
        else {}
    )
    for run_start, run_end in zip(*run_bounds(is_run_start), strict=True):
        text_idx, item_idx = key = text_indices[run_start], item_indices[run_start]
        item_words = block.words[item_idx]
        max_edits = block.index.edits_allowed(len(item_words))
        window_start = max(
            positions[run_start] - len(item_words), spans.offsets[text_idx]
        )
        window_end = min(
            positions[run_end - 1] + 2 * len(item_words), spans.offsets[text_idx + 1]
        )
        edits, start, end = find_closest_passage(
            item_words, word_hashes[window_start:window_end]
        )
        if edits <= max_edits and (key not in matches or edits < matches[key][0]):
            matches[key] = (
                edits,
                spans.start[window_start + start],
                spans.end[window_start + end - 1],
            )
    return matches


def _find_sentence_matches(
    block: _BenchmarkBlock, texts: pa.Array, word_hashes: np.ndarray, spans: Spans
) -> dict[tuple[int, int], tuple[int, ...]]:
    """Find exact matches of short items that start and end at line or sentence boundaries.

    The result has the same format as :func:`_find_fuzzy_matches`.
    """
    text_indices = offsets_to_segment_ids(spans.offsets)
    hasher = SpanHasher(word_hashes)
    matches = {}
    is_boundary = _sentence_boundary_mask(texts, spans)
    for length, phrases in block.phrases.items():
        starts = np.flatnonzero(is_boundary[:-length] & is_boundary[length:])
        starts = starts[text_indices[starts] == text_indices[starts + length - 1]]
        probes = hasher.between(starts, starts + length)
        first_hits = np.searchsorted(phrases.names, probes)
        hit_counts = np.searchsorted(phrases.names, probes, "right") - first_hits
        item_indices = phrases.items[concat_ranges(first_hits, hit_counts)]
        for start, item_idx in zip(
            np.repeat(starts, hit_counts), item_indices, strict=True
        ):
            key = (text_indices[start], item_idx)
            end = start + length
            if key not in matches and np.array_equal(
                word_hashes[start:end], block.words[item_idx]
            ):
                matches[key] = (0, spans.start[start], spans.end[end - 1])
    return matches


def _sentence_boundary_mask(column: pa.Array, words: Spans) -> np.ndarray:
    """Flag text, line and sentence boundaries before each word and after the last word."""
    texts = as_code_points(column)
    starts = words.start + texts.offsets[offsets_to_segment_ids(words.offsets)]
    delimiters = np.flatnonzero(np.isin(texts.units, _BOUNDARY_CODE_POINTS))
    # A dot directly followed by a word, as in "3.14" or "example.com", is not a boundary.
    delimiters = delimiters[
        (texts.units[delimiters] != ord(".")) | ~np.isin(delimiters + 1, starts)
    ]
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[np.searchsorted(starts, delimiters)] = is_boundary[words.offsets] = True
    return is_boundary
