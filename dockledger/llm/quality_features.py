"""Features for the quality classifier: character classes, word lengths and repetition.

The features are vocabulary-independent, so one model serves all languages.
"""

import unicodedata

import numpy as np
import pyarrow as pa

from dockledger.llm.arrays import (
    SpanHasher,
    changes,
    offsets_to_segment_ids,
    run_bounds,
)
from dockledger.llm.texts import (
    Texts,
    as_code_points,
    maximal_runs,
    sliding_windows,
    text_chunk_slices,
)

_CHAR_CLASS_COUNT = 8
_SPACE, _LINE_BREAK, _LETTER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(
    _CHAR_CLASS_COUNT
)

# Sentence-ending and mid-sentence punctuation.
_SENTENCE_TERMINATORS = ".!?…。！？"
_INNER_PUNCTUATION = ",;:'\"¡¿、，"

_REPETITION_NGRAM_SIZES = (1, 2, 5)

FEATURE_COUNT = (
    _CHAR_CLASS_COUNT
    + _CHAR_CLASS_COUNT**2
    + 2 * (len(_REPETITION_NGRAM_SIZES) + 1)
    + 4
)


def text_features(column: pa.Array) -> np.ndarray:
    """Return one row of features in [0, 1] per full text. The last is a constant bias term of 1."""
    chunks = [
        _compute_features(as_code_points(column[rows]))
        for rows in text_chunk_slices(column)
    ]
    return np.vstack([np.empty((0, FEATURE_COUNT)), *chunks]).astype(np.float32)


def _compute_features(texts: Texts) -> np.ndarray:
    n_texts = len(texts.offsets) - 1
    classes = texts.translate(_classify_character, np.uint8).units
    prev_classes = np.roll(classes, 1)
    prev_classes[texts.offsets[texts.offsets < len(classes)]] = _LINE_BREAK
    bins = offsets_to_segment_ids(texts.offsets) * _CHAR_CLASS_COUNT**2 + (
        prev_classes * _CHAR_CLASS_COUNT + classes
    )
    transitions = np.bincount(bins, minlength=n_texts * _CHAR_CLASS_COUNT**2).reshape(
        n_texts, -1
    )
    transitions = transitions / np.maximum(np.diff(texts.offsets), 1)[:, None]

    span_hasher = SpanHasher(texts.units)
    words = maximal_runs(classes > _LINE_BREAK, texts.offsets)
    lines = maximal_runs(classes != _LINE_BREAK, texts.offsets)
    ngram_hasher = SpanHasher(span_hasher.between(words.start, words.end))
    repetition = _repetition_ratios(
        span_hasher.between(lines.start, lines.end), lines.offsets
    )
    for ngram_size in _REPETITION_NGRAM_SIZES:
        ngrams = sliding_windows(words.offsets, ngram_size)
        repetition += _repetition_ratios(
            ngram_hasher.between(ngrams.start, ngrams.end), ngrams.offsets
        )

    word_count = np.diff(words.offsets)
    word_lengths = words.end - words.start
    short_word_ratio, long_word_ratio = (
        np.bincount(offsets_to_segment_ids(words.offsets)[mask], minlength=n_texts)
        / np.maximum(word_count, 1)
        for mask in (word_lengths <= 3, word_lengths >= 20)
    )
    return np.column_stack(
        [
            np.sqrt(
                transitions.reshape(n_texts, _CHAR_CLASS_COUNT, _CHAR_CLASS_COUNT).sum(
                    axis=1
                )
            ),
            np.sqrt(transitions),
            *repetition,
            short_word_ratio,
            long_word_ratio,
            word_count == 0,
            np.ones(n_texts),
        ]
    )


def _repetition_ratios(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return per-text fractions of items that repeat any earlier item, and the most common one."""
    keys = np.sort(
        offsets_to_segment_ids(offsets) << 40 | (hashes >> 24).view(np.int64)
    )
    start, end = run_bounds(changes(keys))
    text_ids = keys[start] >> 40
    repeat_counts = end - start - 1
    n_items = np.maximum(np.diff(offsets), 1)
    max_repeats = np.zeros(len(n_items), np.int64)
    np.maximum.at(max_repeats, text_ids, repeat_counts)
    return [
        np.bincount(text_ids, repeat_counts, len(n_items)) / n_items,
        max_repeats / n_items,
    ]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _LINE_BREAK if character in "\r\n" else _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character in _SENTENCE_TERMINATORS:
        return _STOP
    return (
        _PAUSE
        if character in _INNER_PUNCTUATION or category in ("Pd", "Ps", "Pe", "Pi", "Pf")
        else _SYMBOL
    )
