"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each filter cell holds one bit per language. ANDing the cells that an n-gram hashes to gives a
bitmask of all languages that contain it. A text's hits are counted per language and corrected for
false positives, and the language with the highest hit rate is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.llm.arrays import SpanHasher, offsets_to_segment_ids
from dockledger.llm.grouped import columns
from dockledger.llm.shipping import broadcast_model
from dockledger.llm.texts import (
    Texts,
    as_code_points,
    sliding_windows,
    text_chunk_slices,
)
from dockledger.storage.scratch import scratch_tables

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_BLOOM_HASH_COUNT = 3
_BLOOM_CELLS_PER_NGRAM = 8
_COUNT_CHUNK_BYTES = 2 * 1024**2


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filter of the n-grams of ``languages``, ordered from most to least common language.

    Bit ``i`` of ``cells[j]`` belongs to language ``8 * j + i``. ``false_positives`` holds each
    language's false positive rate.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def of(
        cls,
        languages: tuple[str, ...],
        orders: tuple[int, ...],
        ngrams: list[np.ndarray],
    ) -> "LanguageFilter":
        """Build a filter containing ``ngrams[i]`` for language ``i``."""
        num_cells = 1 << max(
            10, (_BLOOM_CELLS_PER_NGRAM * max(map(len, ngrams), default=0)).bit_length()
        )
        cells = np.zeros((-(-len(languages) // 8), num_cells), np.uint8)
        fill_ratios = np.zeros(len(languages))
        for lang_idx, lang_ngrams in enumerate(ngrams):
            cell_indices = np.unique(
                np.concatenate(list(_bloom_indices(lang_ngrams, num_cells)))
            )
            cells[lang_idx // 8, cell_indices] |= 1 << lang_idx % 8
            fill_ratios[lang_idx] = len(cell_indices) / num_cells
        return cls(languages, orders, cells, fill_ratios**_BLOOM_HASH_COUNT)

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return corrected n-gram hit rates per text and language, and n-gram counts per text."""
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.zeros((len(texts), len(self.cells), 8))
        totals = np.zeros(len(texts))
        for ngrams, offsets in _hash_ngrams(texts, self.orders):
            probes, bin_offsets = list(
                _bloom_indices(ngrams, self.cells.shape[1])
            ), 256 * offsets_to_segment_ids(offsets)
            for byte_idx, cells in enumerate(self.cells):
                masks = np.bitwise_and.reduce([cells.take(probe) for probe in probes])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(texts)
                )
                hits[:, byte_idx] += mask_counts.reshape(-1, 256) @ bits.astype(float)
            totals += np.diff(offsets)
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates /= np.maximum(totals, 1)[:, None]
        return (
            np.clip(
                (hit_rates - self.false_positives) / (1 - self.false_positives), 0, 1
            ),
            totals,
        )


def fit_language_filter(
    labelled: DataFrame,
    orders: tuple[int, ...] = (2, 3, 4),
    min_frequency: float = 1e-5,
    min_ratio: float = 0.2,
    max_languages: int = 256,
) -> LanguageFilter:
    """Fit a language filter from n-gram counts over each full ``text``, grouped by ``lang``.

    An n-gram is included for a language if its relative frequency is at least ``min_frequency``,
    which caps the filter at ``max_languages / min_frequency`` entries for any corpus. It must also
    reach ``min_ratio`` of its highest frequency in any language, to exclude quoted foreign text.
    Raises ``ValueError`` if there are more than ``max_languages`` languages.

    Rows with no language or no letters are skipped, duplicate rows are each counted, and other
    columns are ignored. Empty input produces a filter with no languages.
    """
    training_df = labelled.selectExpr("CAST(lang AS STRING)", "text").filter(
        "lang IS NOT NULL"
    )
    partial_counts = training_df.mapInArrow(
        partial(_count_ngram_batches, orders), "lang string, gram bigint, n bigint"
    )
    with scratch_tables(labelled.sparkSession) as store:
        counts = store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals_df = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        totals = dict(
            totals_df.orderBy(F.desc("total"), "lang")
            .limit(max_languages + 1)
            .collect()
        )
        if len(totals) > max_languages:
            raise ValueError(f"the texts have more than {max_languages} languages")
        lang_idx_col = (
            F.array_position(F.lit(list(totals)).cast("array<string>"), F.col("lang"))
            - 1
        )
        total_col = F.lit(list(totals.values())).cast("array<double>")[F.col("number")]
        frequent_ngrams = (
            counts.withColumn("number", lang_idx_col.cast("smallint"))
            .withColumn("frequency", F.col("n") / total_col)
            .filter(F.col("frequency") >= min_frequency)
            .withColumn("highest", F.max("frequency").over(Window.partitionBy("gram")))
            .filter(F.col("frequency") >= min_ratio * F.col("highest"))
        )
        lang_indices, ngrams = columns(
            frequent_ngrams.select("number", "gram").toArrow(), "number", "gram"
        )
    ngrams_by_lang = [
        ngrams[lang_indices == lang_idx].view(np.uint64)
        for lang_idx in range(len(totals))
    ]
    return LanguageFilter.of(tuple(totals), orders, ngrams_by_lang)


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the full text's n-gram hit rate for the predicted language.

    Existing columns with these names are replaced; all rows and other columns are preserved. The
    result is ``und`` with score 0 if the text is null or has no letters, or if the filter has no
    languages. Ties go to the language with the most training text.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages = model_broadcast.value.languages
        lang_indices = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        for chunk_slice in text_chunk_slices(texts) if languages else ():
            hit_rates, totals = model_broadcast.value.shares(texts[chunk_slice])
            lang_indices[chunk_slice] = np.where(
                totals > 0, hit_rates.argmax(axis=1), len(languages)
            )
            scores[chunk_slice] = hit_rates.max(axis=1)
        labels = pa.array([*languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

    prediction = F.arrow_udf(predict_batch, "lang string, score double")("text")
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _count_ngram_batches(
    orders: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for lang_idx, language in enumerate(languages.dictionary):
            texts = batch["text"].filter(languages.indices.to_numpy() == lang_idx)
            for chunk_slice in text_chunk_slices(texts, _COUNT_CHUNK_BYTES):
                chunk = texts[chunk_slice]
                hashes = [
                    h
                    for part in text_chunk_slices(chunk)
                    for h, _ in _hash_ngrams(chunk[part], orders)
                ]
                ngrams, counts = np.unique(
                    np.concatenate(hashes).view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _hash_ngrams(
    column: pa.Array, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and per-text offsets for each n-gram order."""
    texts = _normalise_texts(column)
    hasher = SpanHasher(texts.units)
    for order in orders:
        windows = sliding_windows(texts.offsets, order)
        yield hasher.sliding(order).take(windows.start), windows.offsets


def _normalise_texts(column: pa.Array) -> Texts:
    """Normalise texts to lowercase words, separated and padded by single spaces.

    Texts with no letters become empty.
    """
    texts = as_code_points(column).translate(
        lambda c: ord(c.lower()[0]) if c.isalpha() else _SPACE_CODE_POINT
    )
    code_points = np.insert(
        texts.units, np.repeat(texts.offsets, 2)[1:-1], _SPACE_CODE_POINT
    )
    offsets = texts.offsets + 2 * np.arange(len(texts.offsets))
    is_letter = code_points != _SPACE_CODE_POINT
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    keep_indices = np.flatnonzero(keep_mask)
    return Texts(code_points.take(keep_indices), np.searchsorted(keep_indices, offsets))


def _bloom_indices(ngrams: np.ndarray, num_cells: int) -> Iterator[np.ndarray]:
    """Yield the Bloom filter cell indices of the n-grams, using double hashing."""
    hashes, stride = ngrams, ngrams >> 32 | 1
    for _ in range(_BLOOM_HASH_COUNT):
        yield (hashes & (num_cells - 1)).view(np.int64)
        hashes = hashes + stride
