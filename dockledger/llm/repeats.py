"""Find duplicate text windows in a corpus without shuffling every window.

A method assigns each window an *anchor*: a hash shared by equal windows, and usually by adjacent
windows too. The text covered by a run of windows with the same anchor is a *fragment*.

1. Shuffle only the anchors. If an anchor occurs once, its windows are unique.
2. Extract the remaining fragments from their documents and partition them by anchor. The method
   then compares their content, so hash collisions never cause a false match.
3. Salt skewed anchors into shards. Each shard forwards the first occurrence of each window to
   another round with longer anchors, until every anchor fits in one shard.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, repeat
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.llm.arrays import changes, offsets_to_segment_ids, run_bounds
from dockledger.llm.grouped import columns, salt_skewed_keys, rebatch_by_group
from dockledger.llm.marks import MARK_DTYPE, find_shared_marks
from dockledger.llm.texts import Spans, Texts, as_bytes, maximal_runs, text_chunk_slices
from dockledger.session import settings
from dockledger.storage.scratch import Store, materialize, scratch_tables

# The text hash distinguishes rows that share an id.
_DOCUMENT_KEY_COLUMNS = ("doc", "variant")
_SHARD_KEY_COLUMNS = ("anchor", "part")

_MAX_WINDOWS_PER_FRAGMENT = 128
_FRAGMENTS_PER_BATCH = 768

# Each step is materialized before the next, so its large shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Binding the content to a lambda variable keeps Spark from copying all of it for every fragment.
_EXTRACT_FRAGMENTS_SQL = """
    inline(transform(array(content), whole -> transform(cuts, cut -> struct(
        cut.anchor, cut.part, cut.crowded, cut.start,
        substring(whole, cut.start - origin + 1, cut.length) AS content
    )))[0])
"""


class WindowMethod(Protocol):
    """Strategy for defining windows, anchoring them and choosing which duplicates to remove."""

    @property
    def anchor_sizes(self) -> Sequence[int]:
        """The anchor size for each round. The last must cover the whole window."""

    def anchors(self, texts: Texts, size: int) -> tuple[Spans, np.ndarray, np.ndarray]:
        """Return the windows as byte spans, their anchors, and the anchor positions."""

    def compare(self, texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray]:
        """Return the windows as byte spans, a first-occurrence mask, and a removal mask."""


def with_repeated_spans(
    documents: DataFrame, method: WindowMethod, shard_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``repeats``, the unordered, overlapping byte spans to remove.

    ``repeats`` is null if there are none. ``shard_size`` is the number of fragments per shard.
    """
    if shard_size < 4:
        raise ValueError("a part must hold at least four fragments")
    keyed_docs = documents.selectExpr(
        "doc_id",
        "text",
        f"coalesce(doc_id, {2**63 - 1}L) AS doc",
        "hash(text) AS variant",
    )
    segments = keyed_docs.selectExpr(
        *_DOCUMENT_KEY_COLUMNS, "0 AS origin", "CAST(text AS BINARY) AS content"
    )
    spark, spans_by_round = documents.sparkSession, []
    with settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_tables(spark) as store:
        for size in chain(method.anchor_sizes, repeat(method.anchor_sizes[-1])):
            candidates = _find_candidate_fragments(
                segments, method, size, shard_size, store
            )
            results = store(
                _compare_fragments(
                    segments.join(candidates, [*_DOCUMENT_KEY_COLUMNS, "origin"]),
                    method,
                )
            )
            spans_by_round.append(results.filter("content IS NULL"))
            segments = results.filter("content IS NOT NULL").selectExpr(
                *_DOCUMENT_KEY_COLUMNS, "start AS origin", "content"
            )
            if segments.isEmpty():
                break
        spans = materialize(
            reduce(DataFrame.union, spans_by_round)
            .groupBy(*_DOCUMENT_KEY_COLUMNS)
            .agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
        )
    return keyed_docs.join(spans, list(_DOCUMENT_KEY_COLUMNS), "left").select(
        "doc_id", "text", "repeats"
    )


def repeated_byte_mask(texts: Texts, repeats: pa.Array) -> np.ndarray:
    """Return a mask of the bytes in ``texts`` that are covered by a span in ``repeats``."""
    base_offsets = np.repeat(
        texts.offsets[:-1], repeats.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (
        base_offsets + field.to_numpy() for field in repeats.flatten().flatten()
    )
    coverage_deltas = np.zeros(len(texts.units) + 1, np.int32)
    np.add.at(coverage_deltas, start, 1)
    np.add.at(coverage_deltas, end, -1)
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each text's maximal runs of true values as ``start`` and exclusive ``end``."""
    spans = maximal_runs(mask, offsets)
    base_offsets = offsets[offsets_to_segment_ids(spans.offsets)]
    fields = [
        (bound - base_offsets).astype(np.int32) for bound in (spans.start, spans.end)
    ]
    structs = pa.StructArray.from_arrays(fields, ["start", "end"])
    return pa.ListArray.from_arrays(spans.offsets.astype(np.int32), structs)


def _find_candidate_fragments(
    segments: DataFrame, method: WindowMethod, size: int, shard_size: int, store: Store
) -> DataFrame:
    """Locate the fragments in each text segment whose anchor also occurs elsewhere."""
    marks = find_shared_marks(segments, partial(_mark_batches, method, size))
    fragment = F.expr("struct(anchor, part, parts > 1 AS crowded, start, length)")
    with scratch_tables(segments.sparkSession) as temp_store:
        salted = salt_skewed_keys(
            temp_store(marks), "anchor", "doc, variant, start", shard_size, temp_store
        )
        return store(
            salted.groupBy(*_DOCUMENT_KEY_COLUMNS, "origin").agg(
                F.collect_set(fragment).alias("cuts")
            )
        )


def _mark_batches(
    method: WindowMethod, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for rows in text_chunk_slices(batch["content"]):
            segments = batch[rows]
            texts = as_bytes(segments["content"])
            windows, anchor, position = method.anchors(texts, size)
            first, end = _fragment_bounds(windows.offsets, anchor, position)
            segment_idx = np.searchsorted(windows.offsets, first, "right") - 1
            start = windows.start[first]
            marks = np.zeros(len(first), MARK_DTYPE)
            for name in (*_DOCUMENT_KEY_COLUMNS, "origin"):
                marks[name] = segments[name].to_numpy()[segment_idx]
            marks["anchor"] = anchor[first].view(np.int64)
            marks["start"] = marks["origin"] + start - texts.offsets[segment_idx]
            marks["length"] = windows.end[end - 1] - start
            yield marks


def _fragment_bounds(
    offsets: np.ndarray, anchor: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fragment's start and exclusive end as window indices.

    In periodic text the same anchor repeats continuously. Such a run is split where the anchor
    first repeats, so that it counts as shared. Further splits only limit the fragment length.
    """
    is_start = changes(anchor)
    is_start[offsets[offsets < len(anchor)]] = True
    occurrences = np.flatnonzero(is_start | changes(position))
    is_start[occurrences[1:][is_start[occurrences[:-1]]]] = True
    first, end = run_bounds(is_start)
    for run in np.flatnonzero(end - first > _MAX_WINDOWS_PER_FRAGMENT):
        is_start[first[run] : end[run] : _MAX_WINDOWS_PER_FRAGMENT] = True
    return run_bounds(is_start)


def _compare_fragments(segments: DataFrame, method: WindowMethod) -> DataFrame:
    """Return spans to remove (null ``content``) and spans for the next round (with ``content``)."""
    fragments = segments.selectExpr(*_DOCUMENT_KEY_COLUMNS, _EXTRACT_FRAGMENTS_SQL)
    partitioned = fragments.repartition(*_SHARD_KEY_COLUMNS).sortWithinPartitions(
        *_SHARD_KEY_COLUMNS
    )
    return partitioned.mapInArrow(
        partial(_compare_batches, method),
        "doc bigint, variant int, start int, end int, content binary",
    )


def _compare_batches(
    method: WindowMethod, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_group(batches, _SHARD_KEY_COLUMNS, _FRAGMENTS_PER_BATCH):
        fragments = _sort_and_deduplicate(block)
        texts = as_bytes(fragments["content"].combine_chunks())
        windows, is_first, remove_mask = method.compare(texts)
        is_skewed = np.repeat(fragments["crowded"].to_numpy(), np.diff(windows.offsets))
        yield _to_document_spans(
            fragments, texts, windows, remove_mask, with_content=False
        )
        if is_skewed.any():
            yield _to_document_spans(
                fragments, texts, windows, is_first & is_skewed, with_content=True
            )


def _sort_and_deduplicate(fragments: pa.Table) -> pa.Table:
    """Sort fragments by document and start offset, dropping copies from duplicate input rows."""
    sort_keys = columns(fragments, "start", "variant", "doc")
    order = np.lexsort(sort_keys)
    return fragments.take(order[changes(*(key[order] for key in sort_keys))])


def _to_document_spans(
    fragments: pa.Table,
    texts: Texts,
    windows: Spans,
    window_mask: np.ndarray,
    with_content: bool,
) -> pa.RecordBatch:
    """Convert runs of selected windows to document-relative byte spans."""
    runs = maximal_runs(window_mask, windows.offsets)
    fragment_idx = offsets_to_segment_ids(runs.offsets)
    doc, variant, base_offsets = (
        key[fragment_idx] for key in columns(fragments, *_DOCUMENT_KEY_COLUMNS, "start")
    )
    start = windows.start[runs.start]
    end = windows.end[runs.end - 1]
    shift = base_offsets - texts.offsets[fragment_idx]
    content = pa.nulls(len(start), pa.binary())
    if with_content:
        text_bytes = texts.units.tobytes()
        content = pa.array(
            [text_bytes[span] for span in map(slice, start, end)], pa.binary()
        )
    return pa.record_batch(
        {
            "doc": doc,
            "variant": variant,
            "start": (start + shift).astype(np.int32),
            "end": (end + shift).astype(np.int32),
            "content": content,
        }
    )
