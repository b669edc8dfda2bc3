"""Inserts and upserts on plain Parquet directories.

Each batch writes only its new and changed rows to its own directory, which is committed once Spark
writes the ``_SUCCESS`` marker. The current row for a key comes from the latest commit containing
that key, so batches are atomic and existing data is never overwritten.

A batch's rows are shuffled once. Every file is sorted by key, so pages outside the batch's key
ranges are skipped. Recent commits are compacted into one globally sorted commit when they grow
large relative to the preceding one, keeping the commit count logarithmic in the table size.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.operators.dedupe import Deduplicator
from dockledger.operators.sieve import build_key_filter, split_by_filter
from dockledger.schemas import conform_to_schema, column_names
from dockledger.session import settings, sortable_splits
from dockledger.storage.files import (
    PARQUET_WRITE_OPTIONS,
    REPLACED_DIR,
    SUCCESS_MARKER,
    Location,
    writer_with_success_marker,
)
from dockledger.storage.key_ranges import key_range_predicate
from dockledger.storage.scratch import scratch_tables

# Compact a commit with all later ones once they reach this count and this fraction of its size.
FOLD_AFTER_BATCHES = 4
FOLD_AFTER_GROWTH = 0.25

# Number of superseded commits to retain in place for in-flight readers.
SUPERSEDED_IN_PLACE = 16

_ALWAYS = "true"

# The JVM won't JIT-compile larger methods, which Spark generates for filters with many key ranges.
_COMPILED_CODE = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class _Commit(NamedTuple):
    """A completed write covering batch ids ``first`` through ``last``."""

    first: int
    last: int
    kind: Literal["added", "changed"]
    path: str


class KeyedTable:
    """A single-writer table with one row per key. Null is a valid key.

    Rows that fail the ``present`` predicate are tombstones and are hidden from readers. Writers may
    pass increasing batch ids for idempotency: batches already applied are skipped. With
    ``tracks_changes``, each row is stored with its previous version. Merges and inserts read a
    batch's keys before its rows, so the input must be deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        key: Sequence[str],
        present: str = _ALWAYS,
        tracks_changes: bool = False,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.columns = column_names(ddl)
        self.key = tuple(key)
        self._ddl = ddl
        self._present = present
        self._tracks_changes = tracks_changes

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._visible(self._combine(_active_commits(self._finished())))

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, whose columns are a prefix of the key."""
        return self._visible(self._matching(keys, _active_commits(self._finished())))

    def changes(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows written by the latest batch and, if tracked, their previous versions."""
        written = self._scan(
            [c for c in self._finished() if c.first == c.last == batch_id]
        )
        replaced = written.filter("previous IS NOT NULL").select("previous.*")
        return self._visible(written), self._visible(replaced)

    def put(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key."""
        # Skip tombstones for keys that are not in the table.
        self._apply(
            rows, "changed", batch_id, self._present, f"({self._present}) OR _stored"
        )

    def merge(
        self, rows: DataFrame, deduper: Deduplicator, batch_id: int | None = None
    ) -> None:
        """Upsert ``rows``, keeping the existing or new row that ``deduper`` ranks first per key."""
        write_filter = f"_stored IS NULL OR {deduper.beats('_stored')}"
        self._apply(rows, "changed", batch_id, deduper.standing, write_filter, deduper)

    def insert(
        self, rows: DataFrame, deduper: Deduplicator, batch_id: int | None = None
    ) -> None:
        """Deduplicate ``rows`` and insert those with new keys. Existing rows are never updated."""
        self._apply(rows, "added", batch_id, _ALWAYS, "_stored IS NULL", deduper)

    def snapshot(self) -> str | None:
        """Compact the table into one Parquet directory, with tombstones, and return its path."""
        commits = _active_commits(self._finished())
        if len(commits) > 1:
            return self._fold(commits).path
        return commits[0].path if commits else None

    def superseded_folders(self) -> list[str]:
        """List directories not needed for reads or recovery, for a retention job to expire."""
        archive_dir = f"{self.folder}/{REPLACED_DIR}"
        return [
            f"{archive_dir}/{name}"
            for name in Location(self.spark, archive_dir).folders()
        ]

    def _apply(
        self,
        rows: DataFrame,
        kind: str,
        batch_id: int | None,
        stored_expr: str,
        write_filter: str,
        deduper: Deduplicator | None = None,
    ) -> None:
        """Commit the rows that satisfy ``write_filter``.

        In the filter, ``_stored`` is ``stored_expr`` evaluated on the key's existing row.
        """
        history = self._finished()
        next_batch_id = max((commit.last + 1 for commit in history), default=0)
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id < next_batch_id:
            return
        commits = _active_commits(history)
        rows = conform_to_schema(rows, self._ddl)
        for commit in [c for c in history if c not in commits][:-SUPERSEDED_IN_PLACE]:
            Location(self.spark, commit.path).set_aside(f"{self.folder}/{REPLACED_DIR}")
        with (
            scratch_tables(self.spark) as materialize,
            sortable_splits(self.spark),
            settings(self.spark, _COMPILED_CODE),
        ):
            if commits and not deduper:
                rows = materialize(rows)
            batch = _with_key(rows, self.key)
            if deduper:
                batch = replace(deduper, key=("_key",)).pick(batch)
            if commits:
                keys = (
                    materialize(rows.select(*self.key))
                    if deduper
                    else rows.select(*self.key)
                )
                batch = batch.join(
                    self._rivals(keys, commits, stored_expr), "_key", "left"
                )
            else:
                batch = batch.withColumn("_stored", F.lit(None))
            updates = batch.filter(write_filter).selectExpr(
                "*", f"{batch_id}L AS batch_id"
            )
            ordered = (
                updates.sortWithinPartitions("_key")
                if deduper
                else updates.orderBy(*self.key)
            )
            commits.append(
                self._write(ordered.drop("_key", "_stored"), kind, batch_id, batch_id)
            )
        self._fold_if_due(commits)

    def _rivals(
        self, keys: DataFrame, commits: Sequence[_Commit], expr: str
    ) -> DataFrame:
        previous = (
            [f"struct({', '.join(self.columns)}) AS previous"]
            if self._tracks_changes
            else []
        )
        return self._matching(keys, commits).selectExpr(
            "_key", f"{expr} AS _stored", *previous
        )

    def _fold_if_due(self, commits: Sequence[_Commit]) -> None:
        if len(commits) <= FOLD_AFTER_BATCHES:
            return
        sizes = [Location(self.spark, commit.path).size() for commit in commits]
        for index, size in enumerate(sizes[:-FOLD_AFTER_BATCHES]):
            if sum(sizes[index + 1 :]) >= size * FOLD_AFTER_GROWTH:
                self._fold(commits[index:])
                return

    def _fold(self, commits: Sequence[_Commit]) -> _Commit:
        kind = (
            "changed"
            if any(commit.kind == "changed" for commit in commits)
            else "added"
        )
        rows = self._combine(commits).drop("previous").orderBy(*self.key)
        return self._write(rows, kind, commits[0].first, commits[-1].last)

    def _write(
        self, rows: DataFrame, kind: str, first_batch: int, last_batch: int
    ) -> _Commit:
        path = f"{self.folder}/{last_batch:08d}-{first_batch:08d}-{kind}-{uuid.uuid4().hex}"
        writer_with_success_marker(rows).options(**PARQUET_WRITE_OPTIONS).parquet(path)
        return _Commit(first_batch, last_batch, kind, path)

    def _finished(self) -> list[_Commit]:
        """List completed commits, ordered by last batch id."""
        commits = []
        for name in Location(self.spark, self.folder).folders_with(SUCCESS_MARKER):
            last, first, kind, _ = name.split("-")
            commits.append(
                _Commit(int(first), int(last), kind, f"{self.folder}/{name}")
            )
        return commits

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = f"{self._ddl}, batch_id bigint, previous struct<{self._ddl}>"
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )

    def _combine(self, commits: Sequence[_Commit]) -> DataFrame:
        """Merge the commits on read, dropping rows superseded by a later commit."""
        upserts = [commit for commit in commits[1:] if commit.kind == "changed"]
        if not upserts:
            return self._scan(commits)
        # A row can only be superseded if it predates the last upsert and its key was upserted.
        last_upsert_index = commits.index(upserts[-1])
        updates = self._scan(upserts)
        key_filter = build_key_filter(updates, self.key)
        candidates, unchanged = split_by_filter(
            self._scan(commits[:last_upsert_index]), self.key, key_filter
        )
        by_key = _with_key(updates, self.key).groupBy("_key")
        latest = by_key.agg(F.expr("max(batch_id) AS _last"))
        # Avoid an anti join: Spark would push it below the key filter and shuffle every row.
        joined = _with_key(candidates, self.key).join(latest, "_key", "left")
        current = joined.filter("_last IS NULL OR batch_id >= _last").select(
            unchanged.columns
        )
        return current.union(unchanged).union(self._scan(commits[last_upsert_index:]))

    def _matching(self, keys: DataFrame, commits: Sequence[_Commit]) -> DataFrame:
        pruned = self._scan(commits).filter(key_range_predicate(keys, self.key[0]))
        lookup_keys = _with_key(keys, keys.columns).select("_key").distinct()
        remaining_key_columns = (name for name in self.key if name not in keys.columns)
        deduper = Deduplicator(
            ("_key", *remaining_key_columns), ("batch_id",), highest=True
        )
        return deduper.pick(
            _with_key(pruned, keys.columns).join(lookup_keys, "_key", "left_semi")
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self._present).selectExpr(*self.columns)


def _active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the minimal set of commits covering every batch, oldest first."""
    active, min_batch_id = [], math.inf
    for commit in sorted(commits, key=lambda commit: (-commit.last, commit.first)):
        if commit.last < min_batch_id:
            active.append(commit)
            min_batch_id = commit.first
    return active[::-1]


def _with_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a ``_key`` struct of the key columns, in which nulls compare equal.

    A window and a join on the struct share one shuffle, whereas a null-safe join needs its own.
    """
    return rows.withColumn("_key", F.struct(*key))
