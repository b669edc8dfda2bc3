"""Incremental batch loads and upserts that keep stored tables current without a full reload.

Each batch is checkpointed after it is written, and later runs skip it. Writes are idempotent, so a
failure between the write and the checkpoint is safe too.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.operators.changes import (
    CHANGE_COLUMNS,
    CURRENT_VERSION,
    clean_changes,
    clean_loads,
)
from dockledger.operators.inventory import LATEST_SNAPSHOT, clean_snapshot_rows
from dockledger.operators.orders import FIRST_PER_ORDER, usable_orders
from dockledger.registry import query
from dockledger.schemas import SNAPSHOTS_TABLE, ORDER_COLUMNS
from dockledger.sources.feeds import Feeds
from dockledger.storage.files import Progress
from dockledger.storage.keyed import KeyedTable
from dockledger.storage.scratch import create_scratch_dir

LOG_BATCHES = 3


class _Loaded(NamedTuple):
    """Load progress: the row count and the minimum and maximum feed offsets ingested so far."""

    rows: int
    first: int
    last: int

    @classmethod
    def from_record(cls, record: str) -> "_Loaded":
        return cls(*map(int, record.split("_")[2::2]))

    def as_record(self, step: int) -> str:
        return f"{step:08d}_rows_{self.rows}_from_{self.first}_to_{self.last}"

    def plus(self, other: "_Loaded | None") -> "_Loaded":
        if other is None:
            return self
        first = min(self.first, other.first)
        last = max(self.last, other.last)
        return _Loaded(self.rows + other.rows, first, last)


def _iter_new_batches(
    table: KeyedTable,
    feed: DataFrame,
    offset_col: str,
    batch_id_fn: Callable[[DataFrame], Column],
) -> Iterator[Column]:
    """Yield a filter for each new batch, and checkpoint the batch once the caller has processed it.

    Rows past the checkpointed high-water mark are new, and ``batch_id_fn`` assigns their batch IDs.
    If the feed up to that offset no longer matches the checkpoint, the whole feed is reprocessed.
    """
    checkpoint = Progress(table.spark, f"{table.folder}/loaded_by_{offset_col}")
    completed_steps = checkpoint.finished()
    offset_aggs = (F.count("*"), F.min(offset_col), F.max(offset_col))
    progress = None
    if completed_steps:
        saved = _Loaded.from_record(completed_steps[-1])
        if (
            feed.filter(F.col(offset_col) <= saved.last).agg(*offset_aggs).first()
            == saved
        ):
            progress = saved
            feed = feed.filter(F.col(offset_col) > saved.last)

    batch_id_expr = batch_id_fn(feed)
    batches = sorted(feed.groupBy(batch_id_expr).agg(*offset_aggs).collect())
    for step, (batch_id, row_count, first, last) in enumerate(
        batches, len(completed_steps)
    ):
        yield F.col(offset_col).between(first, last) & (batch_id_expr == batch_id)
        progress = _Loaded(row_count, first, last).plus(progress)
        checkpoint.record(progress.as_record(step))


def _iter_new_log_batches(
    table: KeyedTable, log: DataFrame, offset_col: str, batches: int
) -> Iterator[Column]:
    """Run :func:`_iter_new_batches` on a log split into equal offset ranges, in arrival order."""

    def build_batch_id(df: DataFrame) -> Column:
        first, last = (
            bound or 0 for bound in df.agg(F.min(offset_col), F.max(offset_col)).first()
        )
        return F.expr(
            f"({offset_col} - {first}BD) DIV {(last - first) // batches + 1}BD"
        )

    return _iter_new_batches(table, log, offset_col, build_batch_id)


def loaded_orders(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that holds the first loaded record of each order."""
    ddl = f"row_id bigint, load_year int, {ORDER_COLUMNS}"
    return KeyedTable(spark, f"{output}/loaded_orders", ddl, FIRST_PER_ORDER.key)


def load_new_orders(table: KeyedTable, raw_orders: DataFrame) -> None:
    """Insert orders that are not yet in the table, in one batch per year received."""
    year = F.year("received_at")
    orders = usable_orders(raw_orders).withColumn("load_year", year)
    for batch_filter in _iter_new_batches(table, raw_orders, "row_id", lambda _: year):
        table.insert(orders.filter(batch_filter), FIRST_PER_ORDER)


@query
def orders_incremental_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert orders received since the last run, leaving existing rows unchanged."""
    table = loaded_orders(spark, output or create_scratch_dir(spark))
    load_new_orders(table, Feeds(spark, folder).read("raw_orders"))
    output_cols = ("product_id", "order_date", "status", "revenue", "delivery_variance")
    return table.read().select("row_id", "order_id", "load_year", *output_cols)


def current_orders_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that holds the latest version of each order."""
    ddl = f"{ORDER_COLUMNS}, {CHANGE_COLUMNS}"
    return KeyedTable(
        spark, f"{output}/current_orders", ddl, CURRENT_VERSION.key, "NOT is_deleted"
    )


def merge_new_orders(table: KeyedTable, raw_orders: DataFrame) -> None:
    """Merge newly loaded orders without overwriting those already updated or deleted."""
    loads = clean_loads(raw_orders)
    for batch_filter in _iter_new_batches(
        table, raw_orders, "row_id", lambda _: F.lit("all")
    ):
        table.merge(loads.filter(batch_filter), CURRENT_VERSION)


def merge_changes(
    table: KeyedTable, raw_changes: DataFrame, batches: int = LOG_BATCHES
) -> None:
    """Apply inserts, updates and deletes. The result is independent of ordering and batching."""
    changes = clean_changes(raw_changes)
    for batch_filter in _iter_new_log_batches(table, raw_changes, "change_id", batches):
        table.merge(changes.filter(batch_filter), CURRENT_VERSION)


@query
def orders_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the order feed and the change log into the current orders table."""
    feeds = Feeds(spark, folder)
    table = current_orders_table(spark, output or create_scratch_dir(spark))
    merge_new_orders(table, feeds.read("raw_orders"))
    merge_changes(table, feeds.read("order_changes"))
    return table.read().drop("order_yearmonth", "changed_at", "is_deleted", "row_id")


def current_inventory(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that holds the latest inventory snapshot of each product."""
    return KeyedTable(
        spark, f"{output}/current_inventory", SNAPSHOTS_TABLE, LATEST_SNAPSHOT.key
    )


def merge_inventory_snapshots(
    table: KeyedTable, raw_snapshots: DataFrame, batches: int = LOG_BATCHES
) -> None:
    """Merge inventory snapshots. A late-arriving snapshot never overwrites a newer one."""
    snapshots = clean_snapshot_rows(raw_snapshots)
    for batch_filter in _iter_new_log_batches(table, raw_snapshots, "row_id", batches):
        table.merge(snapshots.filter(batch_filter), LATEST_SNAPSHOT)


@query
def inventory_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the monthly snapshot files into the current inventory table."""
    table = current_inventory(spark, output or create_scratch_dir(spark))
    merge_inventory_snapshots(table, Feeds(spark, folder).read("inventory_snapshots"))
    return table.read()
