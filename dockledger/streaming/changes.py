"""Streaming aggregates over the change log: order status totals and supplier late rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.amounts import (
    MONEY,
    combine_money_parts,
    split_money,
    safe_divide,
)
from dockledger.operators.changes import (
    CHANGE_COLUMNS,
    CURRENT_VERSION,
    clean_changes,
    clean_loads,
)
from dockledger.operators.dedupe import Deduplicator
from dockledger.operators.orders import enrich_orders, parse_orders
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.keyed import KeyedTable
from dockledger.storage.scratch import create_scratch_dir
from dockledger.streaming.live import StreamingTable, update_totals

PERIOD_WEEKS = 4

EARLIEST_CHANGE = Deduplicator(key=("order_id",), order=("changed_at", "change_id"))


def live_order_status(
    raw_orders: DataFrame, raw_changes: DataFrame, output: str
) -> StreamingTable:
    """Maintain order count and revenue by current status from the order and change streams."""
    spark = raw_orders.sparkSession
    folder = f"{output}/live_order_status"
    orders = KeyedTable(
        spark,
        f"{folder}/orders",
        f"order_id string, status string, revenue double, {CHANGE_COLUMNS}",
        CURRENT_VERSION.key,
        present="NOT is_deleted",
        tracks_changes=True,
    )
    status_totals = KeyedTable(
        spark,
        f"{folder}/statuses",
        f"status string, order_count bigint, revenue {MONEY}, revenue_excess double",
        ["status"],
        present="order_count > 0",
    )

    def to_measures(df: DataFrame) -> DataFrame:
        measures = df.selectExpr("status", "1 AS order_count", "revenue")
        return measures.withColumns(split_money("revenue"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders.merge(batch_df, CURRENT_VERSION, batch_id)
        update_totals(status_totals, orders, batch_id, to_measures)

    versions = clean_loads(raw_orders).unionByName(clean_changes(raw_changes))
    return StreamingTable(versions.select(orders.columns), process_batch, status_totals)


@query
def stream_order_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream order changes into order count and revenue by status."""
    feeds = Feeds(spark, folder)
    status_totals = live_order_status(
        feeds.stream("raw_orders"),
        feeds.stream("order_changes"),
        output or create_scratch_dir(spark),
    ).catch_up()
    return status_totals.select(
        "status", "order_count", combine_money_parts("revenue").alias("total_revenue")
    )


def live_supplier_periods(raw_changes: DataFrame, output: str) -> StreamingTable:
    """Count total and late deliveries per supplier in four-week windows starting each Monday.

    An order's delivery event is its earliest change with status ``Delivered``.
    """
    spark = raw_changes.sparkSession
    folder = f"{output}/live_supplier_periods"
    deliveries = KeyedTable(
        spark,
        f"{folder}/deliveries",
        "order_id string, changed_at timestamp_ntz, change_id bigint, supplier string, is_late int",
        EARLIEST_CHANGE.key,
        tracks_changes=True,
    )
    periods = KeyedTable(
        spark,
        f"{folder}/periods",
        "supplier string, period_start date, deliveries bigint, late_deliveries bigint",
        ["supplier", "period_start"],
        present="deliveries > 0",
    )

    def to_measures(df: DataFrame) -> DataFrame:
        return (
            df.filter("supplier IS NOT NULL")
            .withColumn("weeks_in", F.expr(f"explode(sequence(0, {PERIOD_WEEKS - 1}))"))
            .selectExpr(
                "supplier",
                "date_sub(changed_at, weekday(changed_at) + 7 * weeks_in) AS period_start",
                "1 AS deliveries",
                "is_late AS late_deliveries",
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries.merge(batch_df, EARLIEST_CHANGE, batch_id)
        update_totals(periods, deliveries, batch_id, to_measures)

    delivery_events = enrich_orders(parse_orders(raw_changes)).filter(
        "order_id IS NOT NULL AND op != 'D' AND status = 'Delivered'"
    )
    return StreamingTable(
        delivery_events.select(deliveries.columns), process_batch, periods
    )


@query
def stream_supplier_late_rate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream delivery events into each supplier's late rate over sliding four-week windows."""
    raw_changes = Feeds(spark, folder).stream("order_changes")
    periods = live_supplier_periods(
        raw_changes, output or create_scratch_dir(spark)
    ).catch_up()
    return periods.withColumn("late_rate", safe_divide("late_deliveries", "deliveries"))
