"""Streaming queries over the order feed: deduplicated orders, monthly revenue and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.amounts import (
    MONEY,
    combine_money_parts,
    split_money,
    safe_divide,
)
from dockledger.operators.orders import (
    FIRST_PER_ORDER,
    IS_USABLE,
    parse_orders,
    usable_orders,
)
from dockledger.registry import query
from dockledger.schemas import ORDER_COLUMNS
from dockledger.sources.feeds import Feeds
from dockledger.storage.keyed import KeyedTable
from dockledger.storage.scratch import create_scratch_dir
from dockledger.streaming.live import StreamingTable, update_totals

# A row received more than this many days after its order date is late.
LATE_ROW_DAYS = 30

_FEED_COUNTS = {
    "row_count": "true",
    "unusable_rows": f"NOT ({IS_USABLE})",
    "missing_ids": "order_id IS NULL",
    "missing_emails": "contact_email IS NULL",
    "late_rows": f"datediff(date(received_at), order_date) > {LATE_ROW_DAYS}",
}


def live_orders(raw_orders: DataFrame, output: str) -> StreamingTable:
    """Build a streaming table of cleaned orders, keeping the lowest ``row_id`` per order.

    The result does not depend on arrival order. Rows are deduplicated against the target
    table, so the stream is stateless.
    """
    ddl = f"row_id bigint, {ORDER_COLUMNS}"
    orders = KeyedTable(
        raw_orders.sparkSession, f"{output}/live_orders", ddl, FIRST_PER_ORDER.key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders.merge(batch_df, FIRST_PER_ORDER, batch_id)

    return StreamingTable(
        usable_orders(raw_orders).select(orders.columns), process_batch, orders
    )


@query
def stream_orders_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream new order files into a deduplicated orders table."""
    raw_orders = Feeds(spark, folder).stream("raw_orders")
    return live_orders(raw_orders, output or create_scratch_dir(spark)).catch_up()


def live_monthly_revenue(raw_orders: DataFrame, output: str) -> StreamingTable:
    """Build a streaming table of exact totals per order month.

    A late-arriving duplicate with a lower ``row_id`` replaces the row already counted.
    """
    spark = raw_orders.sparkSession
    base_path = f"{output}/live_monthly_revenue"
    counted_orders = KeyedTable(
        spark,
        f"{base_path}/counted_orders",
        "order_id string, row_id bigint, order_yearmonth string, revenue double, is_late int",
        FIRST_PER_ORDER.key,
        tracks_changes=True,
    )
    monthly_totals = KeyedTable(
        spark,
        f"{base_path}/months",
        "month string, order_rows bigint, total_orders bigint, "
        f"revenue {MONEY}, revenue_excess double, late_orders bigint",
        ["month"],
        present="order_rows > 0",
    )

    def compute_contributions(orders: DataFrame) -> DataFrame:
        return orders.withColumns(split_money("revenue")).selectExpr(
            "order_yearmonth AS month",
            "1 AS order_rows",
            "int(order_id IS NOT NULL) AS total_orders",
            "revenue",
            "revenue_excess",
            "is_late AS late_orders",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counted_orders.merge(batch_df, FIRST_PER_ORDER, batch_id)
        update_totals(monthly_totals, counted_orders, batch_id, compute_contributions)

    return StreamingTable(
        usable_orders(raw_orders).select(counted_orders.columns),
        process_batch,
        monthly_totals,
    )


@query
def stream_monthly_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream new order files into the monthly revenue table without double-counting orders."""
    raw_orders = Feeds(spark, folder).stream("raw_orders")
    monthly_df = live_monthly_revenue(
        raw_orders, output or create_scratch_dir(spark)
    ).catch_up()
    return monthly_df.withColumn(
        "total_revenue", combine_money_parts("revenue")
    ).select(
        "month",
        "total_orders",
        "total_revenue",
        safe_divide("total_revenue", "order_rows").alias("avg_order_value"),
        "late_orders",
    )


def live_feed_quality(raw_orders: DataFrame, output: str) -> StreamingTable:
    """Build a streaming table of file, row and data quality issue counts per arrival date.

    The streaming state holds one row per file and date.
    """
    spark = raw_orders.sparkSession
    base_path = f"{output}/live_feed_quality"
    counts_ddl = ", ".join(f"{name} bigint" for name in _FEED_COUNTS)
    file_metrics = KeyedTable(
        spark,
        f"{base_path}/files",
        f"received_on date, source_file string, {counts_ddl}",
        ["received_on", "source_file"],
        tracks_changes=True,
    )
    daily_metrics = KeyedTable(
        spark,
        f"{base_path}/days",
        f"received_on date, files bigint, {counts_ddl}",
        ["received_on"],
    )
    per_file_df = (
        parse_orders(raw_orders)
        .groupBy(F.expr("date(received_at) AS received_on"), "source_file")
        .agg(
            *(
                F.expr(f"count_if({cond}) AS {name}")
                for name, cond in _FEED_COUNTS.items()
            )
        )
    )

    def compute_contributions(df: DataFrame) -> DataFrame:
        return df.selectExpr("received_on", "1 AS files", *_FEED_COUNTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_metrics.put(batch_df, batch_id)
        update_totals(daily_metrics, file_metrics, batch_id, compute_contributions)

    return StreamingTable(per_file_df, process_batch, daily_metrics, keeps_state=True)


@query
def stream_feed_quality(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream new order files into a table of daily volume and data quality metrics."""
    raw_orders = Feeds(spark, folder).stream("raw_orders")
    return live_feed_quality(raw_orders, output or create_scratch_dir(spark)).catch_up()
