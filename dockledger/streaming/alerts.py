"""Streaming alerts for very late deliveries, overdue orders and low stock."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.text import sql_list
from dockledger.operators.inventory import (
    LATEST_PER_PRODUCT_DAY,
    clean_snapshot_rows,
    with_shortage_end_date,
)
from dockledger.operators.orders import (
    ANOMALY_DAYS,
    enrich_orders,
    parse_orders,
    usable_orders,
)
from dockledger.registry import query
from dockledger.schemas import CLOSED_STATUSES, OPEN_STATUSES
from dockledger.sources.feeds import Feeds
from dockledger.storage.keyed import KeyedTable
from dockledger.storage.scratch import create_scratch_dir
from dockledger.streaming.live import StreamingTable

# Days allowed after the promised delivery date before an open order is overdue.
GRACE_DAYS = 7


def live_anomaly_alerts(
    raw_orders: DataFrame, raw_changes: DataFrame, output: str
) -> StreamingTable:
    """Maintain one alert, with the maximum delay, per order over a week late in either stream.

    Streaming state is one small row per alerted order.
    """
    alerts = KeyedTable(
        raw_orders.sparkSession,
        f"{output}/live_anomaly_alerts",
        "order_id string, worst_variance int, supplier string, warehouse string",
        ["order_id"],
    )

    def find_anomalies(
        raw_df: DataFrame, precedence: int, sequence_col: str
    ) -> DataFrame:
        return (
            enrich_orders(parse_orders(raw_df))
            .filter(f"order_id IS NOT NULL AND delivery_variance > {ANOMALY_DAYS}")
            .selectExpr(
                "order_id",
                f"""struct(-delivery_variance AS days_early, {precedence} AS precedence,
                           {sequence_col} AS position, supplier, warehouse) AS sighting""",
            )
        )

    max_delays = (
        find_anomalies(raw_orders, 0, "row_id")
        .union(find_anomalies(raw_changes, 1, "change_id"))
        .groupBy("order_id")
        .agg(F.expr("min(sighting) AS worst"))
        .selectExpr(
            "order_id",
            "-worst.days_early AS worst_variance",
            "worst.supplier",
            "worst.warehouse",
        )
    )
    return StreamingTable(max_delays, alerts.put, alerts, keeps_state=True)


@query
def stream_anomaly_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream orders and changes into one alert for each order more than a week late."""
    feeds = Feeds(spark, folder)
    streams = feeds.stream("raw_orders"), feeds.stream("order_changes")
    return live_anomaly_alerts(*streams, output or create_scratch_dir(spark)).catch_up()


def _deadlines_and_closures(raw_orders: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Combine both streams by order id. Unlike a join, aggregating keeps one state row per order.

    ``deadline`` is null unless the order's first record was open. ``last_changed_on`` covers every
    change; changes without an order id are grouped under the null key.
    """
    deadline_expr = f"""IF(status IN {sql_list(OPEN_STATUSES)},
                      date_add(order_date, promised_delivery_days + {GRACE_DAYS}), NULL)"""
    orders = (
        usable_orders(raw_orders)
        .filter("order_id IS NOT NULL")
        .selectExpr("order_id", "row_id", "supplier", f"{deadline_expr} AS deadline")
    )
    changes = enrich_orders(parse_orders(raw_changes)).selectExpr(
        "order_id",
        "date(changed_at) AS changed_on",
        f"op = 'D' OR status IN {sql_list(CLOSED_STATUSES)} AS closes",
    )
    return (
        orders.unionByName(changes, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.expr("min_by(IF(deadline IS NULL, NULL, supplier), row_id) AS supplier"),
            F.expr("min_by(deadline, row_id) AS deadline"),
            F.expr("min(IF(closes, changed_on, NULL)) AS closed_on"),
            F.expr("max(changed_on) AS last_changed_on"),
        )
    )


def live_overdue_orders(
    raw_orders: DataFrame, raw_changes: DataFrame, output: str
) -> StreamingTable:
    """Track open orders not closed by their deadline, as of the latest change's event date.

    Orders with no on-time closure so far are kept in a separate table, so advancing the date scans
    only those candidates instead of all orders.
    """
    spark = raw_orders.sparkSession
    folder = f"{output}/live_overdue_orders"
    ddl = "order_id string, supplier string, deadline date, closed_on date"
    is_candidate = (
        "deadline IS NOT NULL AND (closed_on IS NULL OR closed_on > deadline)"
    )
    create_tracked_table = partial(KeyedTable, spark, tracks_changes=True)
    candidates = create_tracked_table(
        f"{folder}/unsettled", ddl, ["order_id"], is_candidate
    )
    as_of = create_tracked_table(f"{folder}/clock", "feed string, today date", ["feed"])
    overdue = KeyedTable(
        spark, f"{folder}/overdue", ddl, ["order_id"], "deadline IS NOT NULL"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates.put(batch_df, batch_id)
        dates = as_of.read().select("today").union(batch_df.select("last_changed_on"))
        as_of.put(
            dates.selectExpr("'order_changes' AS feed", "max(today) AS today"), batch_id
        )

        is_overdue, was_overdue = (
            F.col("deadline") < date_df.select("today").scalar()
            for date_df in as_of.changes(batch_id)
        )
        upserted, replaced = candidates.changes(batch_id)
        newly_overdue = candidates.read().filter(
            is_overdue & ~was_overdue.eqNullSafe(True)
        )
        updates = upserted.filter(is_overdue).union(newly_overdue).distinct()
        tombstones = replaced.select("order_id").join(updates, "order_id", "left_anti")
        overdue.put(updates.unionByName(tombstones, allowMissingColumns=True), batch_id)

    order_states = _deadlines_and_closures(raw_orders, raw_changes)
    return StreamingTable(order_states, process_batch, overdue, keeps_state=True)


@query
def stream_overdue_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream orders and changes into a table of orders still open a week after they were due."""
    feeds = Feeds(spark, folder)
    streams = feeds.stream("raw_orders"), feeds.stream("order_changes")
    return live_overdue_orders(*streams, output or create_scratch_dir(spark)).catch_up()


def live_reorder_alerts(raw_snapshots: DataFrame, output: str) -> StreamingTable:
    """Track products whose latest snapshot is below the reorder level, and when the shortage began.

    A late or corrected snapshot can extend or shorten a shortage, so the full history is stored and
    each batch recomputes the alerts for the affected products.
    """
    spark = raw_snapshots.sparkSession
    folder = f"{output}/live_reorder_alerts"
    base_ddl = (
        "product_id string, snapshot_date date, stock_on_hand int, reorder_level int"
    )
    snapshots = KeyedTable(
        spark,
        f"{folder}/counts",
        f"{base_ddl}, below_reorder int, row_id bigint",
        LATEST_PER_PRODUCT_DAY.key,
    )
    alerts = KeyedTable(
        spark,
        f"{folder}/alerts",
        f"{base_ddl}, shortfall int, below_since date",
        ["product_id"],
        present="below_since IS NOT NULL",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshots.merge(batch_df, LATEST_PER_PRODUCT_DAY, batch_id)
        upserted, _ = snapshots.changes(batch_id)
        latest = (
            with_shortage_end_date(snapshots.rows_for(upserted.select("product_id")))
            .groupBy("product_id")
            .agg(
                F.expr("max(snapshot_date) AS snapshot_date"),
                F.expr("max_by(stock_on_hand, snapshot_date) AS stock_on_hand"),
                F.expr("max_by(reorder_level, snapshot_date) AS reorder_level"),
                F.expr("min(IF(ended_on IS NULL, snapshot_date, NULL)) AS below_since"),
            )
            .withColumn("shortfall", F.expr("reorder_level - stock_on_hand"))
        )
        alerts.put(latest, batch_id)

    return StreamingTable(
        clean_snapshot_rows(raw_snapshots).select(snapshots.columns),
        process_batch,
        alerts,
    )


@query
def stream_reorder_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream inventory snapshots into a table of products that currently need reordering."""
    raw_snapshots = Feeds(spark, folder).stream("inventory_snapshots")
    return live_reorder_alerts(
        raw_snapshots, output or create_scratch_dir(spark)
    ).catch_up()
