"""Order lifecycle metrics derived from the change log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.amounts import measure_sum, money_sum, safe_divide
from dockledger.functions.text import normalise_status
from dockledger.operators.changes import current_orders
from dockledger.operators.ordered import Ordering
from dockledger.operators.orders import parse_orders
from dockledger.registry import query
from dockledger.schemas import OPEN_STATUSES
from dockledger.sources.feeds import Feeds

# Default as-of date for backlog ageing.
BACKLOG_DAY = date(2025, 1, 31)

DELETED = "(deleted)"


def backlog(orders: DataFrame, as_of: date = BACKLOG_DAY) -> DataFrame:
    """Aggregate open orders by warehouse, status and days-overdue bucket."""
    days_overdue = f"datediff(DATE '{as_of}', order_date) - promised_delivery_days"
    age_band = f"""
        CASE WHEN {days_overdue} <= 0 THEN 'not_due'
             WHEN {days_overdue} <= 7 THEN '1-7'
             WHEN {days_overdue} <= 30 THEN '8-30'
             WHEN {days_overdue} <= 90 THEN '31-90'
             WHEN {days_overdue} > 90 THEN '91+'
             ELSE 'unknown'
        END AS age_band"""
    return (
        orders.filter(F.col("status").isin(*OPEN_STATUSES))
        .groupBy("warehouse", "status", F.expr(age_band))
        .agg(
            F.expr("count(*) AS open_orders"),
            measure_sum("quantity").alias("open_units"),
            money_sum("revenue").alias("open_revenue"),
            F.expr("min(order_date) AS oldest_order_date"),
        )
    )


@query
def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size and age of each warehouse's open order backlog."""
    feeds = Feeds(spark, folder)
    return backlog(
        current_orders(feeds.read("raw_orders"), feeds.read("order_changes"))
    )


def transitions(raw_changes: DataFrame) -> DataFrame:
    """Return the count and the average and maximum elapsed hours for each status transition.

    Consecutive changes with the same status collapse to the first, which also removes duplicate
    changes. The log is sliced so that an order with many changes is distributed across tasks.
    """
    status = F.when(F.col("op") == "D", DELETED).otherwise(normalise_status())
    ordering = Ordering(within=("order_id",), order=("changed_at", "change_id"))
    changes = ordering.slice(
        parse_orders(raw_changes)
        .filter("order_id IS NOT NULL AND (op = 'D' OR status IS NOT NULL)")
        .select("order_id", "changed_at", "change_id", status.alias("status"))
    )
    status_changes = ordering.with_previous(changes, "status").filter(
        "NOT previous.status <=> status"
    )
    return (
        ordering.with_previous(status_changes, "status", "changed_at")
        .filter("previous IS NOT NULL")
        .selectExpr(
            "previous.status AS from_status",
            "status AS to_status",
            "CAST(changed_at - previous.changed_at AS DECIMAL(20, 6)) AS seconds",
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.expr("count(*) AS transitions"),
            safe_divide("sum(seconds)", "3600 * count(*)").alias("avg_hours"),
            safe_divide("max(seconds)", "3600").alias("max_hours"),
        )
    )


@query
def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report order status transitions and the time spent in the preceding status."""
    return transitions(Feeds(spark, folder).read("order_changes"))
