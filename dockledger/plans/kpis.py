"""Dashboard KPIs: five exports, the summary cards and the cube that backs the filters.

The exports exclude orders with a null grouping key, express rates as fractions and round half to
even.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.amounts import (
    money_sum,
    zero_if_null,
    percent_half_away,
    safe_divide,
    ratio_half_away,
    ratio_half_even,
)
from dockledger.operators.orders import ANOMALY_DAYS
from dockledger.operators.totals import Orders, order_totals, sum_columns
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.mart import Mart

CUBE_FILTERS = ("order_year", "category", "warehouse", "status")


def _totals_by(orders: Orders, key: str) -> DataFrame:
    return order_totals(orders, key).filter(f"{key} IS NOT NULL").orderBy(key)


def monthly_revenue(orders: Orders) -> DataFrame:
    """Return revenue, order count and average order value per month, with undated orders last."""
    return _totals_by(orders, "order_yearmonth").select(
        "order_yearmonth",
        "total_revenue",
        "total_orders",
        ratio_half_even("revenue", "order_rows", 2).alias("avg_order_value"),
    )


def category_performance(orders: Orders) -> DataFrame:
    """Return revenue, order count, average discount and on-time rate per category."""
    return _totals_by(orders, "category").select(
        "category",
        "total_revenue",
        "total_orders",
        ratio_half_even("discounts", "order_rows", 3).alias("avg_discount"),
        ratio_half_even("on_time_orders", "order_rows", 3).alias("on_time_rate"),
    )


def supplier_performance(orders: Orders) -> DataFrame:
    """Return revenue, order count, average delivery variance and late rate per supplier."""
    return _totals_by(orders, "supplier").select(
        "supplier",
        "total_revenue",
        "total_orders",
        ratio_half_even("variance_days", "timed_orders", 3).alias(
            "avg_delivery_variance"
        ),
        ratio_half_even("late_orders", "order_rows", 3).alias("late_delivery_rate"),
    )


def warehouse_performance(orders: Orders) -> DataFrame:
    """Return revenue, order count and on-time rate per warehouse."""
    return _totals_by(orders, "warehouse").select(
        "warehouse",
        "total_revenue",
        "total_orders",
        ratio_half_even("on_time_orders", "order_rows", 3).alias("on_time_rate"),
    )


def order_status(orders: Orders) -> DataFrame:
    """Return order count and revenue per status."""
    totals = _totals_by(orders, "status")
    return totals.selectExpr("status", "total_orders AS order_count", "total_revenue")


class Export(NamedTuple):
    """Dashboard export definition: its grouping and sort key, and its builder function."""

    key: str
    build: Callable[[Orders], DataFrame]


EXPORTS = {
    "kpi_monthly_revenue": Export("order_yearmonth", monthly_revenue),
    "kpi_category_performance": Export("category", category_performance),
    "kpi_supplier_performance": Export("supplier", supplier_performance),
    "kpi_warehouse_performance": Export("warehouse", warehouse_performance),
    "kpi_order_status": Export("status", order_status),
}


def all_exports(orders: Orders) -> dict[str, DataFrame]:
    """Build all five exports, keyed by file name."""
    return {name: export.build(orders) for name, export in EXPORTS.items()}


def _publish(
    name: str, spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    key, build = EXPORTS[name]
    summary = build(Feeds(spark, folder).orders())
    return Mart(spark, output).export_summary(name, summary).orderBy(key)


@query
def kpi_monthly_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard's monthly revenue file."""
    return _publish("kpi_monthly_revenue", spark, folder, output)


@query
def kpi_category_performance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard's category file."""
    return _publish("kpi_category_performance", spark, folder, output)


@query
def kpi_supplier_performance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard's supplier scorecard file."""
    return _publish("kpi_supplier_performance", spark, folder, output)


@query
def kpi_warehouse_performance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard's warehouse file."""
    return _publish("kpi_warehouse_performance", spark, folder, output)


@query
def kpi_order_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard's order status file."""
    return _publish("kpi_order_status", spark, folder, output)


def summary_metrics(orders: DataFrame) -> DataFrame:
    """Return one row of totals, averages and percentages, rounded half away from zero."""
    return order_totals(orders).select(
        "total_revenue",
        "total_orders",
        ratio_half_away("revenue", "order_rows", 2).alias("avg_order_value"),
        percent_half_away("on_time_orders", "order_rows", 1).alias("on_time_rate_pct"),
        percent_half_away("late_orders", "order_rows", 1).alias(
            "late_delivery_rate_pct"
        ),
        ratio_half_away("variance_days", "timed_orders", 2).alias(
            "avg_delivery_variance_days"
        ),
    )


@query
def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six metrics shown on the dashboard's KPI cards."""
    return summary_metrics(Feeds(spark, folder).orders())


def share_of_anomalies(
    orders: DataFrame, threshold_days: int = ANOMALY_DAYS
) -> DataFrame:
    """Return one row with the count, share and revenue of orders over ``threshold_days`` late."""
    is_anomaly = f"delivery_variance > {threshold_days:d}"
    return orders.agg(
        F.expr("count(*) AS order_rows"),
        F.expr(f"count_if({is_anomaly}) AS anomaly_rows"),
        money_sum(f"IF({is_anomaly}, revenue, NULL)").alias("revenue"),
    ).select(
        "order_rows",
        "anomaly_rows",
        safe_divide("100 * anomaly_rows", "order_rows").alias("anomaly_share_pct"),
        zero_if_null("revenue").alias("anomaly_revenue"),
    )


@query
def anomaly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share and revenue of orders delivered more than a week late."""
    return share_of_anomalies(Feeds(spark, folder).orders())


def reconciliation(orders: DataFrame) -> DataFrame:
    """Compute the included and omitted order counts and revenue per export in a single scan."""
    key_exprs = [f"{export.key} AS {name}" for name, export in EXPORTS.items()]
    key_totals = (
        orders.selectExpr("order_id", "revenue", *key_exprs)
        .unpivot(["order_id", "revenue"], list(EXPORTS), "export_name", "key")
        .groupBy("export_name", "key")
        .agg(F.expr("count(order_id) AS orders"), money_sum("revenue").alias("revenue"))
    )
    names = orders.sparkSession.tvf.explode(F.lit(list(EXPORTS))).toDF("export_name")
    return (
        key_totals.unionByName(
            names.withColumn("orders", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("export_name")
        .agg(
            F.expr("count(key) AS export_rows"),
            F.expr("sum(IF(key IS NOT NULL, orders, 0)) AS exported_orders"),
            money_sum("IF(key IS NOT NULL, revenue, 0)").alias("exported_revenue"),
            F.expr("sum(IF(key IS NULL, orders, 0)) AS omitted_orders"),
            money_sum("IF(key IS NULL, coalesce(revenue, 0), 0)").alias(
                "omitted_revenue"
            ),
        )
    )


@query
def kpi_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the totals of the five dashboard exports, which differ because of null keys."""
    return reconciliation(Feeds(spark, folder).orders())


def cube(orders: DataFrame) -> DataFrame:
    """Compute the card metrics for every subset of :data:`CUBE_FILTERS`.

    ``rolled_up`` is the grouping ID, with one bit set per rolled-up dimension. Orders are
    pre-aggregated at the finest grain, so only those totals expand into the 16 grouping sets.
    """
    counts = ("order_rows", "total_orders", "late_orders", "timed_orders")
    return (
        order_totals(orders, *CUBE_FILTERS)
        .cube(*CUBE_FILTERS)
        .agg(
            F.grouping_id().alias("rolled_up"),
            *sum_columns(*counts, "revenue", "variance_days"),
        )
        .select(
            F.col("rolled_up").cast("int"),
            *CUBE_FILTERS,
            "total_orders",
            F.expr("revenue AS total_revenue"),
            safe_divide("revenue", "order_rows").alias("avg_order_value"),
            safe_divide("late_orders", "order_rows").alias("late_rate"),
            safe_divide("variance_days", "timed_orders").alias("avg_variance"),
        )
    )


@query
def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary KPIs for every combination of year, category, warehouse and status filters."""
    return cube(Feeds(spark, folder).orders())
