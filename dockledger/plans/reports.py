"""Standard order and inventory reports.

Unlike the dashboard exports, these keep a row for null grouping keys, express rates as percentages
and round half away from zero.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockledger.functions.amounts import (
    percent_half_away,
    ratio_half_away,
    round_to_cents,
)
from dockledger.operators.orders import ANOMALY_DAYS, delayed_orders
from dockledger.operators.totals import Orders, order_totals
from dockledger.registry import query
from dockledger.sources.feeds import Feeds

TOP_ANOMALIES = 20
TOP_PRODUCTS = 5

# Grouping keys used by the reports and the dashboard exports.
GROUPINGS = (
    ("order_yearmonth",),
    ("category",),
    ("supplier",),
    ("warehouse",),
    ("status",),
    ("order_year", "order_quarter"),
)


def _monthly_totals(orders: Orders) -> DataFrame:
    return order_totals(orders, "order_yearmonth").withColumnRenamed(
        "order_yearmonth", "month"
    )


def _mean_revenue() -> Column:
    return ratio_half_away("revenue", "order_rows", 2)


def _on_time_percent() -> Column:
    return percent_half_away("on_time_orders", "order_rows", 1).alias(
        "on_time_rate_pct"
    )


def _mean_variance() -> Column:
    return ratio_half_away("variance_days", "timed_orders", 2).alias(
        "avg_delivery_variance_days"
    )


def growth_columns() -> list[Column]:
    """Build the prior revenue and growth columns from the exact ``revenue`` and ``previous``."""
    return [
        F.expr("previous AS prev_month_revenue"),
        percent_half_away(round_to_cents("revenue - previous"), "previous", 2).alias(
            "mom_growth_pct"
        ),
    ]


def monthly_revenue(orders: Orders) -> DataFrame:
    """Return order count, revenue and average order value per month, with undated orders last."""
    return (
        _monthly_totals(orders)
        .select(
            "month",
            "total_orders",
            "total_revenue",
            _mean_revenue().alias("avg_order_value"),
        )
        .orderBy("month")
    )


@query
def sql_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Report the monthly revenue trend."""
    return monthly_revenue(Feeds(spark, folder).orders())


def category_summary(orders: Orders) -> DataFrame:
    """Return order count, revenue, average discount and on-time rate per category.

    Rows are sorted by descending revenue.
    """
    avg_discount = percent_half_away("discounts", "order_rows", 1).alias(
        "avg_discount_pct"
    )
    return (
        order_totals(orders, "category")
        .select(
            "category",
            "total_orders",
            "total_revenue",
            avg_discount,
            _on_time_percent(),
        )
        .orderBy(F.desc("total_revenue"), "category")
    )


@query
def sql_category_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Report category KPIs, sorted by descending revenue."""
    return category_summary(Feeds(spark, folder).orders())


def supplier_summary(orders: Orders) -> DataFrame:
    """Return order count, revenue, average delivery variance and late rate per supplier.

    Rows are sorted by descending late rate.
    """
    late_rate = percent_half_away("late_orders", "order_rows", 1).alias(
        "late_delivery_rate_pct"
    )
    return (
        order_totals(orders, "supplier")
        .select(
            "supplier", "total_orders", "total_revenue", _mean_variance(), late_rate
        )
        .orderBy(F.desc("late_delivery_rate_pct"), "supplier")
    )


@query
def sql_supplier_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Report supplier KPIs, sorted by descending late delivery rate."""
    return supplier_summary(Feeds(spark, folder).orders())


def warehouse_summary(orders: Orders) -> DataFrame:
    """Return order count, revenue, on-time rate and average delivery variance per warehouse.

    Rows are sorted by descending revenue.
    """
    return (
        order_totals(orders, "warehouse")
        .select(
            "warehouse",
            "total_orders",
            "total_revenue",
            _on_time_percent(),
            _mean_variance(),
        )
        .orderBy(F.desc("total_revenue"), "warehouse")
    )


@query
def sql_warehouse_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Report warehouse KPIs, sorted by descending revenue."""
    return warehouse_summary(Feeds(spark, folder).orders())


def anomalies(
    orders: DataFrame, threshold_days: int = ANOMALY_DAYS, top: int | None = None
) -> DataFrame:
    """Return orders over ``threshold_days`` late, sorted by descending delay, then file order."""
    late_orders = orders.filter(F.col("delivery_variance") > threshold_days).orderBy(
        F.desc("delivery_variance"), "row_id"
    )
    return (late_orders if top is None else late_orders.limit(top)).select(
        "order_id",
        "product_id",
        "supplier",
        "warehouse",
        "order_date",
        "promised_delivery_days",
        "actual_delivery_days",
        "delivery_variance",
        "status",
        "revenue",
    )


@query
def sql_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Report the 20 most delayed orders among those delivered more than a week late."""
    return anomalies(
        delayed_orders(Feeds(spark, folder).read("raw_orders")), top=TOP_ANOMALIES
    )


@query
def sql_anomalies_all(spark: SparkSession, folder: str) -> DataFrame:
    """Report all orders delivered more than a week late."""
    return anomalies(delayed_orders(Feeds(spark, folder).read("raw_orders")))


def monthly_growth(orders: Orders) -> DataFrame:
    """Compute monthly revenue growth relative to the previous month with orders.

    The unpartitioned window is safe because its input has only one row per month.
    """
    return (
        _monthly_totals(orders)
        .withColumn("previous", F.lag("revenue").over(Window.orderBy("month")))
        .select("month", F.expr("total_revenue AS monthly_revenue"), *growth_columns())
        .orderBy("month")
    )


@query
def sql_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Report month-over-month revenue growth."""
    return monthly_growth(Feeds(spark, folder).orders())


def top_products(orders: DataFrame, top: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top (product, category) pairs by revenue."""
    units = F.expr("units AS total_units_sold")
    return (
        order_totals(orders, "product_id", "category")
        .orderBy(F.desc("revenue"), "product_id", "category")
        .limit(top)
        .select("product_id", "category", "total_orders", units, "total_revenue")
    )


@query
def sql_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top five products by revenue."""
    return top_products(Feeds(spark, folder).orders())


def inventory_risk(inventory: DataFrame) -> DataFrame:
    """Return inventory rows below their reorder level, sorted by descending shortfall."""
    return (
        inventory.filter("below_reorder = 1")
        .withColumn("shortfall", F.expr("reorder_level - stock_on_hand"))
        .orderBy(F.desc("shortfall"), "row_id")
        .select(
            "product_id",
            "category",
            "stock_on_hand",
            "reorder_level",
            "shortfall",
            "inventory_value",
            "last_restocked",
        )
    )


@query
def sql_inventory_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Report inventory that needs reordering, sorted by descending shortfall."""
    return inventory_risk(Feeds(spark, folder).inventory())


def status_breakdown(orders: Orders) -> DataFrame:
    """Return order count, revenue and average revenue per status, sorted by descending revenue."""
    return (
        order_totals(orders, "status")
        .select(
            "status",
            F.expr("total_orders AS order_count"),
            "total_revenue",
            _mean_revenue().alias("avg_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "status")
    )


@query
def sql_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Report order count and revenue by status."""
    return status_breakdown(Feeds(spark, folder).orders())


def quarterly_summary(orders: Orders) -> DataFrame:
    """Return order count, revenue and on-time rate per quarter, with undated orders first."""
    group_keys = ("order_year", "order_quarter")
    return (
        order_totals(orders, *group_keys)
        .select(*group_keys, "total_orders", "total_revenue", _on_time_percent())
        .orderBy(*group_keys)
    )


@query
def sql_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """Report quarterly revenue and on-time rate."""
    return quarterly_summary(Feeds(spark, folder).orders())


def all_reports(
    orders: DataFrame, inventory: DataFrame, totals: Orders
) -> dict[str, DataFrame]:
    """Build all ten published reports, keyed by file name.

    Seven of them need only ``totals``, pre-aggregated by :data:`GROUPINGS`.
    """
    return {
        "sql_monthly_revenue": monthly_revenue(totals),
        "sql_category_kpi": category_summary(totals),
        "sql_supplier_kpi": supplier_summary(totals),
        "sql_warehouse_kpi": warehouse_summary(totals),
        "sql_anomalies": anomalies(orders, top=TOP_ANOMALIES),
        "sql_mom_growth": monthly_growth(totals),
        "sql_top_products": top_products(orders),
        "sql_inventory_risk": inventory_risk(inventory),
        "sql_status_breakdown": status_breakdown(totals),
        "sql_quarterly": quarterly_summary(totals),
    }
