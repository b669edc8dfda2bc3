"""Product analytics: revenue growth, best sellers, margins and ABC classification."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockledger.functions.amounts import split_money, safe_divide
from dockledger.operators.inventory import deduplicate_inventory
from dockledger.operators.ordered import Ordering
from dockledger.operators.totals import order_totals, grand_totals, sum_columns
from dockledger.plans.reports import TOP_PRODUCTS, growth_columns
from dockledger.registry import query
from dockledger.sources.feeds import Feeds

# Cumulative revenue share thresholds for classes A and B.
CLASS_A_SHARE = Decimal("0.8")
CLASS_B_SHARE = Decimal("0.95")


def _product_totals(orders: DataFrame) -> DataFrame:
    return order_totals(orders.filter("product_id IS NOT NULL"), "product_id")


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute each product's monthly revenue growth relative to its previous month with orders."""
    dated_orders = orders.filter("product_id IS NOT NULL AND order_date IS NOT NULL")
    window = Window.partitionBy("product_id").orderBy("month")
    return (
        order_totals(dated_orders, "product_id", F.expr("order_yearmonth AS month"))
        .withColumns(
            {
                "prev_month": F.lag("month").over(window),
                "previous": F.lag("revenue").over(window),
            }
        )
        .select(
            "product_id",
            "month",
            F.expr("total_revenue AS monthly_revenue"),
            "prev_month",
            *growth_columns(),
        )
    )


@query
def product_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Report month-over-month revenue growth per product."""
    return monthly_growth(Feeds(spark, folder).orders())


def warehouse_best_sellers(orders: DataFrame, top: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top products by revenue per warehouse and quarter, with their revenue share.

    Each group's total is included as a subtotal row that sorts first. Spark applies the limit in
    each task before the shuffle, so no task processes all of a warehouse's products.
    """
    group_keys = ["warehouse", "order_year", "order_quarter"]
    valid_orders = orders.dropna(subset=["warehouse", "product_id", "order_date"])
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.isnotnull("product_id"), F.desc("revenue"), "product_id"
    )
    subtotal_window = Window.partitionBy(*group_keys).orderBy("place")
    return (
        order_totals(valid_orders, *group_keys, "product_id")
        .groupingSets(
            [group_keys, [*group_keys, "product_id"]], *group_keys, "product_id"
        )
        .agg(*sum_columns("revenue", "units"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top + 1)
        .withColumn("group_revenue", F.first("revenue").over(subtotal_window))
        .filter("place > 1")
        .select(
            *group_keys,
            F.expr("place - 1 AS position"),
            "product_id",
            F.expr("units AS total_units_sold"),
            F.expr("revenue AS total_revenue"),
            safe_divide("revenue", "group_revenue").alias("revenue_share"),
        )
    )


@query
def top_products_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top five products by revenue per warehouse and quarter."""
    return warehouse_best_sellers(Feeds(spark, folder).orders())


def margins(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the gross margin of each ordered product using its current unit cost."""
    costs = deduplicate_inventory(inventory).select("product_id", "unit_cost")
    return (
        _product_totals(orders)
        .join(costs, "product_id", "left")
        .selectExpr(
            "product_id",
            "order_rows",
            "units AS units_sold",
            "total_revenue",
            "unit_cost",
            "units * unit_cost AS total_cost",
        )
        .withColumn("margin", F.expr("total_revenue - total_cost"))
        .withColumn("margin_rate", safe_divide("margin", "total_revenue"))
    )


@query
def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Report gross margin per product."""
    feeds = Feeds(spark, folder)
    return margins(feeds.orders(), feeds.inventory())


def abc_classes(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Assign an ABC class to each product with positive revenue.

    Products are ranked by descending revenue and classified by the cumulative revenue share of
    the products ranked above them.
    """
    ordering = Ordering(within=(), order=(F.desc("revenue"), "product_id"))
    products = ordering.slice(
        _product_totals(orders)
        .filter("revenue > 0")
        .selectExpr("product_id", "revenue", "revenue AS own")
        .withColumns(split_money("own"))
    )

    def is_prior_share_below(share: Decimal) -> str:
        exact_diff = f"double(through - own - {share} * whole.own)"
        return f"{exact_diff} + (through_excess - own_excess - {share} * whole.own_excess) < 0"

    abc_class = f"""
        CASE WHEN {is_prior_share_below(CLASS_A_SHARE)} THEN 'A'
             WHEN {is_prior_share_below(CLASS_B_SHARE)} THEN 'B'
             ELSE 'C'
        END AS abc_class"""
    return (
        ordering.running_totals(
            products, position="1", through="own", through_excess="own_excess"
        )
        .withColumn("whole", grand_totals(products, "revenue", "own", "own_excess"))
        .join(deduplicate_inventory(inventory), "product_id", "left")
        .select(
            "product_id",
            F.expr("revenue AS total_revenue"),
            "position",
            safe_divide("through + through_excess", "whole.revenue").alias(
                "cumulative_share"
            ),
            F.expr(abc_class),
            "inventory_value",
        )
    )


@query
def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each product's ABC revenue class and inventory value."""
    feeds = Feeds(spark, folder)
    return abc_classes(feeds.orders(), feeds.inventory())
