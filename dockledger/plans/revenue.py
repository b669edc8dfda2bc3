"""Revenue breakdowns and trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockledger.functions.amounts import (
    measure_sum,
    money_sum,
    zero_if_null,
    safe_divide,
    round_to_cents,
)
from dockledger.functions.dates import month_label, month_start
from dockledger.operators.ordered import rank_descending
from dockledger.operators.totals import order_totals, grand_totals, sum_columns
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.scratch import materialize


def category_discount_comparison(orders: DataFrame) -> DataFrame:
    """Return each category's revenue rank and share, with category and overall average discount."""
    categories = materialize(
        orders.groupBy("category").agg(
            F.expr("count(*) AS order_rows"),
            money_sum("revenue").alias("revenue"),
            measure_sum("discount").alias("discounts"),
            measure_sum("quantity * unit_price * discount").alias("discount_given"),
        )
    )
    return (
        rank_descending(categories, (), "revenue", "revenue_rank")
        .withColumn(
            "whole", grand_totals(categories, "order_rows", "revenue", "discounts")
        )
        .select(
            "category",
            F.expr("revenue AS total_revenue"),
            "revenue_rank",
            safe_divide("revenue", "whole.revenue").alias("revenue_share"),
            safe_divide("discounts", "order_rows").alias("avg_discount"),
            safe_divide("whole.discounts", "whole.order_rows").alias(
                "overall_avg_discount"
            ),
            "discount_given",
        )
    )


@query
def category_discount_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's revenue rank with its discount level."""
    return category_discount_comparison(Feeds(spark, folder).orders())


def fourth_quarter_uplift(orders: DataFrame) -> DataFrame:
    """Pivot revenue by quarter for each warehouse and year, and compare Q4 with Q1-Q3."""
    quarters = {f"q{quarter}": quarter for quarter in range(1, 5)}
    dated_orders = orders.filter("warehouse IS NOT NULL AND order_date IS NOT NULL")
    pivot_exprs = [
        money_sum(f"IF(order_quarter = {quarter}, revenue, 0)").alias(name)
        for name, quarter in quarters.items()
    ]
    return (
        order_totals(dated_orders, "warehouse", "order_year", "order_quarter")
        .groupBy("warehouse", "order_year")
        .agg(*pivot_exprs)
        .select(
            "warehouse",
            "order_year",
            *(F.col(name).alias(f"{name}_revenue") for name in quarters),
            safe_divide(
                round_to_cents("3 * q4"), round_to_cents("greatest(q1 + q2 + q3, 0)")
            ).alias("q4_ratio"),
            F.expr("q4 > greatest(q1, q2, q3) AS q4_is_best"),
        )
    )


@query
def warehouse_q4_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Report Q4 revenue uplift per warehouse and year."""
    return fourth_quarter_uplift(Feeds(spark, folder).orders())


def site_summary(orders: DataFrame, sites: DataFrame) -> DataFrame:
    """Return order totals and share of territory revenue for every site.

    Orders with no matching site are aggregated into one row with null site columns.
    """
    totals = order_totals(orders, F.expr("warehouse AS named"))
    territory_revenue = money_sum(
        "IF(territory IS NULL, NULL, revenue)", Window.partitionBy("territory")
    )
    return (
        sites.join(totals, F.expr("warehouse = named"), "full")
        .groupBy(*sites.columns)
        .agg(*sum_columns("order_rows", "revenue", "on_time_orders"))
        .withColumn("in_territory", territory_revenue)
        .select(
            *sites.columns,
            F.expr("coalesce(order_rows, 0) AS order_rows"),
            zero_if_null("revenue").alias("total_revenue"),
            safe_divide("on_time_orders", "order_rows").alias("on_time_rate"),
            safe_divide("coalesce(revenue, 0)", "in_territory").alias(
                "territory_share"
            ),
        )
    )


@query
def warehouse_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return warehouse locations with the metrics used to size and colour the map markers."""
    feeds = Feeds(spark, folder)
    return site_summary(feeds.orders(), feeds.read("warehouse_sites"))


def waterfall(orders: DataFrame) -> DataFrame:
    """Split the revenue change between calendar months into new, growth, decline and lost.

    Each product's monthly total is emitted twice: as the closing revenue of its month and as the
    opening revenue of the next.
    """
    dated_orders = orders.filter("order_date IS NOT NULL")
    totals = order_totals(
        dated_orders, "product_id", month_start("order_date").alias("first_day")
    )
    stack_expr = """
        stack(2, first_day, CAST(NULL AS DOUBLE), revenue,
                 add_months(first_day, 1), revenue, NULL) AS (first_day, opening, closing)"""
    components = {
        "opening_revenue": "coalesce(opening, 0)",
        "new_revenue": "IF(opening IS NULL, closing, 0)",
        "growth": "greatest(closing - opening, 0)",
        "decline": "least(closing - opening, 0)",
        "lost_revenue": "IF(closing IS NULL, -opening, 0)",
        "closing_revenue": "closing",
    }
    return (
        totals.selectExpr("product_id", stack_expr)
        .groupBy("product_id", "first_day")
        .agg(*sum_columns("opening", "closing"))
        .groupBy("first_day")
        .agg(*(money_sum(expr).alias(name) for name, expr in components.items()))
        .filter("closing_revenue IS NOT NULL")
        .select(month_label("first_day").alias("month"), "*")
        .drop("first_day")
    )


@query
def revenue_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Report the components of month-over-month revenue change."""
    return waterfall(Feeds(spark, folder).orders())


def daily_trend(orders: DataFrame) -> DataFrame:
    """Return daily revenue per category with a 28-day moving average, YTD total and 52-week lag.

    Each window partition has at most one row per day, so its size is bounded by the date range
    regardless of the category's order volume.
    """
    daily_window = Window.partitionBy("category").orderBy(F.unix_date("order_date"))
    ytd_window = Window.partitionBy("category", "order_year").orderBy("order_date")

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return money_sum("revenue", daily_window.rangeBetween(start_offset, end_offset))

    dated_orders = orders.filter("category IS NOT NULL AND order_date IS NOT NULL")
    return order_totals(dated_orders, "category", "order_year", "order_date").select(
        "category",
        "order_date",
        F.expr("total_revenue AS daily_revenue"),
        (sum_revenue_between(-27, 0) / 28).alias("avg_28d"),
        money_sum("revenue", ytd_window).alias("ytd_revenue"),
        sum_revenue_between(-364, -364).alias("year_ago_revenue"),
    )


@query
def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily revenue per category with a moving average and year-over-year comparison."""
    return daily_trend(Feeds(spark, folder).orders())
