"""Delivery performance reports by supplier, month, route and stock level."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockledger.functions.amounts import safe_divide
from dockledger.functions.dates import month_label, month_index, month_start
from dockledger.operators.asof import as_of_join
from dockledger.operators.ordered import Ordering, rank_descending
from dockledger.operators.orders import ANOMALY_DAYS
from dockledger.operators.totals import order_totals, grand_totals, sum_columns
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.scratch import materialize

PERCENTILES = (50, 90, 99)


def delay_concentration(orders: DataFrame) -> DataFrame:
    """Rank suppliers by late order count, with their individual and cumulative shares."""
    ordering = Ordering(within=(), order=(F.desc("late_orders"), "supplier"))
    columns = ("supplier", "order_rows", "late_orders", "days_late")
    supplier_totals = ordering.slice(
        order_totals(orders.filter("supplier IS NOT NULL"), "supplier").select(*columns)
    )
    return (
        ordering.running_totals(supplier_totals, place="1", late_so_far="late_orders")
        .withColumn("whole", grand_totals(supplier_totals, "order_rows", "late_orders"))
        .select(
            *columns,
            F.expr("int(place) AS position"),
            safe_divide("order_rows", "whole.order_rows").alias("order_share"),
            safe_divide("late_orders", "whole.late_orders").alias("late_share"),
            safe_divide("late_so_far", "whole.late_orders").alias(
                "cumulative_late_share"
            ),
        )
    )


@query
def supplier_delay_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Report how concentrated late deliveries are among suppliers."""
    return delay_concentration(Feeds(spark, folder).orders())


def monthly_scorecard(orders: DataFrame) -> DataFrame:
    """Compute monthly and rolling three-month late rates per supplier, ranked by the latter."""
    valid_df = orders.filter("supplier IS NOT NULL AND order_date IS NOT NULL")
    window_3m = (
        Window.partitionBy("supplier")
        .orderBy(month_index("first_day"))
        .rangeBetween(-2, 0)
    )
    trailing_rate = F.sum("late_orders").over(window_3m) / F.sum("order_rows").over(
        window_3m
    )
    rates = order_totals(
        valid_df, "supplier", month_start("order_date").alias("first_day")
    ).select(
        "supplier",
        month_label("first_day").alias("month"),
        "order_rows",
        "late_orders",
        safe_divide("late_orders", "order_rows").alias("late_rate"),
        trailing_rate.alias("late_rate_3m"),
    )
    ranked_df = rank_descending(
        materialize(rates), ["month"], "late_rate_3m", "month_rank"
    )
    return ranked_df.select(*rates.columns, "month_rank")


@query
def supplier_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report each supplier's late delivery trend and monthly rank."""
    return monthly_scorecard(Feeds(spark, folder).orders())


def variance_percentiles(
    orders: DataFrame, anomaly_days: int = ANOMALY_DAYS
) -> DataFrame:
    """Compute exact percentiles of the delivery variance per supplier and warehouse.

    Uses a histogram, so the windows process one row per distinct variance rather than per order.
    """
    route_keys = ("supplier", "warehouse")
    route_window = Window.partitionBy(*route_keys)
    percentiles = [
        F.expr(
            f"min(IF(100 * through >= {p} * total, delivery_variance, NULL)) AS p{p}"
        )
        for p in PERCENTILES
    ]
    return (
        orders.dropna(subset=[*route_keys, "delivery_variance"])
        .groupBy(*route_keys, "delivery_variance")
        .agg(F.expr("count(*) AS orders"))
        .withColumn(
            "through", F.sum("orders").over(route_window.orderBy("delivery_variance"))
        )
        .withColumn("total", F.sum("orders").over(route_window))
        .groupBy(*route_keys)
        .agg(
            F.expr("sum(orders) AS order_rows"),
            *percentiles,
            F.expr("max(delivery_variance) AS max_variance"),
            F.expr(
                f"sum(IF(delivery_variance > {anomaly_days:d}, orders, 0)) AS anomaly_rows"
            ),
        )
    )


@query
def delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report median and tail delays for each supplier-to-warehouse route."""
    return variance_percentiles(Feeds(spark, folder).orders())


def lateness_by_stock(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute late delivery metrics by category and the product's stock state as of the order date.

    Orders are pre-aggregated per product and day before the as-of join to the snapshots.
    """
    measures = ("order_rows", "late_orders", "variance_days", "timed_orders")
    keys = ("product_id", "order_date", "category")
    daily_totals = order_totals(orders, *keys).select(*keys, *measures)
    stock_df = snapshots.withColumn("is_below", F.expr("stock_on_hand < reorder_level"))
    stock_state = """
        CASE is_below WHEN true THEN 'below' WHEN false THEN 'sufficient' ELSE 'unknown' END"""
    return (
        as_of_join(
            daily_totals,
            stock_df,
            "product_id",
            "order_date",
            "snapshot_date",
            ["is_below"],
        )
        .groupBy("category", F.expr(stock_state).alias("stock_state"))
        .agg(*sum_columns(*measures))
        .select(
            "category",
            "stock_state",
            "order_rows",
            "late_orders",
            safe_divide("late_orders", "order_rows").alias("late_rate"),
            safe_divide("variance_days", "timed_orders").alias("avg_variance"),
        )
    )


@query
def lateness_by_stock_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compare delivery delays by stock state at the time of the order."""
    feeds = Feeds(spark, folder)
    return lateness_by_stock(feeds.orders(), feeds.snapshots())
