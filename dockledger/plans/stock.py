"""Inventory and demand analysis for current stock and monthly snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockledger.functions.amounts import (
    measure,
    measure_sum,
    money_sum,
    zero_if_null,
    safe_divide,
)
from dockledger.operators.asof import as_of_join
from dockledger.operators.inventory import deduplicate_inventory, with_shortage_end_date
from dockledger.operators.ordered import Ordering
from dockledger.operators.orders import IS_NOT_CANCELLED, regular_demand
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.mart import Mart
from dockledger.storage.scratch import materialize

# As-of date of the current inventory.
STOCK_COUNT_DATE = date(2024, 12, 31)
COVER_DAYS = 90

# Safety stock z-score for a 95% service level.
SERVICE_FACTOR = 1.65

TRACKED_ATTRIBUTES = ("category", "reorder_level", "unit_cost")


def days_of_cover(
    orders: DataFrame, inventory: DataFrame, as_of: date = STOCK_COUNT_DATE
) -> DataFrame:
    """Compute days of cover per product from trailing 90-day demand, and flag idle stock."""
    is_recent = f"order_date > DATE '{as_of - timedelta(COVER_DAYS)}'"
    demand = (
        orders.filter(f"order_date <= DATE '{as_of}' AND {IS_NOT_CANCELLED}")
        .groupBy("product_id")
        .agg(
            measure_sum(f"IF({is_recent}, quantity, NULL)").alias("units"),
            F.expr("max(order_date) AS last_order_date"),
        )
    )
    stock_days = f"IF(stock_on_hand < 0, 0, stock_on_hand) * {COVER_DAYS}L"
    return (
        deduplicate_inventory(inventory)
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            "stock_on_hand",
            "below_reorder",
            "inventory_value",
            zero_if_null("units").alias("units_90d"),
            safe_divide(stock_days, "greatest(units, 0)").alias("days_of_cover"),
            "last_order_date",
            F.expr("(stock_on_hand > 0 AND units IS NULL) IS TRUE AS is_idle"),
        )
    )


@query
def inventory_days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Report days of cover per product to identify stockout risks and idle stock."""
    feeds = Feeds(spark, folder)
    return days_of_cover(feeds.orders(), feeds.inventory())


def allocate_stock(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Allocate each product's stock to pending orders in FIFO order, with null dates last.

    Stock is the opening balance and each order draws it down. The running total is computed in
    slices, so a high-volume product's orders are distributed across tasks to avoid skew.
    """
    opening_stock = deduplicate_inventory(inventory).filter("stock_on_hand > 0")
    pending_orders = orders.filter(
        "status = 'Pending' AND quantity > 0 AND product_id IS NOT NULL"
    )
    entries = pending_orders.selectExpr(
        "row_id", "order_id", "product_id", "order_date", "quantity", "1 AS is_order"
    ).unionByName(
        opening_stock.selectExpr(
            "product_id", "double(-stock_on_hand) AS quantity", "0 AS is_order"
        ),
        allowMissingColumns=True,
    )
    fifo = Ordering(
        ("product_id",), ("is_order", F.asc_nulls_last("order_date"), "row_id")
    )
    # Capping is safe: any quantity above the maximum possible stock exhausts it either way.
    sliced = fifo.slice(entries).withColumn(
        "units", measure(f"least(quantity, {2**31}D)")
    )
    available = "double(greatest(units - lacking, 0))"
    allocated = f"IF(lacking <= 0 AND {available} > 0, quantity, {available})"
    return (
        fifo.running_totals(sliced, queue_position="is_order", lacking="units")
        .filter("is_order = 1")
        .selectExpr(
            "row_id",
            "order_id",
            "product_id",
            "quantity",
            "queue_position",
            f"{allocated} AS allocated",
            f"quantity - {allocated} AS backordered",
        )
    )


@query
def pending_order_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Report allocated and backordered quantities per pending order, given current stock."""
    feeds = Feeds(spark, folder)
    return allocate_stock(feeds.orders(), feeds.inventory())


def days_in_year(year: int) -> int:
    """Return the number of days in ``year``."""
    return (date(year + 1, 1, 1) - date(year, 1, 1)).days


def daily_demand(orders: DataFrame, year: int = STOCK_COUNT_DATE.year) -> DataFrame:
    """Aggregate ``units`` and the sum and count of lead times by product and order date."""
    return (
        regular_demand(orders, "actual_delivery_days")
        .filter(F.col("order_date").between(date(year, 1, 1), date(year, 12, 31)))
        .withColumn(
            "lead", F.expr("IF(actual_delivery_days > 0, actual_delivery_days, NULL)")
        )
        .groupBy("product_id", "order_date")
        .agg(
            measure_sum("quantity").alias("units"),
            F.expr("sum(lead) AS lead_total"),
            F.expr("count(lead) AS deliveries"),
        )
    )


def suggested_reorder_levels(
    demand: DataFrame, inventory: DataFrame, year: int = STOCK_COUNT_DATE.year
) -> DataFrame:
    """Compute reorder levels from :func:`daily_demand` as lead-time demand plus safety stock.

    Days without demand count as 0. The standard deviation accounts for them without adding rows.
    """
    days = days_in_year(year)
    sum_of_squares = (
        f"count(*) * (var_pop(units) + pow(avg(units), 2) * (1 - count(*) / {days}))"
    )
    demand_stats = demand.groupBy("product_id").agg(
        F.expr(f"sum(units) / {days} AS daily_mean"),
        F.expr(f"sqrt({sum_of_squares} / {days - 1}) AS daily_std"),
        safe_divide("sum(lead_total)", "sum(deliveries)").alias("lead_days"),
    )
    suggested_level = (
        f"daily_mean * lead_days + {SERVICE_FACTOR}D * daily_std * sqrt(lead_days)"
    )
    return (
        deduplicate_inventory(inventory)
        .select("product_id", "reorder_level")
        .join(demand_stats, "product_id", "left")
        .fillna(0.0, ["daily_mean", "daily_std"])
        .withColumn("suggested_level", F.expr(suggested_level))
    )


@query
def reorder_level_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's reorder level with the level suggested by demand and lead times."""
    feeds = Feeds(spark, folder)
    return suggested_reorder_levels(daily_demand(feeds.orders()), feeds.inventory())


def turnover(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute sales, implied receipts and annualised turns between a product's adjacent snapshots.

    Orders are pre-aggregated by product and day before the as-of join.
    """
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    periods = snapshots.dropna(subset="stock_on_hand").select(
        "product_id",
        F.expr("snapshot_date AS period_start"),
        F.lead("snapshot_date").over(product_window).alias("period_end"),
        F.expr("stock_on_hand AS opening_stock"),
        F.lead("stock_on_hand").over(product_window).alias("closing_stock"),
        "unit_cost",
    )
    periods = materialize(periods)
    daily_sales = (
        orders.filter(
            f"{IS_NOT_CANCELLED} AND product_id IS NOT NULL AND order_date IS NOT NULL"
        )
        .groupBy("product_id", "order_date")
        .agg(measure_sum("quantity").alias("units"))
    )
    period_sales = (
        as_of_join(
            daily_sales,
            periods,
            "product_id",
            "order_date",
            "period_start",
            ["period_start"],
        )
        .groupBy("product_id", "period_start")
        .agg(measure_sum("units").alias("units_sold"))
    )
    mean_stock = "greatest((bigint(opening_stock) + closing_stock) / 2, 0)"
    turns = (
        safe_divide("units_sold", mean_stock)
        * 365
        / F.datediff("period_end", "period_start")
    )
    return (
        periods.dropna(subset="period_end")
        .join(period_sales, ["product_id", "period_start"], "left")
        .fillna({"units_sold": 0.0})
        .withColumns(
            {
                "implied_receipts": F.expr(
                    "bigint(closing_stock) - opening_stock + units_sold"
                ),
                "cost_of_goods": F.expr("units_sold * unit_cost"),
                "annual_turns": turns,
            }
        )
        .drop("unit_cost")
    )


@query
def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Report turnover per product between snapshots; negative implied receipts show shrinkage."""
    feeds = Feeds(spark, folder)
    return turnover(feeds.orders(), feeds.snapshots())


def value_trend(snapshots: DataFrame) -> DataFrame:
    """Sum units, value and shortages by date and category, without forward-filling products."""
    return (
        snapshots.groupBy("snapshot_date", "category")
        .agg(
            F.expr("count(*) AS products"),
            F.expr("coalesce(sum(stock_on_hand), 0) AS total_units"),
            money_sum("inventory_value").alias("total_value"),
            F.expr("count_if(inventory_value IS NULL) AS unvalued_products"),
            F.expr("sum(below_reorder) AS below_reorder_products"),
        )
        .withColumn("total_value", zero_if_null("total_value"))
    )


@query
def inventory_value_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report inventory units and value by category for each monthly snapshot."""
    return value_trend(Feeds(spark, folder).snapshots())


def shortage_periods(snapshots: DataFrame) -> DataFrame:
    """Group each product's consecutive snapshots below reorder level into shortage periods."""
    return (
        with_shortage_end_date(snapshots)
        .filter("below_reorder = 1")
        .groupBy("product_id", "ended_on")
        .agg(
            F.expr("min(snapshot_date) AS start_date"),
            F.expr("max(snapshot_date) AS end_date"),
            F.expr("int(count(*)) AS snapshots"),
            F.expr("max(reorder_level - stock_on_hand) AS max_shortfall"),
        )
        .select(
            "product_id",
            "start_date",
            "end_date",
            "snapshots",
            "max_shortfall",
            "ended_on",
        )
    )


@query
def below_reorder_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Report the dates, duration and maximum shortfall of each product's shortage periods."""
    return shortage_periods(Feeds(spark, folder).snapshots())


def attribute_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's tracked attributes.

    ``valid_to`` is exclusive, and null for the current version. A product has at most one snapshot
    per day, so window partition size is bounded by the number of days.
    """
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    return (
        snapshots.withColumn(
            "is_unchanged",
            attributes.eqNullSafe(F.lag(attributes).over(product_window)),
        )
        .filter("NOT is_unchanged")
        .withColumn("valid_to", F.lead("snapshot_date").over(product_window))
        .selectExpr(
            "product_id",
            "snapshot_date AS valid_from",
            "valid_to",
            *TRACKED_ATTRIBUTES,
            "valid_to IS NULL AS is_current",
        )
    )


@query
def inventory_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product's category, reorder level and unit cost."""
    history = attribute_history(Feeds(spark, folder).snapshots())
    return Mart(spark, output).replace_table("inventory_history", history)
