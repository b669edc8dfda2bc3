"""Approximate metrics from mergeable sketches, whose size is independent of the order count."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.dates import month_label
from dockledger.operators.orders import deduplicate_usable_orders, parse_orders
from dockledger.registry import query
from dockledger.sources.feeds import Feeds

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

FREQUENT_SHARE = 0.01


def distinct_buyers(raw_orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, with an all-time rollup as month ``all``.

    Takes raw rows so the placeholder email added during cleaning is not counted as a buyer.
    """
    buyer = F.expr("nullif(lower(trim(contact_email)), '')")
    return (
        deduplicate_usable_orders(parse_orders(raw_orders))
        .groupBy("category", month_label("order_date").alias("month"))
        .agg(
            F.expr("count(*) AS order_rows"),
            F.hll_sketch_agg(buyer, _HLL_BITS).alias("seen"),
        )
        .withColumn("month", F.expr("explode(array(month, 'all'))"))
        .groupBy("category", "month")
        .agg(
            F.expr("sum(order_rows) AS order_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(seen)) AS approx_buyers"),
        )
    )


@query
def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Report the approximate number of distinct buyers per category."""
    return distinct_buyers(Feeds(spark, folder).read("raw_orders"))


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order revenue per category and year."""
    quantiles = F.percentile_approx("revenue", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        orders.groupBy("category", "order_year")
        .agg(F.expr("count(*) AS order_rows"), quantiles.alias("q"))
        .selectExpr(
            "category",
            "order_year",
            "order_rows",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


@query
def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate median and tail order values, which a mean does not capture."""
    return order_value_quantiles(Feeds(spark, folder).orders())


def frequent_products(
    orders: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find products with at least ``min_share`` of a warehouse's orders, allowing false positives.

    The sketch's count error is under 10% of that share, so a threshold at 90% of it has no false
    negatives and includes no product below 80% of it.
    """
    threshold = 0.9 * min_share
    top_k = f"approx_top_k(product_id, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)})"
    return (
        orders.dropna(subset=["warehouse", "product_id"])
        .groupBy("warehouse")
        .agg(F.expr("count(*) AS warehouse_orders"), F.expr(f"{top_k} AS leaders"))
        .selectExpr("*", "inline(leaders) AS (product_id, approx_orders)")
        .filter(F.col("approx_orders") >= threshold * F.col("warehouse_orders"))
        .select("warehouse", "product_id", "warehouse_orders", "approx_orders")
    )


@query
def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Report the most frequently ordered products per warehouse, with approximate counts."""
    return frequent_products(Feeds(spark, folder).orders())
