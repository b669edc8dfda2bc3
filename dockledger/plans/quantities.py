"""Outlier detection for order quantities more than three standard deviations above the mean."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.operators.lookup import lookup_join
from dockledger.operators.outliers import DEVIATIONS, upper_limits
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.scratch import materialize

_ORDER_COLUMNS = ("row_id", "order_id", "product_id", "quantity")


def overall_outliers(orders: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Return quantity outliers across all orders, with the global mean and standard deviation."""
    df = materialize(orders.select(*_ORDER_COLUMNS))
    limits = upper_limits(df, "quantity", deviations=deviations)
    return (
        df.withColumn(
            "norm", limits.select(F.struct("mean", "std", "upper_limit")).scalar()
        )
        .filter("quantity > norm.upper_limit")
        .selectExpr(
            *_ORDER_COLUMNS, "norm.mean AS mean_quantity", "norm.std AS std_quantity"
        )
    )


@query
def quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders whose quantity exceeds the global outlier threshold."""
    return overall_outliers(Feeds(spark, folder).orders())


def outliers_by_product(orders: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Return quantity outliers within each product.

    Statistics are aggregated and joined back to avoid skew: a window would send all orders for a
    high-volume product to one task.
    """
    df = materialize(orders.filter("product_id IS NOT NULL").select(*_ORDER_COLUMNS))
    limits = upper_limits(df, "quantity", "product_id", deviations=deviations)
    return (
        lookup_join(
            df,
            materialize(limits.filter("largest > upper_limit")),
            "product_id",
            "inner",
        )
        .filter("quantity > upper_limit")
        .selectExpr(
            *_ORDER_COLUMNS,
            "observations AS product_orders",
            "mean AS mean_quantity",
            "std AS std_quantity",
        )
    )


@query
def product_quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders whose quantity exceeds their product's outlier threshold."""
    return outliers_by_product(Feeds(spark, folder).orders())


def _iterative_thresholds(histogram: DataFrame, deviations: float) -> list[float]:
    """Return the threshold of each iteration that flags at least one outlier.

    Each iteration runs one small aggregation. Moments are computed about the minimum quantity,
    which is never removed, to avoid catastrophic cancellation in the variance.
    """
    min_quantity = histogram.agg(F.min("quantity")).first()[0] or 0.0
    shifted_quantity = F.col("quantity") - min_quantity
    agg_exprs = (
        F.sum("count"),
        F.sum(shifted_quantity * F.col("count")),
        F.sum(shifted_quantity * shifted_quantity * F.col("count")),
        F.max("quantity"),
    )
    thresholds: list[float] = []
    inliers = histogram
    while True:
        count, total, sum_squares, max_quantity = inliers.agg(*agg_exprs).first()
        if not count or max_quantity == min_quantity:
            return thresholds
        variance = max(sum_squares - total * total / count, 0.0) / (count - 1)
        threshold = min_quantity + total / count + deviations * math.sqrt(variance)
        if not max_quantity > threshold:
            return thresholds
        thresholds.append(threshold)
        inliers = histogram.filter(F.col("quantity") <= threshold)


def iterative_outliers(orders: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Apply upper sigma clipping until convergence and return each outlier with its iteration.

    Iterations scan only the quantity histogram, not the orders.
    """
    df = materialize(orders.select("row_id", "order_id", "quantity"))
    threshold_values = _iterative_thresholds(
        materialize(df.groupBy("quantity").count()), deviations
    )
    thresholds = F.lit(threshold_values).cast("array<double>")
    rounds_passed = F.size(
        F.filter(thresholds, lambda threshold: F.col("quantity") <= threshold)
    )
    return (
        df.filter(F.col("quantity") > min(threshold_values, default=math.inf))
        .withColumn("flag_round", rounds_passed + 1)
        .withColumn("threshold", F.element_at(thresholds, F.col("flag_round")))
    )


@query
def quantity_outliers_iterated(spark: SparkSession, folder: str) -> DataFrame:
    """Report quantity outliers, including those masked by more extreme values."""
    return iterative_outliers(Feeds(spark, folder).orders())
