"""Buyer cohort retention analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockledger.functions.amounts import money_sum
from dockledger.functions.dates import month_label, month_start
from dockledger.operators.orders import (
    enrich_orders,
    deduplicate_usable_orders,
    parse_orders,
)
from dockledger.registry import query
from dockledger.sources.feeds import Feeds


def cohort_retention(raw_orders: DataFrame) -> DataFrame:
    """Compute monthly buyer retention by first-order month and whether that order was late.

    Takes raw rows so the placeholder email added during cleaning is not counted as a buyer. Orders
    are pre-aggregated per buyer and month, so the number of months bounds both window sizes.
    """
    buyer_orders = deduplicate_usable_orders(parse_orders(raw_orders)).withColumn(
        "buyer", F.expr("nullif(lower(trim(contact_email)), '')")
    )
    cohort_keys = ("cohort_month", "first_order_late")
    return (
        enrich_orders(buyer_orders.dropna(subset=["buyer", "order_date"]))
        .groupBy("buyer", month_start("order_date").alias("month"))
        .agg(
            F.expr("min(struct(order_date, row_id, is_late)) AS earliest"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn(
            "first",
            F.min(F.struct("month", "earliest")).over(Window.partitionBy("buyer")),
        )
        .groupBy(
            month_label("first.month").alias("cohort_month"),
            F.expr("first.earliest.is_late AS first_order_late"),
            F.expr("int(months_between(month, first.month)) AS months_since"),
        )
        .agg(
            F.expr("count(*) AS active_buyers"),
            money_sum("revenue").alias("total_revenue"),
        )
        .withColumn(
            "cohort_buyers",
            F.max("active_buyers").over(Window.partitionBy(*cohort_keys)),
        )
        .selectExpr(
            *cohort_keys,
            "months_since",
            "cohort_buyers",
            "active_buyers",
            "active_buyers / cohort_buyers AS retention_rate",
            "total_revenue",
        )
    )


@query
def buyer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compare buyer retention and revenue after late and on-time first deliveries."""
    return cohort_retention(Feeds(spark, folder).read("raw_orders"))
