"""Restate published monthly revenue after orders are inserted, updated or deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.amounts import money_sum, round_to_cents
from dockledger.operators.changes import LATEST_CHANGE, clean_changes, orders_as_changes
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.keyed import KeyedTable
from dockledger.storage.scratch import materialize, create_scratch_dir


def monthly_revenue_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of monthly order counts and revenue, excluding months with no orders."""
    ddl = "month string, orders bigint, revenue double"
    folder = f"{output}/monthly_revenue"
    return KeyedTable(spark, folder, ddl, ["month"], "orders > 0", tracks_changes=True)


def compare_monthly_totals(raw_orders: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Return monthly order counts and exact revenue before and after applying all changes.

    Deduplication leaves both inputs partitioned by ``order_id``, so the join needs no shuffle.
    """
    figures_sql = "named_struct('month', order_yearmonth, 'revenue', revenue)"
    loaded = orders_as_changes(raw_orders).selectExpr(
        "order_id", f"{figures_sql} AS loaded"
    )
    changed = LATEST_CHANGE.pick(clean_changes(raw_changes)).selectExpr(
        "order_id", f"{figures_sql} AS changed", "is_deleted"
    )
    current_sql = "IF(is_deleted, NULL, coalesce(changed, loaded))"
    totals_by_side = (
        loaded.join(changed, "order_id", "full")
        .selectExpr(
            f"stack(2, 'before', loaded, 'after', {current_sql}) AS (side, figures)"
        )
        .filter("figures IS NOT NULL")
        .groupBy("figures.month", "side")
        .agg(
            F.expr("count(*) AS orders"), money_sum("figures.revenue").alias("revenue")
        )
    )
    pivot_aggs = []
    for side in ("before", "after"):
        pivot_aggs.append(
            F.expr(f"sum(IF(side = '{side}', orders, 0)) AS orders_{side}")
        )
        pivot_aggs.append(
            F.expr(f"sum(IF(side = '{side}', revenue, 0)) AS revenue_{side}")
        )
    return totals_by_side.groupBy("month").agg(*pivot_aggs)


def restate_monthly_totals(
    table: KeyedTable, raw_orders: DataFrame, raw_changes: DataFrame
) -> DataFrame:
    """Rewrite only the months whose totals changed, and return the comparison for all months."""
    totals = materialize(compare_monthly_totals(raw_orders, raw_changes))
    baseline = totals.filter("orders_before > 0").select(
        "month", "orders_before", "revenue_before"
    )
    table.put(baseline.toDF(*table.columns), batch_id=0)

    after_sql = ("coalesce(orders_after, 0)", "coalesce(revenue_after, 0)")
    updates = (
        totals.join(table.read(), "month", "full")
        .filter(
            f"coalesce(orders, 0) != {after_sql[0]} OR coalesce(revenue, 0) != {after_sql[1]}"
        )
        .selectExpr("month", *after_sql)
    )
    if not updates.isEmpty():
        table.put(updates.toDF(*table.columns))

    return totals.selectExpr(
        "month",
        "orders_before",
        "revenue_before",
        "orders_after",
        "revenue_after",
        f"{round_to_cents('revenue_after - revenue_before')} AS revenue_change",
        "orders_after != orders_before OR revenue_after != revenue_before AS is_restated",
    )


@query
def monthly_revenue_restatement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Restate stored monthly revenue from the change log and return the difference per month."""
    feeds = Feeds(spark, folder)
    table = monthly_revenue_table(spark, output or create_scratch_dir(spark))
    return restate_monthly_totals(
        table, feeds.read("raw_orders"), feeds.read("order_changes")
    )
