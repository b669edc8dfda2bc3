"""Backtest reorder levels by simulating inventory against a year of actual demand.

Each product's simulation is sequential, but products are independent. Spark collects at most 366
days of demand per product, and a task simulates a whole batch of products in one vectorized pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.plans.stock import (
    STOCK_COUNT_DATE,
    daily_demand,
    days_in_year,
    suggested_reorder_levels,
)
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.scratch import materialize

# Track stock in millionths of a unit, which doubles add exactly, so rounding cannot affect ties.
_UNIT_SCALE = 1e6

_RESULT_SCHEMA = (
    "product_id string, policy string, level bigint, demand_units double, lost_units double, "
    "fill_rate double, stockout_days int, replenishments int, avg_stock double"
)


def backtest_levels(
    orders: DataFrame, inventory: DataFrame, year: int = STOCK_COUNT_DATE.year
) -> DataFrame:
    """Simulate lost sales and stock per product at its ``current`` and ``suggested`` reorder levels.

    Opening stock is twice the reorder level. Each day, due replenishments arrive and demand is
    filled from available stock. If the inventory position (on hand plus on order) falls below the
    level, an order restores it to twice the level, arriving after the product's mean lead time.
    """
    num_days = days_in_year(year)

    def simulate_inventory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = np.arange(len(batch))
            level = batch["level"].to_numpy() * _UNIT_SCALE
            lead_days = batch["lead"].to_numpy()
            day_indices, units = (
                field.to_numpy() for field in batch["demand"].flatten().flatten()
            )
            scaled_units = np.rint(units * _UNIT_SCALE)
            demand = np.zeros((num_days, len(batch)))
            demand[
                day_indices, np.repeat(row_indices, batch["demand"].value_lengths())
            ] = np.where(
                scaled_units / _UNIT_SCALE == units, scaled_units, units * _UNIT_SCALE
            )
            arrivals = np.zeros((num_days + 1, len(batch)))
            stock, position = 2 * level, 2 * level
            lost_sales, stockouts, replenishments, stock_sum = np.zeros((4, len(batch)))
            for day, day_demand in enumerate(demand):
                fulfilled = np.minimum(stock + arrivals[day], day_demand)
                stock = stock + arrivals[day] - fulfilled
                position = position - fulfilled
                needs_reorder = position < level
                arrivals[
                    np.minimum(day + lead_days, num_days), row_indices
                ] += needs_reorder * (2 * level - position)
                position = np.where(needs_reorder, 2 * level, position)
                lost_sales += day_demand - fulfilled
                stockouts += day_demand > fulfilled
                replenishments += needs_reorder
                stock_sum += stock
            total_demand = demand.sum(axis=0)
            metrics = {
                "demand_units": total_demand / _UNIT_SCALE,
                "lost_units": lost_sales / _UNIT_SCALE,
                "fill_rate": (total_demand - lost_sales) / total_demand,
                "stockout_days": stockouts.astype(np.int32),
                "replenishments": replenishments.astype(np.int32),
                "avg_stock": stock_sum / _UNIT_SCALE / num_days,
            }
            passthrough_cols = {
                name: batch[name] for name in ("product_id", "policy", "level")
            }
            yield pa.record_batch(passthrough_cols | metrics)

    demand_by_day = materialize(daily_demand(orders, year))
    demand_series = demand_by_day.groupBy("product_id").agg(
        F.expr(
            "collect_list(struct(dayofyear(order_date) - 1 AS day, units)) AS demand"
        )
    )
    policies_expr = (
        "stack(2, 'current', bigint(reorder_level), 'suggested', ceil(suggested_level))"
    )
    return (
        suggested_reorder_levels(demand_by_day, inventory, year)
        .dropna(subset="lead_days")
        .join(demand_series, "product_id")
        .selectExpr(
            "product_id",
            f"{policies_expr} AS (policy, level)",
            "ceil(lead_days) AS lead",
            "demand",
        )
        .filter("level > 0")
        .mapInArrow(simulate_inventory, _RESULT_SCHEMA)
    )


@query
def reorder_policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare lost sales and average stock under the current and suggested reorder levels."""
    feeds = Feeds(spark, folder)
    return backtest_levels(feeds.orders(), feeds.inventory())
