"""The additive measures that every order report is derived from."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.amounts import measure_sum, money_sum
from dockledger.storage.scratch import Store

# These columns are doubles and must be summed as decimals to avoid floating-point error.
_EXACT_SUMS = {"revenue": money_sum, "units": measure_sum, "discounts": measure_sum}


def _measures() -> list[Column]:
    return [
        F.expr("count(*) AS order_rows"),
        F.expr("count(order_id) AS total_orders"),
        F.expr("count_if(is_late = 1) AS late_orders"),
        F.expr("count_if(is_late = 0) AS on_time_orders"),
        F.expr("count(delivery_variance) AS timed_orders"),
        F.expr("sum(delivery_variance) AS variance_days"),
        F.expr("sum(greatest(delivery_variance, 0)) AS days_late"),
        money_sum("revenue").alias("revenue"),
        measure_sum("quantity").alias("units"),
        measure_sum("discount").alias("discounts"),
    ]


class SharedTotals:
    """The :func:`order_totals` of several low-cardinality groupings, materialized in one scan."""

    def __init__(
        self, orders: DataFrame, groupings: Iterable[tuple[str, ...]], store: Store
    ):
        grouping_sets = [list(keys) for keys in dict.fromkeys(groupings)]
        self._keys = list(dict.fromkeys(key for keys in grouping_sets for key in keys))
        totals = orders.groupingSets(grouping_sets, *self._keys).agg(
            F.grouping_id().alias("left_out"), *_measures()
        )
        # Coalesce the small result to one partition so reports can sort it without a shuffle.
        self._stored = store(totals.drop("units", "days_late")).coalesce(1)

    def by(self, *keys: str) -> DataFrame:
        """Return the totals for the grouping set given by ``keys``."""
        grouping_id = int("".join("0" if key in keys else "1" for key in self._keys), 2)
        return self._stored.filter(f"left_out = {grouping_id}")


Orders = DataFrame | SharedTotals


def order_totals(orders: Orders, *keys: str | Column) -> DataFrame:
    """Aggregate cleaned orders by key. Spark computes only the measures that the caller selects.

    ``order_rows`` counts every order, ``total_orders`` those with an ID and ``timed_orders`` those
    with a known delivery variance. ``revenue`` (aliased as ``total_revenue``), ``units`` and
    ``discounts`` are exact sums. Partial aggregation runs before the shuffle, so skewed keys are
    not a bottleneck.
    """
    is_shared = isinstance(orders, SharedTotals)
    totals = orders.by(*keys) if is_shared else orders.groupBy(*keys).agg(*_measures())
    return totals.selectExpr("*", "revenue AS total_revenue")


def sum_columns(*columns: str) -> list[Column]:
    """Return sum expressions that re-aggregate existing totals, preserving their column names."""
    return [_EXACT_SUMS.get(name, F.sum)(name).alias(name) for name in columns]


def grand_totals(df: DataFrame, *columns: str) -> Column:
    """Return a scalar subquery with a struct of the sums of ``columns`` over all of ``df``."""
    return df.agg(*sum_columns(*columns)).select(F.struct(*columns)).scalar()
