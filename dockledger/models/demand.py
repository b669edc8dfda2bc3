"""Monthly demand forecasting per product.

A forecast is the product's current level times a seasonal uplift. The level is an exponentially
weighted mean of recent months. The uplift is the ratio of subsequent demand to the level in earlier
years. The less history a product has, the more its uplift is shrunk towards that of all products.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockledger.functions.amounts import measure_sum
from dockledger.functions.dates import month_label, month_index
from dockledger.operators.orders import regular_demand
from dockledger.operators.totals import grand_totals
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.scratch import materialize

FIRST_MONTH = date(2024, 10, 1)
HORIZON_MONTHS = 3

# Lookback window and monthly decay factor for the level.
_LEVEL_MONTHS = 6
_DECAY = 0.6

# Prior strength: the pooled uplift has the same weight as this many of a product's own orders.
_PRIOR_ORDERS = 20


def _demand_history(demand: DataFrame, first_month: date, horizon: int) -> DataFrame:
    """Compute each product's current and prior-year levels, and the demand that followed them.

    Products with no demand before ``first_month`` are excluded. ``ahead`` is the month offset from
    ``first_month``, so past months are negative.
    """
    month_offset = month_index("order_date") - month_index(f"DATE '{first_month}'")
    monthly_demand = (
        demand.groupBy("product_id", month_offset.alias("ahead"))
        .agg(measure_sum("quantity").alias("units"), F.expr("count(*) AS orders"))
        .withColumn("debut", F.min("ahead").over(Window.partitionBy("product_id")))
        .filter("debut < 0")
    )
    # A month's lag is counted back from the next anniversary of the first forecast month. Weights
    # are normalised to sum to 1 over the months since the product's first demand.
    lag = "pmod(-1 - ahead, 12)"
    window_size = f"least(ahead + {lag} + 1 - debut, {_LEVEL_MONTHS})"
    weight = (
        f"pow({_DECAY}, {lag}) * (1 - {_DECAY}) / (1 - pow({_DECAY}, {window_size}))"
    )
    weighted_units = f"IF({lag} < {_LEVEL_MONTHS}, units * {weight}, 0)"
    horizon_aggs = []
    for step in range(horizon):
        has_baseline = (
            f"ahead < 0 AND pmod(ahead, 12) = {step} AND debut < ahead - {step}"
        )
        horizon_aggs.append(
            F.expr(f"sum(IF({has_baseline}, units, 0)) AS followed_{step}")
        )
        horizon_aggs.append(
            F.expr(f"sum(IF(ahead = {step}, units, 0)) AS actual_{step}")
        )
    return monthly_demand.groupBy("product_id").agg(
        F.expr(f"sum(IF(ahead BETWEEN -12 AND -1, {weighted_units}, 0)) AS level"),
        F.expr(f"sum(IF(ahead < -12, {weighted_units}, 0)) AS earlier_levels"),
        F.expr("sum(IF(ahead < 0, units, 0)) AS past_units"),
        F.expr("sum(IF(ahead < 0, orders, 0)) AS past_orders"),
        *horizon_aggs,
    )


def forecast_demand(
    orders: DataFrame, first_month: date = FIRST_MONTH, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return monthly ``forecast_units`` and ``actual_units`` per product, for up to 12 months."""
    if not 1 <= horizon <= 12:
        raise ValueError("the horizon must be 1 to 12 months")
    history = materialize(_demand_history(regular_demand(orders), first_month, horizon))
    seasonal_cols = [f"followed_{step}" for step in range(horizon)]
    pooled = grand_totals(
        history, "earlier_levels", "past_units", "past_orders", *seasonal_cols
    )
    stack_args = ", ".join(
        f"{step}, actual_{step}, followed_{step}, pooled.followed_{step}"
        for step in range(horizon)
    )
    unpivot_expr = f"stack({horizon}, {stack_args}) AS (step, actual_units, followed, all_followed)"
    prior = f"{_PRIOR_ORDERS} * pooled.past_units / pooled.past_orders"
    pooled_uplift = f"(all_followed + {prior}) / (pooled.earlier_levels + {prior})"
    uplift = f"(followed + {prior} * {pooled_uplift}) / (earlier_levels + {prior})"
    return (
        history.withColumn("pooled", pooled)
        .selectExpr("*", unpivot_expr)
        .select(
            "product_id",
            month_label(f"add_months(DATE '{first_month}', step)").alias("month"),
            "actual_units",
            F.expr(f"level * {uplift} AS forecast_units"),
        )
    )


@query
def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each product's monthly demand forecast for Q4 2024."""
    return forecast_demand(Feeds(spark, folder).orders())
