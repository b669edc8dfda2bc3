"""Estimate the days of delay added by each supplier and warehouse, controlling for the other.

An order's delivery variance is modelled as the global mean plus a supplier effect and a warehouse
effect, fitted by ridge regression. The fit needs only the count and sum per route, where a route
is a (supplier, warehouse) pair. For every entity (supplier or warehouse) the solution satisfies::

    (orders + penalty) * effect + sum(route's orders * neighbour's effect) = excess days

The system is solved by the conjugate gradient method with a Jacobi (diagonal) preconditioner.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.operators.lookup import lookup_join
from dockledger.operators.totals import sum_columns
from dockledger.registry import query
from dockledger.sources.feeds import Feeds
from dockledger.storage.scratch import Store, materialize, scratch_tables

PENALTY = 10.0

# Maximum difference between any effect and the exact solution, in days.
TOLERANCE = 1e-8

_ENTITY_KINDS = ("supplier", "warehouse")


def delay_effects(orders: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Return ``kind``, ``name``, ``order_rows``, ``effect_days`` for each supplier and warehouse."""
    with scratch_tables(orders.sparkSession) as store:
        route_totals = store(
            orders.dropna(subset=[*_ENTITY_KINDS, "delivery_variance"])
            .groupBy(*_ENTITY_KINDS)
            .agg(
                F.expr("count(*) AS order_rows"),
                F.expr("sum(delivery_variance) AS days"),
            )
        )
        mean_delay = route_totals.selectExpr(
            "coalesce(sum(days) / sum(order_rows), 0D)"
        ).first()[0]
        routes = route_totals.withColumn(
            "excess", F.col("days") - F.col("order_rows") * mean_delay
        )
        return materialize(_solve_effects(routes, penalty, store))


def _sum_neighbour_directions(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Sum the ``direction`` of each entity's neighbours, weighted by their shared order count."""
    neighbours = entities.selectExpr("party AS partner", "direction")
    return (
        lookup_join(edges, neighbours, "partner", "inner", spread_by="party")
        .groupBy("party")
        .agg(F.expr("sum(order_rows * direction) AS from_partners"))
    )


def _solve_effects(routes: DataFrame, penalty: float, store: Store) -> DataFrame:
    supplier, warehouse = (f"concat('{kind}:', {kind})" for kind in _ENTITY_KINDS)
    edges_expr = f"stack(2, {supplier}, {warehouse}, {warehouse}, {supplier}) AS (party, partner)"
    edges = routes.selectExpr(edges_expr, "order_rows", "excess")
    entities = store(
        edges.groupBy("party")
        .agg(*sum_columns("order_rows", "excess"))
        .selectExpr(
            "party",
            "order_rows",
            "excess AS residual",
            "0D AS effect",
            "0D AS direction",
        )
    )
    effect = F.col("effect")
    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.col("order_rows") + penalty
    matvec = diagonal * direction + F.col("from_partners")
    prev_weighted_rss = math.inf
    while True:
        rss, weighted_rss = entities.agg(
            F.sum(residual**2), F.sum(residual**2 / diagonal)
        ).first()
        if math.sqrt(rss or 0) <= TOLERANCE * penalty:
            break
        next_direction = (
            residual / diagonal + weighted_rss / prev_weighted_rss * direction
        )
        entities = entities.withColumn("direction", next_direction)
        entities = store(
            entities.join(_sum_neighbour_directions(edges, entities), "party")
        )
        step_size = weighted_rss / entities.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": effect + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        entities = entities.withColumns(updates).drop("from_partners")
        prev_weighted_rss = weighted_rss
    return entities.selectExpr(
        "substring_index(party, ':', 1) AS kind",
        "substr(party, instr(party, ':') + 1) AS name",
        "order_rows",
        "effect AS effect_days",
    )


@query
def supplier_warehouse_delay_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute delivery delays to suppliers and to the warehouses they deliver to."""
    return delay_effects(Feeds(spark, folder).orders())
