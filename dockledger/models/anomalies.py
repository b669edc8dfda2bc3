"""Multivariate anomaly scoring for orders.

Each signal is compared with the median of the order's peer group: its product for quantity and
price, all orders for discount, and its supplier for delivery variance. A group with too few orders
falls back to the next broader one: the category (for products), then all orders.
The score is the Mahalanobis distance of the four deviations, so it also detects rare combinations
of individually normal values. Centres and spreads are estimated from quantiles, and correlations
from clipped values, so that outliers cannot mask themselves by distorting the estimates.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.quantiles import quantized_quantiles, quantize
from dockledger.operators.lookup import lookup_join
from dockledger.registry import query
from dockledger.session import run_concurrently
from dockledger.sources.feeds import Feeds
from dockledger.storage.scratch import materialize

# Orders at or above this Mahalanobis distance are flagged as anomalies.
ANOMALY_THRESHOLD = 6.0


class _Signal(NamedTuple):
    value: str
    # Minimum spread. Most orders are at exactly list price, and a one-cent difference is no anomaly.
    least_spread: float
    # Peer group columns, most specific first.
    circles: tuple[str, ...]

    @property
    def step(self) -> float:
        return self.least_spread / 10


_GLOBAL_PEER_GROUP = "everyone"
_PRODUCT_PEER_GROUPS = ("product_id", "category", _GLOBAL_PEER_GROUP)
_SIGNALS = {
    "quantity": _Signal(
        "signum(quantity) * sqrt(abs(quantity))", 0.5, _PRODUCT_PEER_GROUPS
    ),
    "price": _Signal(
        "signum(unit_price) * log1p(100 * abs(unit_price))", 0.05, _PRODUCT_PEER_GROUPS
    ),
    "discount": _Signal("discount", 0.02, (_GLOBAL_PEER_GROUP,)),
    "delivery": _Signal(
        "double(delivery_variance)", 1.0, ("supplier", _GLOBAL_PEER_GROUP)
    ),
}
_PEER_GROUP_COLUMNS = ("product_id", "category", "supplier")
_MIN_PEERS = 3
_CLIP_LIMIT = 3.0

# Width of the central 80 percent of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563

_OUTPUT_COLUMNS = (
    "row_id",
    "order_id",
    "product_id",
    "supplier",
    "quantity",
    "unit_price",
    "discount",
    "delivery_variance",
)


def _peer_medians(rows: DataFrame, circle: str) -> DataFrame:
    """Group by column ``circle`` and compute its signals' medians, or null if values are too few."""
    median_template = (
        f"IF(count({{0}}_signal) >= {_MIN_PEERS}, median({{0}}_signal), NULL)"
    )
    medians = [
        F.expr(median_template.format(name)).alias(f"{name}_in_{circle}")
        for name, signal in _SIGNALS.items()
        if circle in signal.circles
    ]
    return materialize(rows.dropna(subset=circle).groupBy(circle).agg(*medians))


def _with_peer_medians(rows: DataFrame) -> DataFrame:
    """Add ``<signal>_in_<peer_group>`` columns with the peer group's median, or null."""
    jobs = [
        partial(_peer_medians, rows, peer_group) for peer_group in _PEER_GROUP_COLUMNS
    ]
    with_medians = rows.withColumns(
        {f"{name}_in_{_GLOBAL_PEER_GROUP}": F.lit(0.0) for name in _SIGNALS}
    )
    for peer_group, medians in zip(
        _PEER_GROUP_COLUMNS, run_concurrently(rows.sparkSession, jobs), strict=True
    ):
        with_medians = lookup_join(with_medians, medians, peer_group)
    return with_medians


def _standardised_deviations(rows: DataFrame) -> dict[str, Column]:
    """Return each signal's deviation from the most specific peer median available, or 0 if unknown.

    Deviations are scaled by their spread at that grouping level, which is larger for broader groups.
    """
    deviations = [
        (name, signal, F.expr(f"{name}_signal - {name}_in_{peer_group}"))
        for name, signal in _SIGNALS.items()
        for peer_group in signal.circles
    ]
    quantile_exprs = (
        quantized_quantiles(deviation, [0.1, 0.5, 0.9], signal.step)
        for _, signal, deviation in deviations
    )
    z_scores = {name: [] for name in _SIGNALS}
    for (name, signal, deviation), quantiles in zip(
        deviations, rows.agg(*quantile_exprs).first(), strict=True
    ):
        p10, p50, p90 = quantiles or (0.0, 0.0, 0.0)
        z_scores[name].append(
            (deviation - p50)
            / max((p90 - p10) / _NORMAL_INTERDECILE_RANGE, signal.least_spread)
        )
    return {
        f"{name}_departure": F.coalesce(*z_scores[name], F.lit(0.0))
        for name in _SIGNALS
    }


def _mahalanobis_distance(rows: DataFrame, columns: list[str]) -> Column:
    """Return the Mahalanobis distance over ``columns``, which must already be standardised."""
    clipped = [
        f"least(greatest({name}, -{_CLIP_LIMIT}D), {_CLIP_LIMIT}D)" for name in columns
    ]
    moment_exprs = [f"coalesce(avg({x} * {y}), 0D)" for x in clipped for y in clipped]
    # A small ridge term keeps the matrix invertible with constant or perfectly correlated signals.
    moments = np.reshape(rows.selectExpr(*moment_exprs).first(), (len(columns), -1))
    moments += 0.01 * np.eye(len(columns))
    scale = np.sqrt(np.diag(moments))
    whitening = np.linalg.inv(np.linalg.cholesky(moments / np.outer(scale, scale)))
    components = [
        " + ".join(
            f"{weight!r}D * {name}"
            for weight, name in zip(weights, columns, strict=True)
        )
        for weights in whitening.tolist()
    ]
    return F.expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )


def score_orders(orders: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each order with ``anomaly_score``, its dominant ``main_signal`` and ``is_unusual``."""
    signals = (
        quantize(F.expr(signal.value), signal.step).alias(f"{name}_signal")
        for name, signal in _SIGNALS.items()
    )
    with_medians = _with_peer_medians(
        materialize(orders.select(*_OUTPUT_COLUMNS, "category", *signals))
    )
    deviations = _standardised_deviations(with_medians)
    rows = with_medians.withColumns(deviations)
    magnitudes = ", ".join(
        f"struct(abs({name}_departure), '{name}' AS signal)" for name in _SIGNALS
    )
    return rows.select(
        *_OUTPUT_COLUMNS,
        _mahalanobis_distance(rows, list(deviations)).alias("anomaly_score"),
        F.expr(f"greatest({magnitudes}).signal AS main_signal"),
    ).withColumn("is_unusual", F.col("anomaly_score") >= threshold)


@query
def order_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's combined anomaly score over quantity, price, discount and delivery."""
    return score_orders(Feeds(spark, folder).orders())
