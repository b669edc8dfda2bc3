"""Test the models against exact solutions, holdout orders and synthetic cases."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockledger.crosscheck import get_sql_statements, with_cleaned_feeds
from dockledger.models import (
    anomalies,
    delay_effects,
    delivery,
    demand,
    replenishment,
    segments,
)
from dockledger.operators.orders import kept_orders
from dockledger.operators.tally import ObservedMetrics
from dockledger.sources.feeds import Feeds
from tests.support import assert_same_rows, feed, collect_rows, run_duckdb

FROM_TIMED_ORDERS = "FROM kept_orders WHERE delivery_variance IS NOT NULL"
DEMAND_SQL = """
    SELECT product_id, order_yearmonth AS month, sum(quantity) AS units FROM kept_orders
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0
      AND is_quantity_outlier = 0 AND status IS DISTINCT FROM 'Cancelled'
    GROUP BY ALL"""


@pytest.fixture(params=["realistic_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_query(query, folder):
    return run_duckdb(with_cleaned_feeds(query), folder).to_pandas()


def make_clean_orders(spark, rows):
    return kept_orders(feed(spark, "raw_orders", rows))


def assert_ridge_solution(result, folder):
    orders = run_reference_query(
        f"{FROM_TIMED_ORDERS} AND supplier IS NOT NULL AND warehouse IS NOT NULL",
        folder,
    )
    design = pd.get_dummies(
        orders[["supplier", "warehouse"]], prefix_sep=":", dtype=float
    )
    target = orders.delivery_variance - orders.delivery_variance.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ target
    )
    actual = {f"{kind}:{name}": rest for kind, name, *rest in result.collect()}
    assert actual == {
        feature: [design[feature].sum(), pytest.approx(effect, abs=1e-7)]
        for feature, effect in zip(design.columns, effects, strict=True)
    }


def test_delay_effects_match_ridge_solution(spark, folder):
    assert_ridge_solution(
        delay_effects.supplier_warehouse_delay_effects(spark, folder), folder
    )


def test_late_probabilities_outperform_base_rate(spark, realistic_folder):
    train = run_reference_query(
        f"{FROM_TIMED_ORDERS} AND order_date < '2024-07-01'", realistic_folder
    )
    holdout = run_reference_query(
        f"{FROM_TIMED_ORDERS} AND order_date >= '2024-07-01'", realistic_folder
    )
    result = delivery.late_delivery_model(spark, realistic_folder).toPandas()
    assert sorted(result.row_id) == sorted(holdout.row_id)
    brier_score = ((result.late_probability - result.is_late) ** 2).mean()
    assert brier_score < 0.8 * ((train.is_late.mean() - result.is_late) ** 2).mean()


def test_predicted_days_outperform_baseline_and_safe_days_are_calibrated(
    spark, realistic_folder
):
    train = run_reference_query(
        f"{FROM_TIMED_ORDERS} AND order_date < '2024-07-01'", realistic_folder
    )
    result = delivery.delivery_days_model(spark, realistic_folder).toPandas()
    actual = result.actual_delivery_days
    baseline = result.promised_delivery_days + train.delivery_variance.median()
    assert (result.predicted_days - actual).abs().mean() < 0.85 * (
        baseline - actual
    ).abs().mean()
    assert 0.85 <= (actual <= result.safe_days).mean() <= 0.97


def test_predictions_are_in_range_and_have_no_target_leakage(spark, awkward_folder):
    orders = Feeds(spark, awkward_folder).orders()
    outcome_cols = ("actual_delivery_days", "delivery_variance", "is_late", "status")
    is_train = F.col("order_date") < delivery.CUTOFF
    masked_orders = orders.withColumns(
        {name: F.when(is_train, F.col(name)) for name in outcome_cols}
    )

    def predict(df):
        late = delivery.predict_late_probabilities(df).select(
            "row_id", "late_probability"
        )
        days = delivery.predict_delivery_days(df).select(
            "row_id", "predicted_days", "safe_days"
        )
        return late.join(days, "row_id").toPandas().set_index("row_id").sort_index()

    result = predict(orders)
    assert (
        result.late_probability.between(0, 1).all()
        and np.isfinite(result.safe_days).all()
    )
    assert result.predicted_days.between(0, result.safe_days).all()
    pd.testing.assert_frame_equal(result, predict(masked_orders), rtol=1e-9)


@pytest.mark.parametrize(
    ("history", "probability", "days"),
    [([], 0.5, 5.0), ([8], 1.0, 8.0), ([4, 4], 0.0, 4.0)],
)
def test_delivery_models_handle_little_or_no_training_data(
    spark, history, probability, days
):
    new_order = {
        "order_date": "2024-07-01",
        "supplier": "never seen",
        "warehouse": None,
    }
    orders = make_clean_orders(
        spark,
        [{"actual_delivery_days": duration} for duration in history] + [new_order],
    )
    assert (
        delivery.predict_late_probabilities(orders).first().late_probability
        == probability
    )
    assert delivery.predict_delivery_days(
        orders
    ).first().predicted_days == pytest.approx(days)


def test_forecasts_three_months_for_every_product_with_demand_history(spark, folder):
    monthly_demand = run_reference_query(DEMAND_SQL, folder)
    units = monthly_demand.set_index(["product_id", "month"]).units
    expected = [
        (product, month, float(units.get((product, month), 0)))
        for product in set(monthly_demand[monthly_demand.month < "2024-10"].product_id)
        for month in ("2024-10", "2024-11", "2024-12")
    ]
    actual = collect_rows(demand.demand_forecast(spark, folder))
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] < np.inf for row in actual)


def test_forecast_outperforms_last_month_baseline(spark, realistic_folder):
    monthly_demand = run_reference_query(DEMAND_SQL, realistic_folder)
    september_units = (
        monthly_demand[monthly_demand.month == "2024-09"].set_index("product_id").units
    )
    result = demand.demand_forecast(spark, realistic_folder).toPandas()
    baseline = result.product_id.map(september_units).fillna(0)
    actual = result.actual_units
    assert (result.forecast_units - actual).abs().sum() < (
        baseline - actual
    ).abs().sum()
    assert result.forecast_units.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_forecast_learns_product_seasonality_without_lookahead(spark):
    def make_sales(product, peak):
        return [
            {"product_id": product, "order_date": f"{year}-{month}-5", "quantity": 10}
            for year in (2022, 2023, 2024)
            for month in range(1, 13)
            for _ in range(
                1 if (year, month) >= (2024, 10) else peak if month == 11 else 100
            )
        ]

    result = demand.forecast_demand(
        make_clean_orders(spark, make_sales("sledges", 300) + make_sales("soap", 100))
    )
    units = {
        (row.product_id, row.month): row.forecast_units for row in result.collect()
    }
    assert units.pop(("sledges", "2024-11")) == pytest.approx(3000, rel=0.1)
    assert list(units.values()) == pytest.approx([1000] * 5, rel=0.1)


def test_segments_are_compact_and_assign_products_to_nearest_centroid(spark, folder):
    result = segments.product_segments(spark, folder).toPandas()
    features_sql = """
        SELECT product_id, count(*), sum(cents) / 100, avg(discount), avg(is_late) FROM kept_orders
        WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 5"""
    assert_same_rows(
        result.drop(columns="segment").values,
        run_reference_query(features_sql, folder).values,
    )

    log_features = [np.log(result.order_rows), np.log1p(result.total_revenue.clip(0))]
    points = np.column_stack([*log_features, result.avg_discount, result.late_rate])
    points = (points - points.mean(0)) / points.std(0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [points[result.segment == segment].mean(0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == result.segment).mean() >= 0.9
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "prices", [[1] * 40 + [1.01, 1.02, 1.03, 10**6], [1, 1, 2], [3] * 6, [1]]
)
def test_segment_count_matches_distinct_feature_vectors(spark, prices):
    rows = [
        {"product_id": i, "unit_price": price} for i, price in enumerate(prices)
    ] * 5
    result = segments.segment_products(make_clean_orders(spark, rows)).collect()
    assert {row.segment for row in result} == set(range(len(set(prices))))


def test_injected_anomalies_are_flagged_with_correct_signal(spark):
    rng = np.random.default_rng(2)
    inliers = [
        {
            "product_id": product,
            "unit_price": price,
            "quantity": scale * int(rng.integers(8, 13)),
            "supplier": supplier,
            "actual_delivery_days": days + int(rng.integers(-1, 2)),
            "discount": rng.choice(["0", "0.05", "0.1"]),
        }
        for product, price, scale in (("nails", 0.5, 10), ("lathes", 900, 1))
        for supplier, days in (("Quick", 5), ("Slow", 20))
        for _ in range(100)
    ]
    base_order = {
        "product_id": "lathes",
        "unit_price": 900,
        "quantity": 10,
        "supplier": "Quick",
    }
    outliers = [
        {**base_order, "order_id": "quantity", "quantity": 100},
        {**base_order, "order_id": "price", "unit_price": 0.5},
        {**base_order, "order_id": "discount", "discount": 0.9},
        {**base_order, "order_id": "delivery", "actual_delivery_days": 20},
    ]
    flagged = anomalies.score_orders(
        make_clean_orders(spark, inliers + outliers)
    ).where("is_unusual")
    expected = [(order["order_id"],) * 2 for order in outliers]
    assert_same_rows(collect_rows(flagged, "order_id", "main_signal"), expected)


def test_flags_multivariate_outlier(spark):
    inliers = [
        {"quantity": units, "discount": units // 10 / 50} for units in range(1, 101)
    ] * 3
    outlier = {"order_id": "small but discounted", "quantity": 10, "discount": 0.16}
    scores = anomalies.score_orders(make_clean_orders(spark, [*inliers, outlier]))
    assert collect_rows(scores.where("is_unusual"), "order_id") == [
        (outlier["order_id"],)
    ]


def test_every_order_has_finite_anomaly_score(spark, folder):
    scores = anomalies.order_anomaly_scores(spark, folder).toPandas()
    assert sorted(scores.row_id) == sorted(
        run_reference_query("FROM kept_orders", folder).row_id
    )
    assert (
        np.isfinite(scores.anomaly_score).all() and 0 < scores.is_unusual.mean() < 0.2
    )


@pytest.mark.parametrize(
    "query",
    [
        delivery.late_delivery_model,
        delivery.delivery_days_model,
        segments.product_segments,
    ],
)
def test_models_run_in_session_with_observed_metrics(spark, awkward_folder, query):
    ObservedMetrics(rows="count(*)").on(spark.range(1)).collect()
    assert query(spark, awkward_folder).collect()


def test_anomaly_scoring_falls_back_to_broader_peer_group(spark):
    inliers = [{"quantity": 1 + i % 20} for i in range(200)]
    extreme_values = {"quantity": 999_999, "unit_price": 99_999}
    singleton_orders = [
        {"order_id": "rare", "product_id": "P2", **extreme_values},
        {"order_id": "unnamed", "product_id": None, "category": None, **extreme_values},
        {"order_id": "plain", "product_id": "P3", "quantity": 10},
    ]
    bulk_orders = [{"product_id": "bulk", "quantity": 400_000}] * 5
    scores = anomalies.score_orders(
        make_clean_orders(spark, inliers + singleton_orders + bulk_orders)
    )
    assert_same_rows(
        collect_rows(scores.where("is_unusual"), "order_id"), [("rare",), ("unnamed",)]
    )


def test_delivery_model_learns_large_consistent_supplier_delay(spark):
    train = [{"actual_delivery_days": 4 + i % 3} for i in range(3000)]
    train += [{"supplier": "Slow", "actual_delivery_days": 65}] * 25
    train += [{"actual_delivery_days": 9999}]
    holdout = [
        {"order_id": name, "supplier": name, "order_date": "2025-01-15"}
        for name in ("Acme", "Slow")
    ]
    predictions = collect_rows(
        delivery.predict_delivery_days(make_clean_orders(spark, train + holdout)),
        "order_id",
        "predicted_days",
    )
    assert dict(predictions) == pytest.approx({"Acme": 5, "Slow": 65}, abs=0.5)


def reference_backtest(daily_demand, reorder_level, lead_days):
    stock = 2 * reorder_level
    on_order = Counter()
    lost_units = 0
    stockouts = 0
    orders_placed = 0
    unit_days = 0
    for day in range(1, 367):
        stock += on_order.pop(day, 0)
        shortfall = max(daily_demand[day] - stock, 0)
        stock = stock - daily_demand[day] + shortfall
        lost_units = lost_units + shortfall
        stockouts = stockouts + (shortfall > 0)
        if stock + on_order.total() < reorder_level:
            on_order[day + lead_days] += 2 * reorder_level - stock - on_order.total()
            orders_placed += 1
        unit_days += stock
    total = daily_demand.total()
    return (
        float(total),
        float(lost_units),
        float(1 - lost_units / total),
        stockouts,
        orders_placed,
        float(unit_days / 366),
    )


def test_backtest_matches_reference_simulation(spark, folder):
    daily_sql = DEMAND_SQL.replace(
        "order_yearmonth AS month", "order_date, dayofyear(order_date) AS day"
    )
    demand_by_product = {}
    for row in run_reference_query(
        f"FROM ({daily_sql}) WHERE year(order_date) = 2024", folder
    ).itertuples():
        demand_by_product.setdefault(row.product_id, Counter())[row.day] = Fraction(
            f"{row.units:.6f}"
        )
    expected = []
    for row in run_duckdb(
        get_sql_statements()["reorder_level_review"], folder
    ).to_pylist():
        if row["lead_days"] is not None:
            product, lead_days = row["product_id"], math.ceil(row["lead_days"])
            levels = {
                "current": row["reorder_level"],
                "suggested": math.ceil(row["suggested_level"]),
            }
            expected += [
                (
                    product,
                    policy,
                    level,
                    *reference_backtest(demand_by_product[product], level, lead_days),
                )
                for policy, level in levels.items()
                if (level or 0) > 0
            ]
    assert expected
    assert_same_rows(
        collect_rows(replenishment.reorder_policy_backtest(spark, folder)), expected
    )
