"""Tests that synthetic data has the expected value ranges and is independent of parallelism."""

from datetime import date

import pytest

from dockledger.jobs.samples import (
    ORDERS_PER_PRODUCT,
    synthetic_inventory,
    synthetic_orders,
)
from dockledger.schemas import INVENTORY_FIELDS, ORDER_FIELDS
from dockledger.session import settings
from dockledger.sources.synthetic import Assortment, generate_inventory, generate_orders
from tests.support import in_order, collect_rows


def span(values):
    return values.min(), values.max()


def test_orders_match_expected_ranges_and_distributions(spark):
    orders = generate_orders(Assortment.invented(spark), 20_000).toPandas()
    assert list(orders.columns) == list(ORDER_FIELDS)
    assert orders.order_id.is_unique and span(orders.order_id) == (
        "ORD-00001",
        "ORD-20000",
    )
    assert span(orders.quantity) == (1, 100)
    assert span(orders.promised_delivery_days) == (3, 14)
    assert span(orders.actual_delivery_days - orders.promised_delivery_days) == (-2, 10)
    assert span(orders.order_date) == (date(2023, 1, 1), date(2024, 12, 31))
    dimension_columns = [
        "product_id",
        "category",
        "unit_price",
        "supplier",
        "warehouse",
    ]
    assert len(orders.groupby(dimension_columns)) == 10 * 5 * 5
    assert set(orders.discount) == {0, 0.05, 0.1, 0.15}
    masks = [
        orders.discount == 0,
        orders.status == "Delivered",
        orders.contact_email.isna(),
    ]
    assert [mask.mean() for mask in masks] == pytest.approx(
        [1 / 2, 3 / 7, 0.05], abs=0.012
    )


def test_orders_depend_on_seed_but_not_parallelism(spark):
    def generate_rows(seed, parallelism):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": parallelism}):
            return in_order(
                collect_rows(generate_orders(Assortment.invented(spark), 200, seed))
            )

    assert (
        generate_rows(1, parallelism=1)
        == generate_rows(1, parallelism=7)
        != generate_rows(2, parallelism=7)
    )


def test_inventory_matches_expected_ranges(spark):
    inventory = generate_inventory(
        Assortment.invented(spark, products=9000).catalog
    ).toPandas()
    assert list(inventory.columns) == list(INVENTORY_FIELDS)
    assert span(inventory.stock_on_hand) == (50, 500) and span(
        inventory.reorder_level
    ) == (20, 80)
    assert span(inventory.last_restocked) == (date(2024, 1, 1), date(2024, 12, 1))


def test_samples_use_reference_data_from_input_feeds(spark, awkward_folder):
    orders = synthetic_orders(spark, awkward_folder).toPandas()
    assert len(orders) == 4 * ORDERS_PER_PRODUCT
    assert set(orders.warehouse) == {"North", "South", "Idle", "Remote"}
    costs = collect_rows(
        synthetic_inventory(spark, awkward_folder), "product_id", "unit_cost"
    )
    assert dict(costs) == dict.fromkeys(orders.product_id, 6.0)
