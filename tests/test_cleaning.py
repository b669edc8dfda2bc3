"""Tests for the cleaning rules and standard reports against hand-computed results."""

from datetime import date

import pytest

from dockledger.operators.inventory import clean_inventory
from dockledger.operators.orders import PLACEHOLDER_EMAIL, clean_orders, parse_orders
from dockledger.plans import kpis, quality, quantities, reports
from dockledger.schemas import InputError
from tests.support import feed, in_order, collect_rows

COLUMNS = (
    "order_id category quantity unit_price discount order_date actual_delivery_days status "
    "contact_email"
).split()

# Synthetic rows with deliberate data quality issues. promised_delivery_days is 5 for each.
DIRTY_ROWS = [
    (
        "O1",
        "A",
        "10",
        "10.00",
        "0.05",
        "2024-01-05",
        "7",
        "  delivered ",
        "a@example.com",
    ),
    ("O2", "A", "bad", "10.00", "0", "2024-01-06", "5", "Pending", None),
    ("O2", "A", "4", "2.50", None, "2024-02-06", "5", "in-transit", "NA"),
    ("O1", "B", "99", "1.00", "0", "2024-01-07", "5", "Pending", "b@example.com"),
    ("O3", "A", "1", "5d", "0", "2024-02-07", "6", "Pending", "b@example.com"),
    ("O4", None, "1", "1.125", "0", "2024-04-01", None, "can't ship", "c@example.com"),
    ("O5", "B", "2", "3.00", "0.10", None, "13", "DELAYED", "null"),
    (None, "B", "1", "1.00", "0", "2024-04-02", "4", "Pending", "d@example.com"),
    ("", "B", "1", "2.00", "0", "2024-04-03", "4", "Pending", "e@example.com"),
    ("O6", "B", " 7 ", "2.00", "x", "2024-04-04", "4", "pending", ""),
]


@pytest.fixture
def raw(spark):
    return feed(
        spark,
        "raw_orders",
        [dict(zip(COLUMNS, row, strict=True)) for row in DIRTY_ROWS],
    )


def make_clean_orders(spark, rows):
    return clean_orders(feed(spark, "raw_orders", rows))


def test_drops_invalid_rows_before_deduplication(raw):
    columns = "row_id revenue delivery_variance is_late on_time_flag order_yearmonth status".split()
    assert collect_rows(clean_orders(raw).orderBy("row_id"), *columns) == [
        (1, 95.0, 2, 1, 0, "2024-01", "Delivered"),
        (3, 10.0, 0, 0, 1, "2024-02", "In-Transit"),
        (6, 1.12, None, 0, 1, "2024-04", "Can'T Ship"),
        (7, 5.4, 8, 1, 0, "NaT", "Delayed"),
        (8, 1.0, -1, 0, 1, "2024-04", "Pending"),
        (10, 14.0, -1, 0, 1, "2024-04", "Pending"),
    ]


def test_fills_nulls_and_derives_calendar_columns(raw):
    columns = "discount contact_email order_year order_month order_quarter order_month_name".split()
    assert collect_rows(
        clean_orders(raw).filter("row_id IN (7, 10)").orderBy("row_id"), *columns
    ) == [
        (0.1, PLACEHOLDER_EMAIL, None, None, None, None),
        (0.0, PLACEHOLDER_EMAIL, 2024, 4, 2, "Apr"),
    ]


def test_null_profile_counts_nulls_before_cleaning(raw):
    assert dict(collect_rows(quality.null_profile(parse_orders(raw)))) == {
        "order_id": 2,
        "category": 1,
        "quantity": 1,
        "unit_price": 1,
        "order_date": 1,
        "actual_delivery_days": 1,
        "contact_email": 4,
    }


def test_rejected_rows_preserve_raw_values_and_reference_kept_row(raw):
    rejected = quality.rejected_rows(raw)
    assert in_order(
        collect_rows(rejected, "row_id", "quantity", "reason", "kept_row_id")
    ) == [
        (2, "bad", "bad_quantity", 3),
        (4, "99", "duplicate", 1),
        (5, "1", "bad_unit_price", None),
        (9, "1", "duplicate", 8),
    ]


def test_exports_drop_null_group_keys_and_reports_keep_them(raw):
    orders = clean_orders(raw)
    columns = ("category", "total_revenue", "total_orders")
    non_null_groups = [("A", 105.0, 2), ("B", 20.4, 2)]
    assert collect_rows(kpis.category_performance(orders), *columns) == non_null_groups
    assert collect_rows(reports.category_summary(orders), *columns) == [
        *non_null_groups,
        (None, 1.12, 1),
    ]


def test_exports_and_reports_round_ties_differently(spark):
    orders = make_clean_orders(spark, [{"unit_price": "10"}, {"unit_price": "10.25"}])
    assert kpis.monthly_revenue(orders).first().avg_order_value == 10.12
    assert reports.monthly_revenue(orders).first().avg_order_value == 10.13


def test_error_lists_missing_columns(raw):
    with pytest.raises(InputError, match="discount, status"):
        clean_orders(raw.drop("discount").withColumnRenamed("status", "STATUS"))


@pytest.mark.parametrize(
    ("values", "flagged"),
    [
        ([10] * 11 + [1000], [1000]),
        ([10] * 11 + [-1000], []),
        ([0.1] * 30, []),
        ([5], []),
    ],
)
def test_only_high_quantities_are_outliers(spark, values, flagged):
    orders = make_clean_orders(spark, [{"quantity": value} for value in values])
    assert [
        row.quantity for row in orders.filter("is_quantity_outlier = 1").collect()
    ] == flagged


def test_masked_outlier_is_flagged_in_second_iteration(spark):
    orders = make_clean_orders(
        spark, [{"quantity": value} for value in [1, 2] * 20 + [100, 10**12]]
    )
    outliers = quantities.iterative_outliers(orders)
    assert sorted(collect_rows(outliers, "flag_round", "quantity")) == [
        (1, 1e12),
        (2, 100.0),
    ]


def test_growth_percentage_is_rounded_to_two_decimals(spark):
    months = [
        ("2023-01-31", 553489.15),
        ("2023-02-28", 541507.75),
        ("2023-03-31", 519603.75),
    ]
    orders = make_clean_orders(
        spark, [{"order_date": day, "unit_price": price} for day, price in months]
    )
    assert collect_rows(reports.monthly_growth(orders), "mom_growth_pct")[1:] == [
        (-2.16,),
        (-4.05,),
    ]


def test_growth_skips_missing_months_and_is_null_after_zero_revenue(spark):
    months = [
        ("2024-01-09", 10),
        ("2024-02-09", 0),
        ("2024-04-09", -5),
        ("2024-05-09", 5),
    ]
    orders = make_clean_orders(
        spark, [{"order_date": day, "unit_price": price} for day, price in months]
    )
    assert collect_rows(reports.monthly_growth(orders)) == [
        ("2024-01", 10.0, None, None),
        ("2024-02", 0.0, 10.0, -100.0),
        ("2024-04", -5.0, 0.0, None),
        ("2024-05", 5.0, -5.0, -200.0),
    ]


def test_top_anomalies_break_ties_by_file_order(spark):
    orders = make_clean_orders(
        spark, [{"actual_delivery_days": days} for days in [12] + [15] * 25 + [16]]
    )
    order_ids = [row.order_id for row in reports.anomalies(orders, top=20).collect()]
    assert order_ids == ["O27"] + [f"O{i}" for i in range(2, 21)]


def test_sufficient_stock_is_valued_at_cost_and_not_at_risk(spark):
    units = [105, 408, 186, 415, 352, 218, 130, 322, 160, 138]
    costs = [72, 150, 21, 33, 48, 90, 7.2, 12, 180, 300]
    expected = [7560, 61200, 3906, 13695, 16896, 19620, 936, 3864, 28800, 41400]
    stock = [
        {"stock_on_hand": n, "unit_cost": cost}
        for n, cost in zip(units, costs, strict=True)
    ]
    inventory = clean_inventory(feed(spark, "raw_inventory", stock))
    assert [row.inventory_value for row in inventory.collect()] == expected
    assert reports.inventory_risk(inventory).isEmpty()


def test_only_non_null_stock_strictly_below_reorder_level_is_at_risk(spark):
    stock = [
        {"stock_on_hand": units, "unit_cost": "1.125"}
        for units in ("10", "9", None, "-1")
    ]
    inventory = clean_inventory(feed(spark, "raw_inventory", stock))
    assert collect_rows(inventory, "below_reorder") == [(0,), (1,), (0,), (1,)]
    assert collect_rows(reports.inventory_risk(inventory)) == [
        ("P1", "Tools", -1, 10, 11, -1.12, date(2024, 1, 1)),
        ("P1", "Tools", 9, 10, 1, 10.12, date(2024, 1, 1)),
    ]
