"""Tests of query results against hand-calculated values for seven synthetic wholesale orders.

id  date        product  supplier  site   units  price  discount  revenue  days late  status
A   2024-01-10  P1       Acme      North     10     10       0.1       90          0  Delivered
B   2024-01-20  P2       Acme      North      2      5         0       10          2  Delivered
C   2024-02-05  P1       Bolt      South     15     10         0      150         10  Delivered
D   2024-02-05  P3       Acme      North      5      8       0.5       20         -1  Cancelled
E   2024-11-01  P1       Bolt      North     20     10         0      200          1  Pending
F   2024-12-01  P1       Bolt      South      3     10         0       30       null  Pending
G   null        P2       null      null      20      5         0      100          0  Pending
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import sqrt
from statistics import mean, stdev

import pytest

from dockledger.registry import all_queries
from tests.support import assert_same_rows, collect_rows, write_feeds

QUERIES = all_queries()
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))

FIELDS = (
    "order_id order_date product_id category supplier warehouse quantity unit_price discount "
    "actual_delivery_days status contact_email"
).split()
ORDERS = [
    (
        "A",
        "2024-01-10",
        "P1",
        "Tools",
        "Acme",
        "North",
        10,
        10,
        0.1,
        5,
        "Delivered",
        "x@example.com",
    ),
    (
        "B",
        "2024-01-20",
        "P2",
        "Toys",
        "Acme",
        "North",
        2,
        5,
        0,
        7,
        " delivered",
        "y@example.com",
    ),
    (
        "C",
        "2024-02-05",
        "P1",
        "Tools",
        "Bolt",
        "South",
        15,
        10,
        0,
        15,
        "Delivered",
        " X@example.com",
    ),
    ("D", "2024-02-05", "P3", "Toys", "Acme", "North", 5, 8, 0.5, 4, "Cancelled", None),
    ("E", "2024-11-01", "P1", "Tools", "Bolt", "North", 20, 10, 0, 6, "Pending", None),
    (
        "F",
        "2024-12-01",
        "P1",
        "Tools",
        "Bolt",
        "South",
        3,
        10,
        0,
        None,
        "Pending",
        None,
    ),
    ("G", None, "P2", None, None, None, 20, 5, 0, 5, "Pending", "y@example.com"),
    ("A", "2024-01-10", "P1", "Tools", "Acme", "North", 20, 10, 0.1, 5, "Lost", None),
    (
        "H",
        "2024-01-10",
        "P1",
        "Tools",
        "Acme",
        "North",
        "12 pcs",
        10,
        0,
        5,
        "Pending",
        None,
    ),
]
SNAPSHOTS = [
    ("P1", JAN, 50, 2),
    ("P1", FEB, 4, 2),
    ("P1", MAR, 6, 3),
    ("P2", JAN, 8, 2),
    ("P2", MAR, 12, 2),
]
FEEDS = {
    "raw_orders": [dict(zip(FIELDS, order, strict=True)) for order in ORDERS],
    "raw_inventory": [
        {"stock_on_hand": 21, "unit_cost": 6},
        {"product_id": "P2", "stock_on_hand": 5, "unit_cost": 4},
    ],
    "inventory_snapshots": [
        {
            "product_id": product,
            "snapshot_date": day,
            "stock_on_hand": stock,
            "unit_cost": cost,
        }
        for product, day, stock, cost in SNAPSHOTS
    ],
    "order_changes": [
        {"order_id": "E", "status": "In Transit", "changed_at": datetime(2024, 11, 2)},
        {
            "order_id": "E",
            "status": "Delivered",
            "changed_at": datetime(2024, 11, 3, 12),
        },
    ],
    "product_catalog": [
        {"product_id": "P1", "category": "Tools", "unit_price": 10.0},
        {"product_id": "P2", "category": "Toys", "unit_price": 6.0},
    ],
    "warehouse_sites": [
        {"warehouse": name, "territory": "NL", "latitude": 1.0, "longitude": 2.0}
        for name in ("North", "South")
    ],
}

P1_SPREAD = stdev([10, 15, 20, 3] + [0] * 362)
P2_SPREAD = stdev([2] + [0] * 365)

EXPECTED = {
    "kpi_cards": [(600.0, 7, 85.71, 57.1, 42.9, 2.0)],
    "anomaly_share": [(7, 1, 100 / 7, 150.0)],
    "etl_quality_counts": [(9, 1, 1, 7, 0, 2, 1)],
    "kpi_reconciliation": [
        ("kpi_monthly_revenue", 5, 7, 600.0, 0, 0.0),
        ("kpi_category_performance", 2, 6, 500.0, 1, 100.0),
        ("kpi_supplier_performance", 2, 6, 500.0, 1, 100.0),
        ("kpi_warehouse_performance", 2, 6, 500.0, 1, 100.0),
        ("kpi_order_status", 3, 7, 600.0, 0, 0.0),
    ],
    "sql_supplier_kpi": [
        ("Bolt", 3, 380.0, 5.5, 66.7),
        ("Acme", 3, 120.0, 0.33, 33.3),
        (None, 1, 100.0, 0.0, 0.0),
    ],
    "sql_warehouse_kpi": [
        ("North", 4, 320.0, 50.0, 0.5),
        ("South", 2, 180.0, 50.0, 10.0),
        (None, 1, 100.0, 100.0, 0.0),
    ],
    "sql_top_products": [
        ("P1", "Tools", 4, 48.0, 470.0),
        ("P2", None, 1, 20.0, 100.0),
        ("P3", "Toys", 1, 5.0, 20.0),
        ("P2", "Toys", 1, 2.0, 10.0),
    ],
    "sql_status_breakdown": [
        ("Pending", 3, 330.0, 110.0),
        ("Delivered", 3, 250.0, 83.33),
        ("Cancelled", 1, 20.0, 20.0),
    ],
    "sql_quarterly": [
        (None, None, 1, 100.0, 100.0),
        (2024, 1, 4, 270.0, 50.0),
        (2024, 4, 2, 230.0, 50.0),
    ],
    "unreadable_values": [("raw_orders", "quantity", "12 pcs", 1, 9)],
    "duplicate_order_conflicts": [("A", 2, 2, 1, 8, 90.0, 180.0, "Delivered", "Lost")],
    "status_spellings": [
        ("Delivered", "Delivered", True, 2),
        (" delivered", "Delivered", True, 1),
        ("Cancelled", "Cancelled", True, 1),
        ("Pending", "Pending", True, 4),
        ("Lost", "Lost", False, 1),
    ],
    "catalog_mismatches": [
        (2, "B", "P2", "Toys", 5.0, "Toys", 6.0, "price"),
        (4, "D", "P3", "Toys", 8.0, None, None, "unknown_product"),
        (7, "G", "P2", None, 5.0, "Toys", 6.0, "category"),
    ],
    "inventory_days_of_cover": [
        ("P1", 21, 0, 126.0, 23.0, 21 * 90 / 23, date(2024, 12, 1), False),
        ("P2", 5, 1, 20.0, 0.0, None, date(2024, 1, 20), True),
    ],
    "pending_order_allocation": [
        (5, "E", "P1", 20.0, 1, 20.0, 0.0),
        (6, "F", "P1", 3.0, 2, 1.0, 2.0),
        (7, "G", "P2", 20.0, 1, 5.0, 15.0),
    ],
    "reorder_level_review": [
        (
            "P1",
            10,
            48 / 366,
            P1_SPREAD,
            26 / 3,
            416 / 366 + 1.65 * P1_SPREAD * sqrt(26 / 3),
        ),
        ("P2", 10, 2 / 366, P2_SPREAD, 7.0, 14 / 366 + 1.65 * P2_SPREAD * sqrt(7)),
    ],
    "inventory_value_trend": [
        (JAN, "Tools", 2, 58, 116.0, 0, 1),
        (FEB, "Tools", 1, 4, 8.0, 0, 1),
        (MAR, "Tools", 2, 18, 42.0, 0, 1),
    ],
    "below_reorder_spells": [("P1", FEB, MAR, 2, 6, None), ("P2", JAN, JAN, 1, 2, MAR)],
    "inventory_history": [
        ("P1", JAN, MAR, "Tools", 10, 2.0, False),
        ("P1", MAR, None, "Tools", 10, 3.0, True),
        ("P2", JAN, None, "Tools", 10, 2.0, True),
    ],
    "inventory_turnover": [
        ("P1", JAN, FEB, 50, 4, 10.0, -36.0, 20.0, 10 / 27 * 365 / 31),
        ("P1", FEB, MAR, 4, 6, 15.0, 17.0, 30.0, 15 / 5 * 365 / 29),
        ("P2", JAN, MAR, 8, 12, 2.0, 6.0, 4.0, 2 / 10 * 365 / 60),
    ],
    "buyer_cohort_retention": [
        ("2024-01", 0, 0, 1, 1, 1.0, 90.0),
        ("2024-01", 0, 1, 1, 1, 1.0, 150.0),
        ("2024-01", 1, 0, 1, 1, 1.0, 10.0),
    ],
    "category_discount_position": [
        ("Tools", 470.0, 1, 470 / 600, 0.025, 0.6 / 7, 10.0),
        (None, 100.0, 2, 100 / 600, 0.0, 0.6 / 7, 0.0),
        ("Toys", 30.0, 3, 30 / 600, 0.25, 0.6 / 7, 20.0),
    ],
    "warehouse_q4_uplift": [
        ("North", 2024, 120.0, 0.0, 0.0, 200.0, 5.0, True),
        ("South", 2024, 150.0, 0.0, 0.0, 30.0, 0.6, False),
    ],
    "warehouse_map": [
        ("North", "NL", 1.0, 2.0, 4, 320.0, 0.5, 0.64),
        ("South", "NL", 1.0, 2.0, 2, 180.0, 0.5, 0.36),
        (None, None, None, None, 1, 100.0, 1.0, None),
    ],
    "revenue_waterfall": [
        ("2024-01", 0.0, 100.0, 0.0, 0.0, 0.0, 100.0),
        ("2024-02", 100.0, 20.0, 60.0, 0.0, -10.0, 170.0),
        ("2024-11", 0.0, 200.0, 0.0, 0.0, 0.0, 200.0),
        ("2024-12", 200.0, 0.0, 0.0, -170.0, 0.0, 30.0),
    ],
    "daily_revenue_trend": [
        ("Tools", date(2024, 1, 10), 90.0, 90 / 28, 90.0, None),
        ("Tools", date(2024, 2, 5), 150.0, 240 / 28, 240.0, None),
        ("Tools", date(2024, 11, 1), 200.0, 200 / 28, 440.0, None),
        ("Tools", date(2024, 12, 1), 30.0, 30 / 28, 470.0, None),
        ("Toys", date(2024, 1, 20), 10.0, 10 / 28, 10.0, None),
        ("Toys", date(2024, 2, 5), 20.0, 30 / 28, 30.0, None),
    ],
    "product_mom_growth": [
        ("P1", "2024-01", 90.0, None, None, None),
        ("P1", "2024-02", 150.0, "2024-01", 90.0, 66.67),
        ("P1", "2024-11", 200.0, "2024-02", 150.0, 33.33),
        ("P1", "2024-12", 30.0, "2024-11", 200.0, -85.0),
        ("P2", "2024-01", 10.0, None, None, None),
        ("P3", "2024-02", 20.0, None, None, None),
    ],
    "top_products_by_warehouse": [
        ("North", 2024, 1, 1, "P1", 10.0, 90.0, 0.75),
        ("North", 2024, 1, 2, "P3", 5.0, 20.0, 1 / 6),
        ("North", 2024, 1, 3, "P2", 2.0, 10.0, 1 / 12),
        ("North", 2024, 4, 1, "P1", 20.0, 200.0, 1.0),
        ("South", 2024, 1, 1, "P1", 15.0, 150.0, 1.0),
        ("South", 2024, 4, 1, "P1", 3.0, 30.0, 1.0),
    ],
    "product_margin": [
        ("P1", 4, 48.0, 470.0, 6.0, 288.0, 182.0, 182 / 470),
        ("P2", 2, 22.0, 110.0, 4.0, 88.0, 22.0, 0.2),
        ("P3", 1, 5.0, 20.0, None, None, None, None),
    ],
    "product_abc_classes": [
        ("P1", 470.0, 1, 470 / 600, "A", 126.0),
        ("P2", 110.0, 2, 580 / 600, "A", 20.0),
        ("P3", 20.0, 3, 1.0, "C", None),
    ],
    "supplier_delay_concentration": [
        ("Bolt", 3, 2, 11, 1, 0.5, 2 / 3, 2 / 3),
        ("Acme", 3, 1, 2, 2, 0.5, 1 / 3, 1.0),
    ],
    "supplier_monthly_scorecard": [
        ("Acme", "2024-01", 2, 1, 0.5, 0.5, 1),
        ("Acme", "2024-02", 1, 0, 0.0, 1 / 3, 2),
        ("Bolt", "2024-02", 1, 1, 1.0, 1.0, 1),
        ("Bolt", "2024-11", 1, 1, 1.0, 1.0, 1),
        ("Bolt", "2024-12", 1, 0, 0.0, 0.5, 1),
    ],
    "delivery_percentiles": [
        ("Acme", "North", 3, 0, 2, 2, 2, 0),
        ("Bolt", "North", 1, 1, 1, 1, 1, 0),
        ("Bolt", "South", 1, 10, 10, 10, 10, 1),
    ],
    "lateness_by_stock_state": [
        ("Tools", "sufficient", 1, 0, 0.0, 0.0),
        ("Tools", "below", 3, 2, 2 / 3, 5.5),
        ("Toys", "below", 1, 1, 1.0, 2.0),
        ("Toys", "unknown", 1, 0, 0.0, -1.0),
        (None, "unknown", 1, 0, 0.0, 0.0),
    ],
    "open_order_backlog": [
        ("South", "Pending", "31-90", 1, 3.0, 30.0, date(2024, 12, 1)),
        (None, "Pending", "unknown", 1, 20.0, 100.0, None),
    ],
    "status_transitions": [("In Transit", "Delivered", 1, 36.0, 36.0)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("example"), **FEEDS)


def run_queries(spark, folder, query_names):
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda name: collect_rows(QUERIES[name](spark, folder)), query_names
        )
        return dict(zip(query_names, results, strict=True))


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_queries(spark, folder, [*EXPECTED, "kpi_cube"])


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_values(results, name):
    assert_same_rows(results[name], EXPECTED[name], ordered=name.startswith("sql_"))


def test_each_cube_grouping_level_sums_to_kpi_card_totals(results):
    cube = results["kpi_cube"]
    for grouping_id in range(16):
        assert [
            sum(row[i] for row in cube if row[0] == grouping_id) for i in (5, 6)
        ] == [7, 600]
    assert (15, None, None, None, None, 7, 600.0, 600 / 7, 3 / 7, 2.0) in cube
    assert (9, None, "Tools", "North", None, 2, 290.0, 145.0, 0.5, 0.5) in cube


def test_detects_quantity_outliers_globally_and_per_product(spark, tmp_path):
    p1_units = [1] * 15 + [30]
    p2_units = [100] * 15 + [1000]
    orders = [{"quantity": units} for units in p1_units]
    orders += [{"product_id": "P2", "quantity": units} for units in p2_units]
    query_names = ["quantity_outliers", "product_quantity_outliers"]
    overall, by_product = run_queries(
        spark, write_feeds(tmp_path, raw_orders=orders), query_names
    ).values()
    assert_same_rows(
        [(row[0], *row[-2:]) for row in overall],
        [(32, mean(p1_units + p2_units), stdev(p1_units + p2_units))],
    )
    assert_same_rows(
        [(row[0], *row[-3:]) for row in by_product],
        [
            (16, 16, mean(p1_units), stdev(p1_units)),
            (32, 16, mean(p2_units), stdev(p2_units)),
        ],
    )


def test_extreme_quantities_are_included_in_aggregates_without_errors(spark, tmp_path):
    recent_pending = {"status": "Pending", "order_date": "2024-12-01"}
    orders = [
        {"quantity": "1e40", **recent_pending},
        {"quantity": "1e30", "product_id": "P2"},
    ]
    orders += [{"quantity": "1e-13", "product_id": "P3", **recent_pending}]
    folder = write_feeds(
        tmp_path, raw_orders=orders, raw_inventory=[{}, {"product_id": "P3"}]
    )
    actual = run_queries(
        spark, folder, [*EXPECTED, "sql_monthly_revenue", "sql_mom_growth"]
    )
    assert actual["kpi_cards"][0][:3] == pytest.approx((1e41, 3, 1e41 / 3))
    assert [row[3] for row in actual["sql_top_products"]] == [1e40, 1e30, 1e-13]
    assert [row[2] for row in actual["sql_monthly_revenue"]] == pytest.approx(
        [1e31, 1e41]
    )
    assert sorted(row[5] for row in actual["pending_order_allocation"]) == [1e-13, 50]
    assert max(row[5] for row in actual["inventory_days_of_cover"]) == pytest.approx(
        4500 / 1e-13
    )
