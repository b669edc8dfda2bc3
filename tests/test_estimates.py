"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from dockledger.crosscheck import with_cleaned_feeds
from dockledger.plans import estimates
from tests.support import collect_rows, run_duckdb, to_tuples


@pytest.fixture(params=["realistic_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {row[:2]: row[2:] for row in rows}


def run_reference_query(query, folder):
    return index_by_key(to_tuples(run_duckdb(with_cleaned_feeds(query), folder)))


def test_distinct_buyers_are_within_five_percent(spark, folder):
    expected = run_reference_query(
        """SELECT category, coalesce(order_yearmonth, 'all'), count(*),
                  count(DISTINCT nullif(lower(trim(raw_contact_email, ' ')), ''))
           FROM kept_orders GROUP BY GROUPING SETS ((category, order_yearmonth), (category))""",
        folder,
    )
    actual = index_by_key(collect_rows(estimates.approx_distinct_buyers(spark, folder)))
    assert actual.keys() == expected.keys()
    for key, (order_count, buyer_count) in expected.items():
        assert actual[key] == (order_count, pytest.approx(buyer_count, rel=0.05))


def test_revenue_quantiles_are_within_rank_error(spark, folder):
    query = "SELECT category, order_year, list_sort(list(revenue)) FROM kept_orders GROUP BY ALL"
    expected = run_reference_query(query, folder)
    actual = index_by_key(
        collect_rows(estimates.approx_order_value_quantiles(spark, folder))
    )
    assert actual.keys() == expected.keys()
    for key, (revenues,) in expected.items():
        count, *quantiles = actual[key]
        assert count == len(revenues) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in revenues
            assert bisect_left(revenues, value) <= (probability + 0.002) * count + 1
            assert bisect_right(revenues, value) >= (probability - 0.002) * count - 1


def assert_frequent(actual, exact_counts):
    for key, (total, count) in exact_counts.items():
        if key in actual:
            assert count >= 0.008 * total
            assert actual[key] == (total, pytest.approx(count, abs=0.002 * total))
        else:
            assert count < 0.01 * total
    assert actual and actual.keys() <= exact_counts.keys()


def test_frequent_product_counts_are_within_error_bounds(spark, folder):
    exact_counts = run_reference_query(
        """SELECT warehouse, product_id, (sum(count(*)) OVER (PARTITION BY warehouse))::INT,
                  count(*)
           FROM kept_orders WHERE warehouse IS NOT NULL AND product_id IS NOT NULL
           GROUP BY warehouse, product_id""",
        folder,
    )
    assert_frequent(
        index_by_key(collect_rows(estimates.approx_frequent_products(spark, folder))),
        exact_counts,
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "IF(id % 100 = 0, 'just', IF(id % 130 = 1, 'short', string(id)))"
    orders = spark.range(200_000).selectExpr(
        "'North' AS warehouse", f"{product_expr} AS product_id"
    )
    exact_counts = {
        ("North", "just"): (200_000, 2000),
        ("North", "short"): (200_000, 1539),
    }
    assert_frequent(
        index_by_key(collect_rows(estimates.frequent_products(orders))), exact_counts
    )
