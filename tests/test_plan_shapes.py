"""Test the physical plan properties that the jobs rely on at scale."""

import inspect
import re

import pytest

from dockledger.jobs.reporting import orders_clean, sql_report_run
from dockledger.plans import products, reports
from dockledger.plans.quality import etl_quality_counts
from dockledger.registry import all_queries
from tests.support import recorded_plans, write_feeds

READ_ONLY_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if ".plans." in query.__module__
    and "output" not in inspect.signature(query).parameters
}


@pytest.fixture
def plan(spark, awkward_folder, as_if_large, capsys):
    def explain(query):
        query(spark, awkward_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_avoid_cross_joins_python_udfs_and_collect_aggregates(plan, name):
    forbidden_pattern = "Cartesian|NestedLoop|Python|Pandas|collect_(list|set)"
    assert not re.search(forbidden_pattern, plan(READ_ONLY_QUERIES[name]))


def test_report_scan_prunes_unused_columns(plan):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan(reports.sql_monthly_revenue)
    )
    expected_cols = {
        "row_id",
        "order_id",
        "quantity",
        "unit_price",
        "discount",
        "order_date",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected_cols


def test_orders_are_partially_deduplicated_before_shuffle(plan):
    assert "row_number(), 1, Partial" in plan(reports.sql_monthly_revenue)


def test_top_n_limits_are_applied_per_partition(plan):
    assert "TakeOrderedAndProject" in plan(reports.sql_anomalies)
    assert "TakeOrderedAndProject" in plan(reports.sql_top_products)
    assert "row_number(), 6, Partial" in plan(products.top_products_by_warehouse)


@pytest.mark.parametrize("query", [orders_clean, etl_quality_counts])
def test_raw_orders_are_scanned_and_shuffled_once(spark, tmp_path, query):
    folder = write_feeds(tmp_path, raw_orders=[{}] * 1000)
    with recorded_plans(spark) as plans:
        query(spark, folder).collect()
    assert sum("raw_orders.parquet" in plan for plan in plans) == 1
    shuffles = {
        match
        for plan in plans
        for match in re.findall(r"hashpartitioning\(order_id#\d+", plan)
    }
    assert len(shuffles) == 1


def test_seven_reports_share_one_orders_scan(spark, awkward_folder):
    with recorded_plans(spark) as plans:
        sql_report_run(spark, awkward_folder)
    assert sum("/tables/orders]" in plan for plan in plans) == 3
