"""End-to-end CSV tests for the full load, the reports and the dashboard refresh."""

import csv
import logging
from datetime import datetime
from pathlib import Path

import pytest

from dockledger import session
from dockledger.jobs.dashboard import (
    DASHBOARD_OUTPUTS,
    ensure_tables,
    mart_publish,
    refresh_dashboard,
)
from dockledger.jobs.drops import orders_csv_load
from dockledger.jobs.etl import CsvInputs, run_etl
from dockledger.jobs.reporting import orders_clean, run_reports
from dockledger.schemas import INVENTORY_FIELDS, ORDER_FIELDS
from dockledger.storage.files import CSV_WRITE_OPTIONS, Location
from dockledger.storage.mart import Mart, write_csv
from dockledger.storage.publication import Publication
from tests.support import (
    BULK_BYTES,
    assert_same_rows,
    make_padded_orders,
    feed,
    make_feed_table,
    file_mtimes,
    collect_rows,
    stopping_at,
    measure_shuffle_bytes,
    write_feeds,
)

ORDERS = [
    {"order_id": "A", "quantity": 2_000_000, "actual_delivery_days": 15},
    {"order_id": "A", "quantity": 9},
    {"order_id": "B", "quantity": "two"},
    {
        "order_id": "B",
        "category": None,
        "order_date": "2024-02-01",
        "status": " pending",
    },
]


def write_inputs(folder: Path, orders=ORDERS, inventory=({},)) -> CsvInputs:
    inputs = (
        ("raw_orders", ORDER_FIELDS, orders),
        ("raw_inventory", INVENTORY_FIELDS, inventory),
    )
    for name, fields, rows in inputs:
        with (folder / f"{name}.csv").open("w", newline="") as file:
            writer = csv.DictWriter(file, list(fields), extrasaction="ignore")
            writer.writeheader()
            writer.writerows(make_feed_table(name, rows).to_pylist())
    return CsvInputs(str(folder / "raw_orders.csv"), str(folder / "raw_inventory.csv"))


def read_output_csv(mart: Mart, name: str) -> str:
    return Path(mart.folder, "outputs", f"{name}.csv").read_text()


@pytest.fixture
def site(spark, tmp_path):
    return Publication(spark, str(tmp_path / "mart"))


@pytest.fixture
def mart(site):
    return site.current


def test_etl_writes_nine_outputs_and_is_idempotent(spark, tmp_path, site, mart, caplog):
    inputs = write_inputs(tmp_path)
    caplog.set_level(logging.INFO, "dockledger")
    for _ in range(2):
        assert_same_rows(
            collect_rows(run_etl(spark, inputs, site.folder)),
            [
                ("orders", 2, 20_000_010.0),
                ("orders_cleaned", 2, 20_000_010.0),
                ("inventory", 1, 100.0),
                ("inventory_cleaned", 1, 100.0),
                ("kpi_monthly_revenue", 2, 20_000_010.0),
                ("kpi_category_performance", 1, 20_000_000.0),
                ("kpi_supplier_performance", 1, 20_000_010.0),
                ("kpi_warehouse_performance", 1, 20_000_010.0),
                ("kpi_order_status", 2, 20_000_010.0),
            ],
        )
    assert all(path.is_relative_to(mart.folder) for path in file_mtimes(site.folder))
    assert len(list(Path(site.folder).rglob("kpi_*.csv"))) == 5
    assert read_output_csv(mart, "kpi_order_status") == (
        "status,order_count,total_revenue\nDelivered,1,20000000.0\nPending,1,10.0\n"
    )
    for name, table in (
        ("orders_cleaned", mart.orders()),
        ("inventory_cleaned", mart.inventory()),
    ):
        assert_same_rows(
            collect_rows(mart.exported(name, table.schema)), collect_rows(table)
        )
    assert "'unusable_dropped': 1, 'duplicates_removed': 1" in caplog.text
    assert "{'category': 1, 'quantity': 1}" in caplog.text


def test_compressed_input_is_loaded_in_bounded_partitions(
    spark, tmp_path, site, monkeypatch
):
    monkeypatch.setattr(session, "_SORTABLE_SPLIT_BYTES", BULK_BYTES // 8)
    inputs = CsvInputs(str(tmp_path / "orders"), str(tmp_path / "stock"), "row_id")
    orders = feed(spark, "raw_orders", make_padded_orders()).coalesce(1)
    write_csv(orders, inputs.orders, **CSV_WRITE_OPTIONS | {"maxRecordsPerFile": 100})
    write_csv(feed(spark, "raw_inventory", [{}]), inputs.inventory)
    # Simulate a large input, where Spark does not shrink file splits to fill idle cores.
    split_conf = {
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 0,
    }
    with session.settings(spark, split_conf):
        outputs = collect_rows(run_etl(spark, inputs, site.folder))
    assert ("orders", 1000, 10_000.0) in outputs and (
        "orders_cleaned",
        1000,
        10_000.0,
    ) in outputs
    rows_per_file = site.current.orders().groupBy("_metadata.file_path").count()
    assert max(collect_rows(rows_per_file, "count")) <= (250,)


def test_rejects_input_with_malformed_dates_and_counts(spark, tmp_path, site):
    # Synthetic malformed values.
    malformed = [
        {"order_date": "soon", "promised_delivery_days": "x"},
        {"discount": "10%"},
    ]
    inputs = write_inputs(tmp_path, malformed, [{"unit_cost": "free"}])
    assert collect_rows(run_etl(spark, inputs, site.folder)) == [("refused", 2, 0.0)]
    assert collect_rows(refresh_dashboard(spark, inputs, site.folder)) == []
    assert not Path(site.folder).exists()


def test_counts_lines_with_extra_fields_when_input_has_sequence_column(
    spark, tmp_path, site
):
    inputs = write_inputs(tmp_path, [{}] * 3)
    for path in map(Path, (inputs.orders, inputs.inventory)):
        header, *lines = path.read_text().splitlines()
        # Deliberately corrupt the last line of each file with an extra field.
        numbered = (f"{seq},{line}" for seq, line in enumerate(lines))
        path.write_text("\n".join([f"seq,{header}", *numbered]) + ",surplus")
    result = run_etl(
        spark, CsvInputs(inputs.orders, inputs.inventory, "seq"), site.folder
    )
    assert collect_rows(result) == [("refused", 2, 0.0)]


def test_rejects_input_with_unclosed_quote(spark, tmp_path, site, caplog):
    inputs = write_inputs(tmp_path, [{}, {}, {"contact_email": "a@b.c"}, *[{}] * 97])
    # Deliberately corrupt one line with an unclosed quote.
    Path(inputs.orders).write_text(
        Path(inputs.orders).read_text().replace("a@b.c", '"a@b.c')
    )
    assert collect_rows(run_etl(spark, inputs, site.folder)) == [("refused", 1, 0.0)]
    assert "raw_orders.csv" in caplog.text and not Path(site.folder).exists()


def test_writes_reports_without_modifying_source_tables(spark, tmp_path, site, mart):
    site.publish(ensure_tables(write_inputs(tmp_path), site))
    mtimes_before = file_mtimes(mart.folder)
    report_mart = Mart(spark, str(tmp_path / "reports"))
    assert len(run_reports(mart, report_mart).collect()) == 10
    assert file_mtimes(mart.folder) == mtimes_before
    report_mtimes = file_mtimes(report_mart.folder)
    run_reports(mart, report_mart)
    assert file_mtimes(report_mart.folder) == report_mtimes
    assert (
        read_output_csv(report_mart, "sql_top_products").splitlines()[1]
        == "P1,Tools,1,2000000,20000000.0"
    )
    assert read_output_csv(report_mart, "sql_mom_growth").splitlines() == [
        "month,monthly_revenue,prev_month_revenue,mom_growth_pct",
        "2024-01,20000000.0,,",
        "2024-02,10.0,20000000.0,-100.0",
    ]
    assert read_output_csv(report_mart, "sql_inventory_risk") == (
        "product_id,category,stock_on_hand,reorder_level,shortfall,inventory_value,last_restocked\n"
    )
    join_sql = "SELECT count(*) FROM orders JOIN inventory USING (product_id) WHERE order_year = 2024"
    assert collect_rows(mart.sql(join_sql)) == [(2,)]


def test_interrupted_refresh_resumes_and_skips_completed_stages(
    spark, tmp_path, site, mart
):
    inputs = write_inputs(tmp_path)
    with stopping_at(Mart, "export_summary", call=9):
        refresh_dashboard(spark, inputs, site.folder)
    assert not Path(mart.folder).exists()

    staged_mtimes = set(file_mtimes(site.folder).values())
    outputs = {
        name: rest
        for name, *rest in refresh_dashboard(spark, inputs, site.folder).collect()
    }
    assert (
        staged_mtimes < set(file_mtimes(mart.folder).values())
        and site.superseded_folders() == []
    )
    assert set(outputs) == set(DASHBOARD_OUTPUTS)
    assert (
        outputs["sql_mom_growth"] == outputs["kpi_monthly_revenue"] == [2, 20_000_010.0]
    )
    assert outputs["sql_anomalies"] == [1, 20_000_000.0]

    mtimes_before = file_mtimes(site.folder)
    refresh_dashboard(spark, inputs, site.folder)
    assert file_mtimes(site.folder) == mtimes_before


def test_readers_never_see_mixed_load_versions(spark, tmp_path, site, mart):
    refresh_dashboard(spark, write_inputs(tmp_path), site.folder)
    first_load_mtimes = file_mtimes(mart.folder)
    inputs = write_inputs(tmp_path, [{"actual_delivery_days": 15}])
    with stopping_at(Publication, "publish", call=1):
        refresh_dashboard(spark, inputs, site.folder)
    assert file_mtimes(mart.folder) == first_load_mtimes
    with stopping_at(Location, "_rename", call=2):
        refresh_dashboard(spark, inputs, site.folder)
    assert not file_mtimes(mart.folder)
    assert set(
        collect_rows(refresh_dashboard(spark, inputs, site.folder), "amount")
    ) == {(10.0,)}
    assert len(site.superseded_folders()) == 1


# "soon" is a synthetic malformed date.
@pytest.mark.parametrize(("late_date", "orders"), [("2024-12-30", 2), ("soon", 1)])
def test_second_load_replaces_all_outputs_unless_rejected(
    spark, tmp_path, site, late_date, orders
):
    late_order = {"received_at": datetime(2025, 1, 1), "order_date": late_date}
    folder = write_feeds(
        tmp_path / "feeds", raw_orders=[{}, late_order], raw_inventory=[{}]
    )
    outputs = {
        name: rest
        for name, *rest in mart_publish(spark, folder, site.folder, "site").collect()
    }
    assert len(outputs) == 19
    assert outputs["orders"] == [None, orders, 10.0 * orders, 1]
    assert outputs["orders_cleaned"] == [
        "data/processed/orders_cleaned.csv",
        orders,
        10.0 * orders,
        1,
    ]
    assert outputs["sql_mom_growth"] == [
        "outputs/sql_mom_growth.csv",
        orders,
        10.0 * orders,
        1,
    ]
    assert (
        len(
            [
                path
                for path in Path(site.folder).glob("current/outputs/*.csv")
                if path.is_file()
            ]
        )
        == 15
    )
    assert spark.newSession().table("site.orders").count() == orders


def test_publish_shuffles_only_duplicate_orders(spark, tmp_path, site):
    orders = [*make_padded_orders(), {"order_id": "O1", "quantity": 9}]
    folder = write_feeds(tmp_path / "feeds", raw_orders=orders, raw_inventory=[{}])
    outputs, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: mart_publish(spark, folder, site.folder, "bulky")
    )
    assert ("orders", None, 1000, 10_000.0, 1000) in outputs
    assert 0 < shuffle_bytes < BULK_BYTES / 2


def test_publish_does_not_overwrite_tables_owned_by_others(spark, site, empty_folder):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.orders")
    with pytest.raises(ValueError, match="belongs to someone else"):
        mart_publish(spark, empty_folder, site.folder, "taken")
    assert spark.table("taken.orders").count() == 3


def test_reloads_tables_overwritten_by_another_job(spark, tmp_path, site, empty_folder):
    mart = site.current
    inputs = write_inputs(tmp_path)
    site.publish(ensure_tables(inputs, site))
    orders_clean(spark, empty_folder, mart.folder)
    site.publish(ensure_tables(inputs, site))
    assert mart.orders().count() == 2


def test_rejected_files_are_reported_and_not_loaded(spark, awkward_folder, mart):
    orders = orders_csv_load(spark, awkward_folder, mart.folder).collect()
    loaded = {order.file_name for order in orders}
    rejected = spark.read.csv(
        mart.csv_path("refused_orders_files"), header=True
    ).collect()
    assert loaded and rejected and loaded.isdisjoint(row.file_name for row in rejected)
    for file in rejected:
        assert file.missing_columns or int(file.bad_lines) or int(file.bad_value_rows)
