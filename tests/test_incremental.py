"""Test that incremental loads are resumable, idempotent and independent of batch boundaries."""

from datetime import datetime

import pytest

from dockledger.crosscheck import get_sql_statements
from dockledger.jobs import incremental, restatement
from dockledger.session import settings
from dockledger.sources.feeds import Feeds
from dockledger.storage.files import Progress
from tests.support import (
    BULK_BYTES,
    assert_matches_sql,
    make_padded_orders,
    feed,
    file_mtimes,
    collect_rows,
    stopping_at,
    measure_shuffle_bytes,
    write_feeds,
)

LOADS = [
    incremental.orders_incremental_load,
    incremental.orders_upsert,
    incremental.inventory_upsert,
]


@pytest.mark.parametrize("load", LOADS)
def test_interrupted_load_resumes_and_rerun_is_noop(
    spark, awkward_folder, tmp_path, load
):
    with stopping_at(Progress, "record", call=2):
        load(spark, awkward_folder, str(tmp_path))
    result = load(spark, awkward_folder, str(tmp_path))
    assert_matches_sql(result, get_sql_statements()[load.__name__], awkward_folder)

    mtimes_before = file_mtimes(tmp_path)
    load(spark, awkward_folder, str(tmp_path))
    assert file_mtimes(tmp_path) == mtimes_before


def test_rerun_after_appending_to_both_feeds_matches_full_load(spark, tmp_path):
    orders = [
        {"order_id": order_id} for order_id in ("A", "deleted", "changed", "new", "A")
    ]
    changes = [
        {"order_id": "deleted", "op": "D"},
        {"order_id": "changed", "quantity": 7},
    ]
    output = str(tmp_path / "output")
    incremental.orders_upsert(
        spark,
        write_feeds(tmp_path / "early", raw_orders=orders[:1], order_changes=changes),
        output,
    )
    updated_folder = write_feeds(
        tmp_path / "late", raw_orders=orders, order_changes=[*changes, {}]
    )
    result = incremental.orders_upsert(spark, updated_folder, output)
    assert dict(collect_rows(result, "order_id", "quantity")) == {
        "A": 1,
        "changed": 7,
        "new": 1,
        "O3": 1,
    }
    assert_matches_sql(result, get_sql_statements()["orders_upsert"], updated_folder)


def test_upsert_shuffles_unchanged_orders_once_end_to_end(spark, tmp_path, as_if_large):
    changes = [{"op": "D"}, {"quantity": 7}, {"order_id": "O2", "quantity": 8}]
    folder = write_feeds(
        tmp_path, raw_orders=make_padded_orders(), order_changes=changes
    )
    orders, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: incremental.orders_upsert(spark, folder)
    )
    assert sorted(order.quantity for order in orders) == [*[1] * 998, 8]
    assert 0 < shuffle_bytes < 1.5 * BULK_BYTES


def test_incremental_load_shuffles_each_yearly_batch_once(spark, tmp_path, as_if_large):
    raw_orders = [
        {**order, "received_at": datetime(2022 + i % 2, 6, 1)}
        for i, order in enumerate(make_padded_orders())
    ]
    folder = write_feeds(tmp_path, raw_orders=raw_orders)
    orders, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: incremental.orders_incremental_load(spark, folder)
    )
    assert len(orders) == 1000
    assert 0 < shuffle_bytes < 1.5 * BULK_BYTES


def test_feed_file_validation_does_not_scan_text_columns(spark, tmp_path):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(entry.getBytesRead() for entry in statistics)

    orders = feed(spark, "raw_orders", make_padded_orders())
    orders.repartition(2).write.parquet(str(tmp_path / "raw_orders.parquet"))
    bytes_before = get_bytes_read()
    # Disable vectored reads because Hadoop FileSystem statistics do not count them.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        Feeds(spark, tmp_path).read("raw_orders")
    assert 0 < get_bytes_read() - bytes_before < BULK_BYTES / 2


def test_late_arriving_files_for_loaded_year_add_only_new_orders(spark, tmp_path):
    table = incremental.loaded_orders(spark, str(tmp_path))
    initial_rows = [{"row_id": 5, "order_id": "A"}, {"row_id": 6, "order_id": None}]
    late_rows = [
        {"row_id": 1, "order_id": "A"},
        {"row_id": 2, "order_id": "NA"},
        {"row_id": 3},
    ]
    incremental.load_new_orders(table, feed(spark, "raw_orders", initial_rows))
    incremental.load_new_orders(
        table, feed(spark, "raw_orders", initial_rows + late_rows)
    )
    assert sorted(collect_rows(table.read(), "row_id")) == [(3,), (5,), (6,)]


def test_snapshot_merge_resumes_from_last_processed_offset(
    spark, tmp_path, monkeypatch
):
    table = incremental.current_inventory(spark, str(tmp_path))
    incremental.merge_inventory_snapshots(
        table, feed(spark, "inventory_snapshots", [{}] * 5), batches=1
    )
    merged_ids = []
    monkeypatch.setattr(
        table, "merge", lambda df, _: merged_ids.append(collect_rows(df, "row_id"))
    )
    incremental.merge_inventory_snapshots(
        table, feed(spark, "inventory_snapshots", [{}] * 9), batches=2
    )
    assert merged_ids == [[(6,), (7,)], [(8,), (9,)]]


def test_only_newer_change_restores_deleted_order(spark, tmp_path):
    table = incremental.current_orders_table(spark, str(tmp_path))

    def apply_change(change_id, op, day):
        changed_at = datetime(2024, 5, day)
        change = {
            "change_id": change_id,
            "order_id": "A",
            "op": op,
            "changed_at": changed_at,
        }
        incremental.merge_changes(table, feed(spark, "order_changes", [change]))
        return collect_rows(table.read(), "change_id")

    assert apply_change(1, "D", day=10) == []
    assert apply_change(2, "U", day=9) == []
    assert apply_change(3, "U", day=10) == [(3,)]


def test_restatement_writes_only_changed_months_and_is_idempotent(spark, tmp_path):
    table = restatement.monthly_revenue_table(spark, str(tmp_path))
    orders = feed(
        spark, "raw_orders", [{"order_date": f"2024-{month}-1"} for month in (1, 2, 3)]
    )
    changes = [
        {"order_id": "O2", "order_date": "2024-3-9"},
        {"order_id": "N", "order_date": None},
    ]

    def restate():
        restatement.restate_monthly_totals(
            table, orders, feed(spark, "order_changes", changes)
        )
        return sorted(collect_rows(table.read()))

    assert restate() == [("2024-01", 1, 10), ("2024-03", 2, 20), ("NaT", 1, 10)]
    assert sorted(collect_rows(table.changes(1)[1], "month")) == [
        ("2024-02",),
        ("2024-03",),
    ]
    mtimes_before = file_mtimes(tmp_path)
    restate()
    assert file_mtimes(tmp_path) == mtimes_before

    changes.append({"order_id": "N", "op": "D"})
    assert restate() == [("2024-01", 1, 10), ("2024-03", 2, 20)]
