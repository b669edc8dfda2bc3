"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dockledger.crosscheck import get_sql_statements
from dockledger.schemas import InputError
from dockledger.sources.feeds import FEEDS, Feeds
from dockledger.streaming import alerts, changes, orders
from tests.support import make_feed_table, collect_rows

# Each stream and the number of tables it writes per micro-batch.
STREAMS = [
    (orders.stream_orders_ingest, 1),
    (orders.stream_monthly_revenue, 2),
    (orders.stream_feed_quality, 2),
    (changes.stream_order_status, 2),
    (changes.stream_supplier_late_rate, 2),
    (alerts.stream_anomaly_alerts, 1),
    (alerts.stream_overdue_orders, 3),
    (alerts.stream_reorder_alerts, 2),
]


class LandingZone:
    """A landing directory for incoming feed files and an output directory for streaming tables."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.folder = str(root / "feeds")
        self.output = str(root / "output")
        self.arrive(**dict.fromkeys(FEEDS, ()))

    def arrive(self, **feeds) -> Path:
        for name, rows in feeds.items():
            folder = Path(self.folder, f"{name}.parquet")
            folder.mkdir(parents=True, exist_ok=True)
            path = folder / f"{len(os.listdir(folder))}.parquet"
            pq.write_table(make_feed_table(name, rows), path)
        return path

    def run(self, stream):
        return stream(self.spark, self.folder, self.output)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_stream_accepts_empty_source_but_rejects_missing_column(spark, tmp_path):
    folder = tmp_path / "raw_orders.parquet"
    folder.mkdir()
    assert collect_rows(orders.stream_orders_ingest(spark, str(tmp_path))) == []
    pq.write_table(
        make_feed_table("raw_orders", [{}]).drop_columns("quantity"),
        folder / "0.parquet",
    )
    with pytest.raises(InputError, match="missing columns quantity"):
        orders.stream_orders_ingest(spark, str(tmp_path))


def test_missing_column_in_later_file_is_reported_with_file_name(landing):
    landing.arrive(raw_orders=[{}])
    assert len(collect_rows(landing.run(orders.stream_orders_ingest))) == 1
    invalid_table = make_feed_table("raw_orders", [{"order_id": "B"}]).drop_columns(
        "quantity"
    )
    pq.write_table(
        invalid_table, Path(landing.folder, "raw_orders.parquet", "late.parquet")
    )
    with pytest.raises(
        StreamingQueryException, match="late.parquet: missing columns quantity"
    ):
        landing.run(orders.stream_orders_ingest)
    with pytest.raises(InputError, match="late.parquet: missing columns quantity$"):
        Feeds(landing.spark, landing.folder).read("raw_orders")


def test_stream_uses_rocksdb_state_store_without_changing_session_config(landing):
    landing.arrive(raw_orders=[{"actual_delivery_days": 20}])
    landing.run(alerts.stream_anomaly_alerts)
    (offset_log,) = Path(landing.output).glob("*/checkpoint/offsets/0")
    assert "RocksDB" in offset_log.read_text()
    assert "RocksDB" not in landing.spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_replacing_extreme_amount_leaves_no_rounding_error(landing):
    landing.arrive(
        raw_orders=[{"row_id": 2, "order_id": "A", "quantity": "1e40"}, {"row_id": 3}]
    )
    assert collect_rows(
        landing.run(orders.stream_monthly_revenue), "total_revenue"
    ) == [(1e41,)]
    landing.arrive(raw_orders=[{"row_id": 1, "order_id": "A"}])
    assert collect_rows(
        landing.run(orders.stream_monthly_revenue), "total_revenue"
    ) == [(20.0,)]


def test_file_with_old_modification_time_is_processed(landing):
    landing.arrive(
        raw_orders=[{"row_id": 2, "order_id": "A", "order_date": "2099-12-31"}]
    )
    assert collect_rows(landing.run(orders.stream_monthly_revenue), "month") == [
        ("2099-12",)
    ]
    os.utime(landing.arrive(raw_orders=[{"row_id": 1, "order_id": "A"}]), (1e9, 1e9))
    assert collect_rows(landing.run(orders.stream_monthly_revenue), "month") == [
        ("2024-01",)
    ]


def test_running_query_keeps_totals_correct_across_snapshots(spark, landing):
    for i in range(6):
        landing.arrive(raw_orders=[{"row_id": -i, "order_id": "A", "quantity": i}])
    stream = Feeds(spark, landing.folder).stream("raw_orders", files_per_batch=1)
    live_revenue = orders.live_monthly_revenue(stream, landing.output)
    query = live_revenue.follow("0 seconds")
    query.processAllAvailable()
    query.stop()
    assert any(
        "00000004-00000000" in file for file in live_revenue.table.read().inputFiles()
    )
    assert collect_rows(live_revenue.table.read()) == [("2024-01", 1, 1, 50, 0.0, 0)]


def test_anomaly_alert_upserts_worst_variance_from_either_stream(landing):
    def ingest_and_get_alerts(**feeds):
        landing.arrive(**feeds)
        return collect_rows(
            landing.run(alerts.stream_anomaly_alerts), "worst_variance", "supplier"
        )

    def make_order_rows(supplier, delivery_days):
        return [
            {
                "order_id": "A",
                "supplier": supplier,
                "actual_delivery_days": delivery_days,
            }
        ]

    assert ingest_and_get_alerts(raw_orders=make_order_rows("first", 13)) == [
        (8, "first")
    ]
    assert ingest_and_get_alerts(order_changes=make_order_rows("worse", 20)) == [
        (15, "worse")
    ]
    assert ingest_and_get_alerts(raw_orders=make_order_rows("as bad", 20)) == [
        (15, "as bad")
    ]
    assert ingest_and_get_alerts(order_changes=make_order_rows("corrected", 5)) == [
        (15, "as bad")
    ]


def test_overdue_alert_fires_as_event_time_advances_and_clears_on_late_event(landing):
    def ingest_and_get_alerts(change_id, day, **change):
        change |= {"change_id": change_id, "changed_at": datetime(2024, 1, day, 23)}
        landing.arrive(order_changes=[change])
        return collect_rows(landing.run(alerts.stream_overdue_orders))

    old_order = {"order_id": "B", "status": "Pending", "order_date": "2024-01-01"}
    landing.arrive(raw_orders=[{"order_id": "A", "status": "Pending"}, old_order])
    assert collect_rows(landing.run(alerts.stream_overdue_orders)) == []
    assert ingest_and_get_alerts(1, 27, order_id=None) == [
        ("B", "Acme", date(2024, 1, 13), None)
    ]
    assert ingest_and_get_alerts(2, 13, order_id="B", op="D") == []
    assert ingest_and_get_alerts(3, 28, order_id="other") == [
        ("A", "Acme", date(2024, 1, 27), None)
    ]


def test_late_snapshot_shortens_shortage_and_restock_clears_alert(landing):
    def ingest_and_get_alerts(*snapshots):
        rows = [
            {
                "row_id": month,
                "snapshot_date": date(2024, month, 1),
                "stock_on_hand": stock,
            }
            for month, stock in snapshots
        ]
        landing.arrive(inventory_snapshots=rows)
        return collect_rows(
            landing.run(alerts.stream_reorder_alerts), "shortfall", "below_since"
        )

    assert ingest_and_get_alerts((1, 2), (3, 4)) == [(6, date(2024, 1, 1))]
    assert ingest_and_get_alerts((2, None)) == [(6, date(2024, 3, 1))]
    assert ingest_and_get_alerts((4, 10)) == []
