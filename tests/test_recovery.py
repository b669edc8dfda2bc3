"""Test recovery of rejected files. All input lines, including malformed ones, are synthetic."""

from datetime import date

from dockledger.jobs.recovery import refused_files_recovery
from dockledger.schemas import INVENTORY_FIELDS, ORDER_FIELDS
from dockledger.storage.mart import Mart
from tests.support import file_mtimes, collect_rows, write_feeds

STOCK_HEADER = ",".join(INVENTORY_FIELDS)
FILES = {
    "inventory_fine.csv": [STOCK_HEADER, "P0,Tools,1,1,1,2024-01-01"],
    "inventory_dates.csv": [
        f"\ufeff{STOCK_HEADER}",
        "P1,Tools,4,1,2.5,2024/03/09",
        "",
        "P2,Tools,4,1,,2024-03-09T08:15:00",
        STOCK_HEADER,
        'P3,"Tools,4,1,2.5,2024-03-09',
        "P4,Tools,4,1,2.5,31.2.2024",
    ],
    "inventory_short.csv": ["product_id,category", "P5,Tools"],
    "orders_semicolons.csv": [
        ";".join(ORDER_FIELDS).upper(),
        'A;P6;"Nuts; bolts";Acme, Inc;North;3;10;0.5;9.3.2024;5;5;Pending;',
        "A;P7;Tools;Acme;North;3,5;10",
    ],
}


def test_rejected_file_lines_are_recovered_or_quarantined(spark, tmp_path):
    lines = [
        {"file_name": name, "line_text": text} for name in FILES for text in FILES[name]
    ]
    folder = write_feeds(tmp_path / "feeds", csv_lines=lines)
    mart = Mart(spark, str(tmp_path / "out"))
    expected_date = date(2024, 3, 9)
    null_fields = (None,) * 4
    assert sorted(
        collect_rows(
            refused_files_recovery(spark, folder, mart.folder).drop("file_name")
        )
    ) == [
        (4, "recovered", None, "P1", expected_date, 10.0),
        (6, "recovered", None, "P2", expected_date, None),
        (7, "repeated_header", *null_fields),
        (8, "bad_line", *null_fields),
        (9, "bad_value", *null_fields),
        (11, "missing_column", *null_fields),
        (13, "recovered", "A", "P6", expected_date, 15.0),
        (14, "recovered", "A", "P7", None, None),
    ]
    quarantine = spark.read.parquet(mart.table_path("quarantine"))
    assert (9, "P4,Tools,4,1,2.5,31.2.2024") in collect_rows(
        quarantine, "line_id", "line_text"
    )
    mtimes_before = file_mtimes(mart.folder)
    refused_files_recovery(spark, folder, mart.folder)
    assert file_mtimes(mart.folder) == mtimes_before
