"""Tests for keyed tables, data mart outputs and scratch storage."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dockledger.operators.dedupe import Deduplicator
from dockledger.session import settings
from dockledger.storage import keyed
from dockledger.storage.files import Location
from dockledger.storage.key_ranges import MAX_RANGES, key_range_predicate
from dockledger.storage.keyed import KeyedTable
from dockledger.storage.mart import Mart, write_csv
from dockledger.storage.scratch import materialize, scratch_tables, get_scratch_root
from tests.support import assert_same_rows, file_mtimes, frame, collect_rows

DDL = "key string, version int, is_gone boolean"
LATEST_VERSION = Deduplicator(("key",), ("version", "is_gone"), highest=True)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), DDL, ["key"], "NOT is_gone", True)


def test_merge_matches_in_memory_reference_model(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "SUPERSEDED_IN_PLACE", 1)
    rng, model = random.Random(5), {}
    for batch_id in range(7):
        before = {row for row in model.values() if not row[2]}
        rows = [
            (
                rng.choice([*"abcdefgh", None]),
                rng.randint(0, 3) + batch_id,
                rng.random() < 0.3,
            )
            for _ in range(8)
        ]
        for row in rows:
            model[row[0]] = max(model.get(row[0], row), row, key=lambda r: r[1:])
        after = {row for row in model.values() if not row[2]}

        table.merge(frame(spark, DDL, rows), LATEST_VERSION, batch_id)
        added_df, removed_df = table.changes(batch_id)
        assert_same_rows(collect_rows(table.read()), after)
        assert_same_rows(collect_rows(added_df), after - before)
        assert_same_rows(collect_rows(removed_df), before - after)

    superseded = table.superseded_folders()
    assert len(superseded) == 4 and len(list(Path(table.folder).glob("0*"))) == 4
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_small_merge_reads_similar_bytes_from_10x_larger_table(spark, tmp_path):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(entry.getBytesRead() for entry in statistics)

    def measure_merge_bytes_read(num_rows):
        table = KeyedTable(spark, str(tmp_path / str(num_rows)), DDL, ["key"])
        columns = ("format_string('K%08d-%x', id, hash(id)) AS key", "false AS is_gone")
        with settings(spark, {"spark.sql.shuffle.partitions": 1}):
            table.put(spark.range(num_rows).selectExpr(*columns, "hash(id) AS version"))
        batch_df = spark.range(num_rows - 100, num_rows + 100).selectExpr(
            *columns, f"{2**31 - 1} AS version"
        )
        bytes_before = get_bytes_read()
        # Disable vectored reads because Hadoop's FileSystem statistics do not count them.
        with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            table.merge(batch_df, LATEST_VERSION)
        return get_bytes_read() - bytes_before

    assert measure_merge_bytes_read(600_000) < 1.5 * measure_merge_bytes_read(60_000)


def test_key_range_predicate_covers_batch_keys_and_skips_large_gaps(spark):
    batch_keys = [
        None,
        "",
        " padded",
        "it's",
        *(f"K{i:06d}" for i in range(50_000, 59_000, 7)),
    ]
    other_keys = [f"K{i:06d}" for i in range(0, 49_000, 500)]
    predicate = key_range_predicate(frame(spark, "key string", zip(batch_keys)), "key")
    assert predicate.count(" OR ") <= MAX_RANGES
    assert_same_rows(
        collect_rows(
            frame(spark, "key string", zip(batch_keys + other_keys)).filter(predicate)
        ),
        zip(batch_keys),
    )


def test_insert_preserves_existing_rows_and_read_avoids_shuffle(spark, table, capsys):
    table.insert(frame(spark, DDL, [("a", 1, False), (None, 1, False)]), LATEST_VERSION)
    table.insert(
        frame(spark, DDL, [("a", 2, False), (None, 2, False), ("b", 2, False)]),
        LATEST_VERSION,
    )
    assert_same_rows(
        collect_rows(table.read(), "key", "version"), [("a", 1), (None, 1), ("b", 2)]
    )
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_merge_writes_files_sorted_by_key(spark, table):
    for version in (1, 2):
        columns = (
            "string(hash(id)) AS key",
            f"{version} AS version",
            "false AS is_gone",
        )
        table.merge(spark.range(100 * version).selectExpr(*columns), LATEST_VERSION)
    keys_per_file = [
        collect_rows(spark.read.parquet(file), "key")
        for file in table.read().inputFiles()
    ]
    assert sum(map(len, keys_per_file)) == 300 and all(
        keys == sorted(keys) for keys in keys_per_file
    )


def test_put_is_idempotent_per_batch_id(spark, table):
    table.put(frame(spark, DDL, [("a", 5, False), ("b", 5, False)]), batch_id=1)
    table.put(frame(spark, DDL, [("a", 9, False)]), batch_id=1)
    table.put(
        frame(spark, DDL, [("b", 0, True), ("never stored", 0, True)]), batch_id=2
    )
    assert collect_rows(table.read()) == [("a", 5, False)]
    assert sorted(collect_rows(spark.read.parquet(table.snapshot()), "key")) == [
        ("a",),
        ("b",),
    ]


def test_failed_batch_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.put(frame(spark, DDL, [("a", 1, False)]), batch_id=1)
    batch_df = frame(spark, DDL, [(key, 2, False) for key in "abcdef"]).repartition(3)
    with pytest.raises(PySparkException, match="lost"):
        table.put(
            batch_df.withColumn(
                "version", F.expr("IF(key = 'f', raise_error('lost'), 2)")
            ),
            2,
        )
    assert collect_rows(table.read()) == [("a", 1, False)]
    table.put(batch_df, batch_id=2)
    assert_same_rows(collect_rows(table.read()), collect_rows(batch_df))


def test_export_round_trips_special_characters_as_standard_csv(spark, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping and null handling.
    texts = ["", None, " padded ", 'say "hi"', '"', '""', "a,b", "back\\", "#1"]
    texts += ["a\nb", "a\r\nb", "a\rb"]
    rows = [(text, i * 1e7) for i, text in enumerate(texts)] + [("none", None)]
    mart = Mart(spark, str(tmp_path))
    df = frame(spark, "name string, amount double", rows).coalesce(1)
    assert collect_rows(mart.export("odd", df)) == rows

    (part_file,) = Path(mart.csv_path("odd")).glob("*.csv")
    with part_file.open(newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["name", "amount"]
    assert records == [[text or "", f"{amount:.1f}"] for text, amount in rows[:-1]] + [
        ["none", ""]
    ]


def test_output_is_overwritten_only_when_data_changes(spark, tmp_path):
    mart = Mart(spark, str(tmp_path))
    df = frame(spark, "a int, b int", [(1, None), (2, 3)])
    writers = (mart.export, mart.export_summary, mart.replace_table)
    for write in writers:
        write("report", df)
    mtimes_before = file_mtimes(tmp_path)
    for write in writers:
        write("report", df.coalesce(1))
    assert file_mtimes(tmp_path) == mtimes_before
    for write in writers:
        assert collect_rows(write("report", frame(spark, "a int, b int", []))) == []
    assert (tmp_path / "outputs/report.csv").read_text() == "a,b\n"
    assert [
        part_file.read_text()
        for part_file in tmp_path.glob("data/processed/report.csv/*.csv")
    ] == ["a,b\n"]
    assert len(mart.superseded_folders()) == 3
    with pytest.raises(ValueError, match="plain output name"):
        mart.export("..", frame(spark, "a int", []))


def test_partially_written_table_is_not_visible(spark, tmp_path):
    mart = Mart(spark, str(tmp_path))

    def run_failing_replace():
        with pytest.raises(PySparkException, match="lost"):
            mart.replace_table(
                "numbers", spark.range(9).filter("id < 8 OR raise_error('lost')")
            )

    run_failing_replace()
    assert not mart.has_table("numbers")
    mart.replace_table("numbers", spark.range(2))
    run_failing_replace()
    assert spark.read.parquet(mart.table_path("numbers")).count() == 2


@pytest.mark.parametrize("rows", [0, 30])
def test_part_files_are_concatenated_in_order_with_single_header(spark, tmp_path, rows):
    parts_dir = tmp_path / "parts"
    merged_file = tmp_path / "whole.csv"
    write_csv(spark.range(0, rows, numPartitions=12), str(parts_dir))
    Location(spark, str(merged_file)).join_parts(
        Location(spark, str(parts_dir)), b"id\n"
    )
    assert merged_file.read_text().splitlines() == ["id", *map(str, range(rows))]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as store:
        (file,) = store(spark.range(3).coalesce(1)).inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
