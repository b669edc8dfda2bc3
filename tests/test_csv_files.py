"""Tests for reading CSV files. All contents, including the malformed lines, are synthetic."""

import gzip
from datetime import date

import pytest

from dockledger.schemas import InputError, InputRejectedError, FieldType
from dockledger.session import settings
from dockledger.sources.csv_files import (
    BYTE_ORDER_MARK,
    fingerprint,
    read_csv,
    read_lines,
)
from dockledger.storage.files import CSV_WRITE_OPTIONS
from dockledger.storage.mart import write_csv
from tests.support import frame, collect_rows

FIELDS = {"name": FieldType.TEXT, "units": FieldType.WHOLE}


def read(spark, folder, text, **options):
    path = folder / "input.csv"
    path.write_bytes(text.encode())
    return sorted(collect_rows(read_csv(spark, str(path), FIELDS, **options)))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("name", ["one, line", "two\nlines"])
def test_fields_are_mapped_by_header_name(spark, tmp_path, name, line_end):
    lines = [
        f"{BYTE_ORDER_MARK}units,a.note,name",
        f'7.0,x,"{name}"',
        "",
        '"NA",," ""b""\\"',
        "3",
    ]
    assert read(spark, tmp_path, line_end.join(lines)) == [
        (1, name, 7, False),
        (2, ' "b"\\', None, False),
        (3, None, 3, False),
    ]


@pytest.mark.parametrize("name", ["a", '"a\n"'])
def test_flags_extra_fields_and_invalid_integers_as_malformed(spark, tmp_path, name):
    rows = read(
        spark, tmp_path, f'name,units,note\n{name},1,x\nb,2,x,y\nc,many,x\n"d"\ne,5,,\n'
    )
    assert [row[-1] for row in rows] == [False, True, True, False, True]


def test_position_column_is_used_as_row_id(spark, tmp_path):
    rows = read(
        spark, tmp_path, "name,units,seq\na,1,20\nb,2,10\n", position_column="seq"
    )
    assert rows == [(10, "b", 2, False), (20, "a", 1, False)]


def test_rows_are_numbered_by_file_and_line_across_splits(spark, tmp_path):
    bounds = [1, 40, 1500, 1501, 2400]
    for i, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
        lines = [f"row,{units}\n" for units in range(start, end)]
        (tmp_path / f"day {i}.csv").write_text("".join(["name,units\n", *lines]))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.sql.files.openCostInBytes": 10,
    }
    with settings(spark, small_split_conf):
        rows = collect_rows(read_csv(spark, str(tmp_path), FIELDS), "row_id", "units")
    assert sorted(rows) == [(i, i) for i in range(1, 2400)]


@pytest.mark.parametrize(
    "later_line", ["9,plain", '9,"quoted, properly"', '9,"open too']
)
def test_rejects_file_with_unclosed_quote(spark, tmp_path, later_line):
    (tmp_path / "fine.csv").write_text('units,name\n1,"two\nlines"\n')
    lines = [
        "units,name",
        '1,"a\nb"',
        '2,"a@b.c',
        *["3,x"] * 50,
        later_line,
        *["4,y"] * 47,
    ]
    (tmp_path / "cut.csv").write_text("\n".join(lines))
    with pytest.raises(InputRejectedError, match=r"never closes, in \S*/cut.csv$"):
        read_csv(spark, str(tmp_path), FIELDS)


def test_only_files_with_multiline_fields_are_read_unsplit(spark, tmp_path):
    (tmp_path / "a b%.csv").write_text(
        'name,units,seq\n"x\n""y"",\n",0,0\n"z\n","1",1\n'
    )
    lines = [f'12" Pipes,{i},{i}\n' for i in range(2, 1000)]
    (tmp_path / "b.csv").write_text("".join(["name,units,seq\n", *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        df = read_csv(spark, str(tmp_path), FIELDS, "seq")
        rows = sorted(
            collect_rows(df.selectExpr("row_id", "name", "spark_partition_id()"))
        )
        numbered_rows = sorted(
            collect_rows(read_csv(spark, str(tmp_path), FIELDS), "row_id", "units")
        )
    assert [name for _, name, _ in rows] == ['x\n"y",\n', "z\n", *['12" Pipes'] * 998]
    assert len({partition_id for *_, partition_id in rows[2:]}) > 3
    assert numbered_rows == [(i + 1, i) for i in range(1000)]


@pytest.mark.parametrize("name", ['12" Pipes, bent', "two\nlines"])
def test_compressed_part_files_are_read_in_order(spark, tmp_path, name):
    df = frame(
        spark, "name string, units int", [("a", 7), (None, 8), (name, None), (" é", 9)]
    )
    folder = str(tmp_path / "parts")
    write_csv(df.coalesce(1), folder, **CSV_WRITE_OPTIONS | {"maxRecordsPerFile": 2})
    assert sorted(collect_rows(read_csv(spark, folder, FIELDS))) == [
        (1, "a", 7, False),
        (2, None, 8, False),
        (3, name, None, False),
        (4, " é", 9, False),
    ]


def test_compressed_part_files_respect_max_records_per_file(spark, tmp_path):
    max_records = CSV_WRITE_OPTIONS["maxRecordsPerFile"]
    folder = tmp_path / "parts"
    write_csv(
        spark.range(max_records + 1, numPartitions=1), str(folder), **CSV_WRITE_OPTIONS
    )
    parts = [
        gzip.decompress(part.read_bytes()) for part in sorted(folder.glob("part-*"))
    ]
    assert [part.count(b"\n") - 1 for part in parts] == [max_records, 1]


def test_extra_date_formats_are_parsed_only_when_configured(spark, tmp_path):
    date_strings = ["2024-1-15", "2024/01/15", "15.1.2024", "2024-01-15T23:59:59"]
    date_strings += ["2024/02/30", "15x1x2024", "2024-01-15T24:00:00"]
    (tmp_path / "a.csv").write_text("\n".join(["day", *date_strings]))

    def read_dates(*formats):
        df = read_csv(
            spark, str(tmp_path), {"day": FieldType.DATE}, date_formats=formats
        )
        return [row[1:] for row in sorted(collect_rows(df))]

    valid = (date(2024, 1, 15), False)
    malformed = (None, True)
    assert read_dates() == [valid] + [malformed] * 6
    assert (
        read_dates("%Y/%m/%d", "%d.%m.%Y", "%Y-%m-%dT%H:%M:%S")
        == [valid] * 4 + [malformed] * 3
    )
    with pytest.raises(ValueError, match="must have"):
        read_dates("%Y/%m")


def test_mismatched_headers_raise_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,units\na,1\n")
    (tmp_path / "b.csv").write_text("units,name\n2,b\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), FIELDS)


@pytest.mark.parametrize("text", ["name,UNITS\na,1\n", "name;units\na;1\n", ""])
def test_missing_column_raises_error(spark, tmp_path, text):
    with pytest.raises(InputError, match="missing columns .*units"):
        read(spark, tmp_path, text)


def test_missing_file_raises_error(spark, tmp_path):
    with pytest.raises(InputError, match="no input"):
        read_csv(spark, str(tmp_path / "absent.csv"), FIELDS)


def test_read_lines_numbers_lines_across_files(spark, tmp_path):
    (tmp_path / "orders a+b%.csv").write_text("h\n\n1\n")
    (tmp_path / "inventory.csv").write_text("g\r\n2")
    assert sorted(collect_rows(read_lines(spark, str(tmp_path)))) == [
        (1, "inventory.csv", "g"),
        (2, "inventory.csv", "2"),
        (3, "orders a+b%.csv", "h"),
        (4, "orders a+b%.csv", ""),
        (5, "orders a+b%.csv", "1"),
    ]


def test_fingerprint_is_stable_until_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1")
    original = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == original
    (tmp_path / "b.csv").write_text("1")
    assert fingerprint(spark, str(tmp_path)) != original
