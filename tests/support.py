"""Test helpers for building small feeds and comparing results."""

import math
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dockledger.session import settings
from dockledger.sources.feeds import FEEDS

# Force the query plans used for large inputs: no automatic broadcasts or partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 5,
}

# Total size of the emails in :func:`make_padded_orders`, roughly the cost of shuffling them once.
BULK_BYTES = 1_000_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Default values for synthetic order and inventory records.
_DEFAULT_ORDER = {
    "product_id": "P1",
    "category": "Tools",
    "supplier": "Acme",
    "warehouse": "North",
    "quantity": "1",
    "unit_price": "10",
    "discount": "0",
    "order_date": "2024-01-15",
    "promised_delivery_days": "5",
    "actual_delivery_days": "5",
    "status": "Delivered",
    "contact_email": "buyer@example.com",
}
_DEFAULT_STOCK = {
    "product_id": "P1",
    "category": "Tools",
    "stock_on_hand": "50",
    "reorder_level": "10",
    "unit_cost": "2",
    "last_restocked": "2024-01-01",
}
_DEFAULTS = {
    "raw_orders": {
        **_DEFAULT_ORDER,
        "source_file": "a.csv",
        "received_at": datetime(2024, 1, 16),
    },
    "order_changes": {**_DEFAULT_ORDER, "op": "U", "changed_at": datetime(2024, 2, 1)},
    "raw_inventory": _DEFAULT_STOCK,
    "inventory_snapshots": {**_DEFAULT_STOCK, "snapshot_date": date(2024, 1, 1)},
}


def arrow_schema(ddl: str) -> pa.Schema:
    columns = (column.split() for column in ddl.split(", "))
    return pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)


def frame(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def make_feed_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a feed's Arrow table from defaults and per-row overrides. IDs increment from 1."""
    schema = arrow_schema(FEEDS[name])
    records = []
    for row_number, row in enumerate(rows, 1):
        ids = {schema.names[0]: row_number, "order_id": f"O{row_number}"}
        record = {**ids, **_DEFAULTS.get(name, {}), **row}
        for column in schema:
            if column.type == pa.string() and record.get(column.name) is not None:
                record[column.name] = str(record[column.name])
        records.append(record)
    return pa.Table.from_pylist(records, schema)


def feed(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of :func:`make_feed_table` as a DataFrame."""
    return spark.createDataFrame(make_feed_table(name, rows), FEEDS[name])


def make_padded_orders() -> list[dict]:
    """Generate 1,000 synthetic orders padded with long, random ``contact_email`` values."""
    rng = random.Random(7)
    return [
        {"contact_email": rng.randbytes(BULK_BYTES // 2000).hex()} for _ in range(1000)
    ]


def write_feeds(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write every feed to a folder as Parquet. Unspecified feeds are written empty."""
    folder.mkdir(exist_ok=True)
    for name in FEEDS:
        pq.write_table(
            make_feed_table(name, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values, then by rounded floats, with nulls first."""

    def sort_key(row: Sequence) -> tuple:
        exact = [
            (0,) if isinstance(value, float | None) else (1, value) for value in row
        ]
        return exact, [
            round(value, 4) if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found: Iterable, expected: Iterable, ordered=False) -> None:
    normalize = list if ordered else in_order
    found = normalize(found)
    expected = normalize(expected)
    for row, expected_row in zip(found, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def run_duckdb(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in FEEDS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_matches_sql(
    df: DataFrame, statement: str, folder: str, ordered=False
) -> None:
    """Assert that Spark and DuckDB return the same column names, column types and rows."""
    expected = run_duckdb(statement, folder)
    columns = [(name, _ARROW_TYPES[dtype]) for name, dtype in df.dtypes]
    assert columns == [
        (column.name, column.type) for column in expected.schema
    ], columns
    assert_same_rows(to_tuples(df.toArrow()), to_tuples(expected), ordered)


@contextmanager
def recorded_plans(spark: SparkSession):
    """Yield a list that is populated on exit with the physical plans of the block's queries."""

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        latest = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return {
            run.executionId(): run for run in map(latest.apply, range(latest.size()))
        }

    baseline_id = max(get_recent_executions(), default=-1)
    plans = []
    with settings(spark, {"spark.sql.maxMetadataStringLength": 5000}):
        yield plans
    plans += [
        run.physicalPlanDescription()
        for run_id, run in get_recent_executions().items()
        if run_id > baseline_id
    ]


def measure_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Run a job and return its rows and the number of shuffle bytes written."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline_bytes = get_total_shuffle_bytes()
    return job().collect(), get_total_shuffle_bytes() - baseline_bytes


def file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def stopping_at(owner: type, method: str, call: int):
    """Inject a failure on the nth call to a method, simulating a job killed just before it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise ConnectionError("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
