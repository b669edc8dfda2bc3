"""The batch jobs' data mart: Parquet tables for Spark and CSV files for dashboards."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockledger.functions.amounts import money_sum
from dockledger.functions.csv_text import CSV_DIALECT, format_plain_number
from dockledger.schemas import INVENTORY_TABLE, ORDERS_TABLE, InputError
from dockledger.session import run_concurrently, sortable_splits
from dockledger.storage.files import (
    PARQUET_WRITE_OPTIONS,
    REPLACED_DIR,
    Location,
    writer_with_success_marker,
)
from dockledger.storage.scratch import create_scratch_dir

# Every output has one of these columns. Its sum is the output's control total.
_AMOUNT_COLUMNS = ("total_revenue", "monthly_revenue", "revenue", "inventory_value")

# Unit counts: whole numbers in these columns are formatted without a decimal point.
_UNIT_COLUMNS = ("quantity", "total_units_sold")


def row_checksum(columns: Iterable[str]) -> str:
    """Return a SQL aggregate that computes an order-independent checksum of the rows."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return f"string(sum(CAST(xxhash64({hash_args}) AS DECIMAL(20))))"


def format_doubles_as_decimals(frame: DataFrame) -> DataFrame:
    """Format double columns as decimal strings without scientific notation."""
    formatted = {
        name: format_plain_number(f"`{name}`")
        for name, dtype in frame.dtypes
        if dtype == "double"
    }
    for name in formatted.keys() & _UNIT_COLUMNS:
        int_part = F.substring_index(formatted[name], ".", 1)
        formatted[name] = F.when(F.col(name) == F.rint(name), int_part).otherwise(
            formatted[name]
        )
    return frame.withColumns(formatted)


def write_csv(frame: DataFrame, folder: str, **options: str | int) -> None:
    """Write CSV part files with headers. Reading them in filename order preserves row order.

    Nulls are written as empty fields, empty strings as ``""`` and numbers without an exponent. An
    empty DataFrame still produces a header, and a small sorted result produces a single part file.
    ``options`` are passed to the CSV writer.
    """
    writer = writer_with_success_marker(format_doubles_as_decimals(frame)).options(
        **CSV_DIALECT, **options
    )
    writer.csv(folder, lineSep="\n")


def control_totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per output: ``name``, ``row_count``, ``column_count`` and exact ``amount``."""

    def select_amounts(name: str, df: DataFrame) -> DataFrame:
        amount_col = next(column for column in _AMOUNT_COLUMNS if column in df.columns)
        return df.selectExpr(
            f"'{name}' AS name", "1 AS row", "0 AS width", f"{amount_col} AS amount"
        )

    spark = next(iter(outputs.values())).sparkSession
    metadata_rows = ", ".join(
        f"('{name}', 0, {len(df.columns)}, 0D)" for name, df in outputs.items()
    )
    unioned = reduce(
        DataFrame.union, (select_amounts(name, df) for name, df in outputs.items())
    )
    return (
        unioned.union(spark.sql(f"VALUES {metadata_rows}").coalesce(1))
        .groupBy("name")
        .agg(
            F.expr("sum(row) AS row_count"),
            F.expr("max(width) AS column_count"),
            money_sum("amount").alias("amount"),
        )
    )


class Mart:
    """Named outputs at stable paths::

        <folder>/tables/<name>                Parquet tables
        <folder>/outputs/<name>.csv           summaries, each a single file
        <folder>/data/processed/<name>.csv    exports of any size, each a directory of part files

    Outputs are staged and then renamed into place, so readers never see partial writes and are
    unaffected by failed jobs. If the content is unchanged, the existing output is kept. Otherwise
    it is archived and replaced. If ``folder`` is omitted, the mart uses a temporary directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or create_scratch_dir(spark)).rstrip("/")

    def table_path(self, name: str) -> str:
        """Return the table's directory."""
        return f"{self.folder}/tables/{_validate_name(name)}"

    def csv_path(self, name: str) -> str:
        """Return the summary file's path if it exists, otherwise the export directory."""
        path = self._summary_path(name)
        return path if Location(self.spark, path).exists() else self._export_path(name)

    def has_table(self, name: str) -> bool:
        """Return whether the named table exists."""
        return Location(self.spark, self.table_path(name)).exists()

    def has_export(self, name: str) -> bool:
        """Return whether the named summary or export exists."""
        return Location(self.spark, self.csv_path(name)).exists()

    def superseded_folders(self) -> list[str]:
        """List archived outputs for a retention job to expire."""
        archive_dir = f"{self.folder}/{REPLACED_DIR}"
        return [
            f"{archive_dir}/{name}"
            for name in Location(self.spark, archive_dir).folders()
        ]

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the stored table."""
        path = self.table_path(name)
        writer = writer_with_success_marker(df).options(**PARQUET_WRITE_OPTIONS)
        self._replace(path, writer.parquet, self.spark.read.parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_orders(self, orders: DataFrame) -> DataFrame:
        """Write cleaned orders, one file per task, each sorted by date for data skipping."""
        with sortable_splits(self.spark):
            return self.replace_table(
                "orders", orders.sortWithinPartitions("order_date")
            )

    def replace_inventory(self, inventory: DataFrame) -> DataFrame:
        """Write the cleaned inventory."""
        return self.replace_table("inventory", inventory)

    def orders(self) -> DataFrame:
        """Read the orders table."""
        return self._table("orders", ORDERS_TABLE)

    def inventory(self) -> DataFrame:
        """Read the inventory table."""
        return self._table("inventory", INVENTORY_TABLE)

    def _table(self, name: str, ddl: str) -> DataFrame:
        if not self.has_table(name):
            raise InputError(f"no table {name} in {self.folder}; write it first")
        return self.spark.read.schema(ddl).parquet(self.table_path(name))

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with the ``orders`` and ``inventory`` tables registered as temp views."""
        self.orders().createOrReplaceTempView("orders")
        self.inventory().createOrReplaceTempView("inventory")
        return self.spark.sql(statement)

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the multi-part CSV export ``name`` and read it back."""

        def read_raw_csv(path: str) -> DataFrame:
            return self.spark.read.options(**CSV_DIALECT).csv(
                path, multiLine=True, lineSep="\n"
            )

        self._replace(self._export_path(name), partial(write_csv, df), read_raw_csv)
        return self._read_csv(self._export_path(name), df.schema)

    def export_summary(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the single CSV file ``name`` with a small DataFrame and read it back."""

        def write(path: str) -> None:
            write_csv(df, f"{path}.parts")
            header = f"{','.join(df.columns)}\n".encode()
            Location(self.spark, path).join_parts(
                Location(self.spark, f"{path}.parts"), header
            )

        self._replace(
            self._summary_path(name),
            write,
            partial(self.spark.read.text, wholetext=True),
        )
        return self._read_csv(self._summary_path(name), df.schema)

    def export_summaries(
        self, outputs: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write multiple summaries concurrently."""
        jobs = [partial(self.export_summary, name, df) for name, df in outputs.items()]
        return dict(zip(outputs, run_concurrently(self.spark, jobs), strict=True))

    def exported(self, name: str, schema: StructType) -> DataFrame:
        """Read an existing summary or export."""
        return self._read_csv(self.csv_path(name), schema)

    def _read_csv(self, path: str, schema: StructType) -> DataFrame:
        # Spark reads "" as null unless nullValue is set to another string. "NULL" is a safe
        # sentinel: cleaning converts it to null, so it never appears in an export.
        reader = self.spark.read.options(**CSV_DIALECT, nullValue="NULL")
        return reader.csv(path, schema, multiLine=True, lineSep="\n")

    def _summary_path(self, name: str) -> str:
        return f"{self.folder}/outputs/{_validate_name(name)}.csv"

    def _export_path(self, name: str) -> str:
        return f"{self.folder}/data/processed/{_validate_name(name)}.csv"

    def _replace(
        self, path: str, write: Callable[[str], None], read: Callable[[str], DataFrame]
    ) -> None:
        def fingerprint(output_path: str) -> tuple:
            df = read(output_path)
            return df.dtypes, df.selectExpr(row_checksum(df.columns)).first()

        with Location(self.spark, self.folder).temporary_child(
            "_writing"
        ) as staging_dir:
            staged = f"{staging_dir}/output"
            write(staged)
            if not Location(self.spark, path).exists() or fingerprint(
                path
            ) != fingerprint(staged):
                Location(self.spark, staged).take_place_of(
                    path, f"{self.folder}/{REPLACED_DIR}"
                )


def _validate_name(name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain output name")
    return name
