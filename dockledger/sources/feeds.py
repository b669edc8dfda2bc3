"""Batch and streaming readers for a directory of Parquet feeds."""

from collections.abc import Iterable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dockledger.operators.inventory import clean_inventory, clean_snapshots
from dockledger.operators.orders import kept_orders
from dockledger.schemas import (
    INVENTORY_FIELDS,
    ORDER_FIELDS,
    InputError,
    column_names,
    raw_ddl,
    require_columns,
)
from dockledger.storage.files import Location

# The first column of each feed is its primary key. Timestamps are UTC.
FEEDS = {
    "raw_orders": (
        f"row_id bigint, source_file string, received_at timestamp_ntz, {raw_ddl(ORDER_FIELDS)}"
    ),
    "order_changes": (
        f"change_id bigint, op string, changed_at timestamp_ntz, {raw_ddl(ORDER_FIELDS)}"
    ),
    "raw_inventory": f"row_id bigint, {raw_ddl(INVENTORY_FIELDS)}",
    "inventory_snapshots": f"row_id bigint, snapshot_date date, {raw_ddl(INVENTORY_FIELDS)}",
    "csv_lines": "line_id bigint, file_name string, line_text string",
    "product_catalog": "product_id string, category string, unit_price double",
    "supplier_list": "supplier string",
    "warehouse_sites": "warehouse string, territory string, latitude double, longitude double",
}

# Spark reads a column missing from a file as null. With a sentinel as the column default, it reads
# that instead. Real feeds never contain these values, so Parquet statistics prune all valid files.
_MISSING_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "bigint": f"{-(2**63) + 1}L",
    "double": "-1.7e308D",
    "date": "DATE '0001-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00'",
}
_DEFAULT_METADATA_KEY = "EXISTS_DEFAULT"

BYTES_PER_MICRO_BATCH = 256 * 1024**3

# Roughly the amount of compressed text one core can parse in the time it takes to launch a stage.
_MIN_BYTES_PER_TASK = 600 * 1024


def _schema_with_sentinels(name: str) -> StructType:
    """Return the feed's schema with :data:`_MISSING_SENTINELS` as defaults for missing columns."""
    schema = StructType.fromDDL(FEEDS[name])
    for field in schema:
        field.metadata = {
            _DEFAULT_METADATA_KEY: _MISSING_SENTINELS[field.dataType.simpleString()]
        }
    return schema


def _required_column(field: StructField) -> Column:
    error_expr = f"raise_error(_metadata.file_path || ': missing columns {field.name}')"
    checked_expr = f"IF({field.name} = {field.metadata[_DEFAULT_METADATA_KEY]}, {error_expr}, {field.name})"
    return F.expr(f"{checked_expr} AS {field.name}")


class Feeds:
    """Reader for the feeds in a directory, each a file or subdirectory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _locate(self, name: str) -> tuple[str, Location]:
        path = f"{self.folder}/{name}.parquet"
        location = Location(self.spark, path)
        if not location.exists():
            raise InputError(f"no feed {name} in {self.folder}")
        return path, location

    def _check_columns(self, name: str, path: str) -> None:
        require_columns(self.spark.read.parquet(path), column_names(FEEDS[name]), name)

    def _check_every_file(self, name: str, path: str) -> None:
        """Check every file for missing columns with a distributed scan.

        Executors read only footers and timestamp columns. Spark cannot push down ``timestamp_ntz``
        predicates, so they run separately to avoid scanning every column in the filter.
        """
        schema = _schema_with_sentinels(name)
        df = self.spark.read.schema(schema).parquet(path)
        predicates = {
            field.name: f"{field.name} = {field.metadata[_DEFAULT_METADATA_KEY]}"
            for field in schema
        }

        def filter_missing(columns: Iterable[str]) -> DataFrame:
            return df.filter(
                " OR ".join(predicates[column] for column in columns) or "false"
            )

        timestamp_cols = [
            column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        other_cols = [column for column in predicates if column not in timestamp_cols]
        if (
            filter_missing(timestamp_cols)
            .select()
            .union(filter_missing(other_cols).select())
            .count()
        ):
            names = ", ".join(
                f"IF({predicate}, '{column}', NULL)"
                for column, predicate in predicates.items()
            )
            message_expr = f"_metadata.file_path || ': missing columns ' || concat_ws(', ', {names})"
            raise InputError(
                filter_missing(predicates).selectExpr(f"min({message_expr})").first()[0]
            )

    def read(self, name: str) -> DataFrame:
        """Read a feed as a batch, after validating that every file has the declared columns."""
        path, location = self._locate(name)
        self._check_columns(name, path)
        if not location.is_file():
            self._check_every_file(name, path)
        return self._share_out(
            self.spark.read.schema(FEEDS[name]).parquet(path), location
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a file stream with bounded micro-batch size.

        A micro-batch fails if it reads a column missing from a file. The error names that file.
        """
        path, location = self._locate(name)
        # An empty directory has no schema to validate yet.
        with suppress(AnalysisException):
            self._check_columns(name, path)
        schema = _schema_with_sentinels(name)
        # By default Spark ignores files more than a week older than the newest it has seen.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
        # File streams require a directory or glob, so pass a single file as a glob pattern.
        source = f"{self.folder}/{{{name}.parquet}}" if location.is_file() else path
        return self._share_out(
            reader.parquet(source).select(*map(_required_column, schema)), location
        )

    def _share_out(self, df: DataFrame, location: Location) -> DataFrame:
        """Repartition a single-file feed that has too few row groups to use the available cores.

        Each row group is read by one task, and parsing fields costs far more than the shuffle.
        """
        if not location.is_file():
            return df
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(cores, location.size() // _MIN_BYTES_PER_TASK)
        if num_partitions > 2 and num_partitions > 2 * location.row_groups():
            return df.repartition(num_partitions, df.columns[0])
        return df

    def orders(self) -> DataFrame:
        """Return the cleaned orders, without the outlier flag."""
        return kept_orders(self.read("raw_orders"))

    def inventory(self) -> DataFrame:
        """Return the cleaned current inventory."""
        return clean_inventory(self.read("raw_inventory"))

    def snapshots(self) -> DataFrame:
        """Return the cleaned inventory snapshots, one row per product and day."""
        return clean_snapshots(self.read("inventory_snapshots"))
