"""Parse, clean and deduplicate raw inventory rows and monthly stock snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.functions.amounts import round_half_even
from dockledger.functions.fields import parse_fields
from dockledger.operators.dedupe import Deduplicator
from dockledger.schemas import (
    INVENTORY_FIELDS,
    INVENTORY_TABLE,
    column_names,
    require_columns,
)

FIRST_PER_PRODUCT = Deduplicator(key=("product_id",), order=("row_id",))
LATEST_PER_PRODUCT_DAY = Deduplicator(
    key=("product_id", "snapshot_date"), order=("row_id",), highest=True
)
LATEST_SNAPSHOT = Deduplicator(
    key=("product_id",), order=("snapshot_date", "row_id"), highest=True
)


def parse_inventory(raw_df: DataFrame) -> DataFrame:
    """Parse the six inventory fields into typed values, preserving all rows and other columns."""
    require_columns(raw_df, INVENTORY_FIELDS, "inventory")
    return raw_df.withColumns(parse_fields(INVENTORY_FIELDS))


def enrich_inventory(parsed_df: DataFrame) -> DataFrame:
    """Add the inventory value and the reorder flag, which is 0 if stock or reorder level is null."""
    return parsed_df.withColumns(
        {
            "below_reorder": F.expr("IF(stock_on_hand < reorder_level, 1, 0)"),
            "inventory_value": round_half_even("stock_on_hand * unit_cost", 2),
        }
    )


def build_inventory_table(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the inventory table from parsed rows."""
    return enrich_inventory(parsed_df).selectExpr(
        *column_names(INVENTORY_TABLE), *extra_columns
    )


def clean_inventory(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the inventory table from raw rows, retaining duplicate and null product IDs."""
    return build_inventory_table(parse_inventory(raw_df), *extra_columns)


def deduplicate_inventory(inventory: DataFrame) -> DataFrame:
    """Keep the first row per non-null product ID, so that joins to orders do not fan out."""
    return FIRST_PER_PRODUCT.pick(inventory.filter("product_id IS NOT NULL"))


def clean_snapshot_rows(raw_snapshots: DataFrame) -> DataFrame:
    """Clean stock snapshots and drop those with a null product ID, without deduplicating."""
    return enrich_inventory(parse_inventory(raw_snapshots)).filter(
        "product_id IS NOT NULL"
    )


def clean_snapshots(raw_snapshots: DataFrame) -> DataFrame:
    """Clean stock snapshots and keep the last one received per product and day."""
    return LATEST_PER_PRODUCT_DAY.pick(clean_snapshot_rows(raw_snapshots))


def with_shortage_end_date(snapshots: DataFrame) -> DataFrame:
    """Add ``ended_on``: the product's earliest current or later snapshot date with no shortage.

    Consecutive snapshots below the reorder level share this date, which is null while the shortage
    is ongoing. A product has at most one snapshot per day, so the date range bounds the window size.
    """
    latest_first = Window.partitionBy("product_id").orderBy(F.desc("snapshot_date"))
    end_date = F.expr("min(IF(below_reorder = 0, snapshot_date, NULL))").over(
        latest_first
    )
    return snapshots.withColumn("ended_on", end_date)
