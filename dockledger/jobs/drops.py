"""Load CSV file drops from resellers. Any validation error rejects the entire file."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.fields import parse_fields
from dockledger.operators.drops import (
    FIELDS_BY_KIND,
    FILE_METADATA_COLUMNS,
    LINE_FLAG_COLUMNS,
    file_kind,
    validate_files,
    parse_lines,
)
from dockledger.operators.inventory import build_inventory_table
from dockledger.operators.lookup import lookup_join
from dockledger.operators.orders import build_orders_table
from dockledger.registry import query
from dockledger.schemas import INVENTORY_FIELDS, ORDER_FIELDS
from dockledger.sources.feeds import Feeds
from dockledger.storage.mart import Mart
from dockledger.storage.scratch import materialize

log = logging.getLogger(__name__)


def _parse_accepted_files(lines: DataFrame, kind: str, mart: Mart) -> DataFrame:
    """Return parsed rows from accepted files of this kind and export a report of rejected files."""
    fields = FIELDS_BY_KIND[kind]
    parsed_df = materialize(
        parse_lines(lines.filter(file_kind() == kind))
        .selectExpr(
            "line_id AS row_id", *FILE_METADATA_COLUMNS, *LINE_FLAG_COLUMNS, *fields
        )
        .withColumns(parse_fields(fields))
    )
    validation_df = materialize(validate_files(parsed_df))
    report_name = f"refused_{kind}_files"
    mart.export(report_name, validation_df.filter("NOT accepted").drop("accepted"))
    log.info("refused %s files are listed in %s", kind, mart.csv_path(report_name))
    accepted_files = validation_df.filter("accepted").select("file_name")
    return lookup_join(
        parsed_df.filter("is_data"), accepted_files, "file_name", "inner"
    )


def load_order_drops(lines: DataFrame, mart: Mart) -> DataFrame:
    """Overwrite the orders table with the accepted order files, cleaned as a single batch."""
    return mart.replace_orders(
        build_orders_table(_parse_accepted_files(lines, "orders", mart), "file_name")
    )


def load_inventory_drops(lines: DataFrame, mart: Mart) -> DataFrame:
    """Overwrite the inventory table with all rows from the accepted inventory files."""
    accepted_df = _parse_accepted_files(lines, "inventory", mart)
    return mart.replace_inventory(build_inventory_table(accepted_df, "file_name"))


@query
def csv_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate file drops and report the errors in each rejected file."""
    return validate_files(parse_lines(Feeds(spark, folder).read("csv_lines")))


@query
def orders_csv_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the orders table from file drops and show each order's source file and line."""
    orders = load_order_drops(
        Feeds(spark, folder).read("csv_lines"), Mart(spark, output)
    )
    derived_cols = (
        "is_quantity_outlier",
        "revenue",
        "delivery_variance",
        "is_late",
        "order_yearmonth",
    )
    return orders.selectExpr(
        "row_id AS line_id", "file_name", *ORDER_FIELDS, *derived_cols
    )


@query
def inventory_csv_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the inventory table from file drops and show each row's source file and line."""
    inventory = load_inventory_drops(
        Feeds(spark, folder).read("csv_lines"), Mart(spark, output)
    )
    derived_cols = ("below_reorder", "inventory_value")
    return inventory.selectExpr(
        "row_id AS line_id", "file_name", *INVENTORY_FIELDS, *derived_cols
    )
