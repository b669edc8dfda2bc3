"""Field definitions and table schemas for orders and inventory."""

from collections.abc import Iterable, Mapping
from enum import Enum

from pyspark.sql import DataFrame


class FieldType(Enum):
    """Logical type of a raw field. The value is its Spark type after parsing."""

    TEXT = "string"
    NUMBER = "double"
    WHOLE = "int"
    DATE = "date"


Fields = Mapping[str, FieldType]

ORDER_FIELDS: Fields = {
    "order_id": FieldType.TEXT,
    "product_id": FieldType.TEXT,
    "category": FieldType.TEXT,
    "supplier": FieldType.TEXT,
    "warehouse": FieldType.TEXT,
    "quantity": FieldType.NUMBER,
    "unit_price": FieldType.NUMBER,
    "discount": FieldType.NUMBER,
    "order_date": FieldType.DATE,
    "promised_delivery_days": FieldType.WHOLE,
    "actual_delivery_days": FieldType.WHOLE,
    "status": FieldType.TEXT,
    "contact_email": FieldType.TEXT,
}

INVENTORY_FIELDS: Fields = {
    "product_id": FieldType.TEXT,
    "category": FieldType.TEXT,
    "stock_on_hand": FieldType.WHOLE,
    "reorder_level": FieldType.WHOLE,
    "unit_cost": FieldType.NUMBER,
    "last_restocked": FieldType.DATE,
}

# Unparseable values in these fields become null; a parse error in any other rejects the file.
LENIENT_FIELDS = ("quantity", "unit_price", "discount")

# Order statuses after normalisation.
KNOWN_STATUSES = ("Delivered", "Pending", "In Transit", "Delayed", "Cancelled")
OPEN_STATUSES = ("Pending", "In Transit", "Delayed")
CLOSED_STATUSES = ("Delivered", "Cancelled")


def raw_ddl(fields: Fields) -> str:
    """Return a DDL schema with every field typed as a string."""
    return ", ".join(f"{name} string" for name in fields)


def typed_ddl(fields: Fields) -> str:
    """Return a DDL schema with each field's parsed type."""
    return ", ".join(
        f"{name} {field_type.value}" for name, field_type in fields.items()
    )


ORDERS_TABLE = (
    f"row_id bigint, {typed_ddl(ORDER_FIELDS)}, is_quantity_outlier int, revenue double, "
    "delivery_variance int, is_late int, on_time_flag int, order_year int, order_month int, "
    "order_quarter int, order_month_name string, order_yearmonth string"
)

INVENTORY_TABLE = f"row_id bigint, {typed_ddl(INVENTORY_FIELDS)}, below_reorder int, inventory_value double"

# Order schema for incrementally updated tables, where flags cannot depend on the full dataset.
ORDER_COLUMNS = (
    f"{typed_ddl(ORDER_FIELDS)}, revenue double, delivery_variance int, is_late int, "
    "order_yearmonth string"
)

SNAPSHOTS_TABLE = (
    f"{typed_ddl(INVENTORY_FIELDS)}, below_reorder int, inventory_value double, "
    "snapshot_date date, row_id bigint"
)


def column_names(ddl: str) -> list[str]:
    """Return the column names of a flat ``name type, name type`` DDL schema."""
    return [column.split()[0] for column in ddl.split(", ")]


def conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns in ``ddl`` and cast them to their declared types."""
    columns = (column.split() for column in ddl.split(", "))
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns)
    )


class InputError(ValueError):
    """Raised when an input does not exist or is missing a required column."""


class InputRejectedError(Exception):
    """Raised when malformed rows abort a load before anything is written."""

    def __init__(self, rows: int, reason: str):
        super().__init__(f"{rows} rows {reason}")
        self.rows = rows


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> None:
    """Raise :class:`InputError` if ``df`` is missing any of the columns (case-sensitive)."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise InputError(f"{source_name}: missing columns {', '.join(missing)}")
