"""Parse, deduplicate and enrich raw order rows.

Step order affects the result. Unusable rows are filtered before deduplication, so a valid duplicate
is kept over an invalid first record. Outlier statistics are computed on the deduplicated rows only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.amounts import round_half_even
from dockledger.functions.dates import month_label
from dockledger.functions.fields import parse_field, parse_fields
from dockledger.functions.text import normalise_status
from dockledger.operators.dedupe import Deduplicator
from dockledger.operators.outliers import flag_high_outliers
from dockledger.schemas import (
    ORDER_FIELDS,
    ORDERS_TABLE,
    FieldType,
    column_names,
    require_columns,
)
from dockledger.storage.scratch import Store, materialize

# Default for orders with no contact email.
PLACEHOLDER_EMAIL = "unknown@client.com"

# A delivery more than this many days later than promised is an anomaly.
ANOMALY_DAYS = 7

IS_USABLE = "quantity IS NOT NULL AND unit_price IS NOT NULL"
IS_NOT_CANCELLED = "status IS DISTINCT FROM 'Cancelled'"

FIRST_PER_ORDER = Deduplicator(key=("order_id",), order=("row_id",))


def parse_orders(raw_df: DataFrame) -> DataFrame:
    """Parse the 13 order fields into typed values, preserving all rows and other columns."""
    require_columns(raw_df, ORDER_FIELDS, "orders")
    return raw_df.withColumns(parse_fields(ORDER_FIELDS))


def deduplicate_usable_orders(parsed_df: DataFrame) -> DataFrame:
    """For each order ID, keep the row with the lowest ``row_id`` that has a quantity and a price."""
    return FIRST_PER_ORDER.pick(parsed_df, eligible=IS_USABLE)


def enrich_orders(parsed_df: DataFrame) -> DataFrame:
    """Fill in defaults, normalise the status and add the revenue, delivery and calendar columns.

    An order with a null delivery variance counts as on time.
    """
    variance = "actual_delivery_days - promised_delivery_days"
    discount = "coalesce(discount, 0D)"
    return parsed_df.withColumns(
        {
            "discount": F.expr(discount),
            "status": normalise_status(),
            "contact_email": F.expr(f"coalesce(contact_email, '{PLACEHOLDER_EMAIL}')"),
            "revenue": round_half_even(f"quantity * unit_price * (1 - {discount})", 2),
            "delivery_variance": F.expr(variance),
            "is_late": F.expr(f"IF({variance} > 0, 1, 0)"),
            "on_time_flag": F.expr(f"IF({variance} > 0, 0, 1)"),
            "order_year": F.expr("year(order_date)"),
            "order_month": F.expr("month(order_date)"),
            "order_quarter": F.expr("quarter(order_date)"),
            "order_month_name": F.expr("monthname(order_date)"),
            "order_yearmonth": month_label("order_date"),
        }
    )


def usable_orders(raw_df: DataFrame) -> DataFrame:
    """Return cleaned orders that have a quantity and a price, without deduplicating."""
    return enrich_orders(parse_orders(raw_df).filter(IS_USABLE))


def kept_orders(raw_df: DataFrame) -> DataFrame:
    """Return cleaned, deduplicated orders without the outlier flag, which needs an extra pass."""
    return enrich_orders(deduplicate_usable_orders(parse_orders(raw_df)))


def delayed_orders(raw_df: DataFrame, threshold_days: int = ANOMALY_DAYS) -> DataFrame:
    """Return the :func:`kept_orders` delivered more than ``threshold_days`` later than promised.

    The remaining rows still take part in deduplication, but the fields it does not need are set
    to null to reduce shuffle size.
    """
    actual_days = parse_field("actual_delivery_days", FieldType.WHOLE)
    promised_days = parse_field("promised_delivery_days", FieldType.WHOLE)
    detail_cols = [
        name
        for name in ORDER_FIELDS
        if name not in ("order_id", "quantity", "unit_price")
    ]
    pruned_df = (
        raw_df.withColumn("_is_delayed", actual_days - promised_days > threshold_days)
        .withColumns(
            {name: F.expr(f"IF(_is_delayed, {name}, NULL)") for name in detail_cols}
        )
        .drop("_is_delayed")
    )
    return kept_orders(pruned_df).filter("delivery_variance IS NOT NULL")


def flag_quantity_outliers(orders: DataFrame) -> DataFrame:
    """Add ``is_quantity_outlier``, using a threshold computed over all input orders."""
    return flag_high_outliers(orders, "quantity", "is_quantity_outlier")


def build_orders_table(
    parsed_df: DataFrame, *extra_columns: str, store: Store = materialize
) -> DataFrame:
    """Build the orders table from parsed rows.

    The deduplicated rows are materialized, so computing the outlier threshold reads one column
    instead of repeating the deduplication.
    """
    selected_df = parsed_df.select("row_id", *ORDER_FIELDS, *extra_columns)
    deduplicated_df = FIRST_PER_ORDER.pick_stored(
        selected_df, store, eligible=IS_USABLE
    )
    orders = flag_quantity_outliers(enrich_orders(deduplicated_df))
    return orders.selectExpr(*column_names(ORDERS_TABLE), *extra_columns)


def clean_orders(
    raw_df: DataFrame, *extra_columns: str, store: Store = materialize
) -> DataFrame:
    """Build the orders table from raw rows, whose sequence is given by ``row_id``."""
    return build_orders_table(parse_orders(raw_df), *extra_columns, store=store)


def regular_demand(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the product, date and quantity of the orders used for demand planning.

    Excludes cancelled orders, non-positive or outlier quantities, and null products or dates.
    """
    columns = ("product_id", "order_date", "quantity", *extra_columns)
    is_demand = f"quantity > 0 AND {IS_NOT_CANCELLED} AS counts"
    return (
        flag_quantity_outliers(materialize(orders.selectExpr(*columns, is_demand)))
        .filter("counts AND is_quantity_outlier = 0")
        .dropna(subset=["product_id", "order_date"])
        .select(*columns)
    )
