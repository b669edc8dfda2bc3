"""Change data capture (CDC): derive current orders from a log of inserts, updates and deletes."""

from pyspark.sql import DataFrame

from dockledger.operators.dedupe import Deduplicator
from dockledger.operators.orders import (
    IS_USABLE,
    enrich_orders,
    deduplicate_usable_orders,
    parse_orders,
)
from dockledger.schemas import ORDER_FIELDS

LATEST_CHANGE = Deduplicator(
    key=("order_id",), order=("changed_at", "change_id"), highest=True
)

# Loaded rows have no change timestamp, so any change supersedes them. Among loaded rows, the
# lowest row_id is kept.
CURRENT_VERSION = Deduplicator(
    LATEST_CHANGE.key, (*LATEST_CHANGE.order, "~row_id"), highest=True
)

# CDC metadata stored alongside the order fields. Deleted orders are kept as tombstones so that a
# late-arriving older change or loaded row cannot reinsert them.
CHANGE_COLUMNS = (
    "change_id bigint, changed_at timestamp_ntz, is_deleted boolean, row_id bigint"
)

_IS_APPLICABLE = f"is_deleted OR {IS_USABLE}"


def _parse_changes(raw_changes: DataFrame) -> DataFrame:
    changes = parse_orders(raw_changes).filter("order_id IS NOT NULL")
    return changes.selectExpr(
        *ORDER_FIELDS,
        "change_id",
        "changed_at",
        "op = 'D' AS is_deleted",
        "CAST(NULL AS BIGINT) AS row_id",
    )


def _parse_loads(raw_orders: DataFrame) -> DataFrame:
    orders = parse_orders(raw_orders).filter("order_id IS NOT NULL")
    return orders.selectExpr(
        *ORDER_FIELDS,
        "CAST(NULL AS BIGINT) AS change_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "false AS is_deleted",
        "row_id",
    )


def clean_changes(raw_changes: DataFrame) -> DataFrame:
    """Return changes that have an order ID and either are deletes or can be priced."""
    return enrich_orders(_parse_changes(raw_changes).filter(_IS_APPLICABLE))


def clean_loads(raw_orders: DataFrame) -> DataFrame:
    """Return loaded rows with an order ID that can be priced, in the :func:`clean_changes` schema."""
    return enrich_orders(_parse_loads(raw_orders).filter(IS_USABLE))


def orders_as_changes(raw_orders: DataFrame) -> DataFrame:
    """Return cleaned, deduplicated orders that have an ID, in the :func:`clean_changes` schema."""
    return enrich_orders(deduplicate_usable_orders(_parse_loads(raw_orders)))


def current_orders(raw_orders: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Apply all changes and return the current orders, without persisting anything.

    A single shuffle selects each order's latest change, falling back to its first loaded row.
    """
    versions = _parse_loads(raw_orders).unionByName(_parse_changes(raw_changes))
    current_versions = CURRENT_VERSION.pick(versions, eligible=_IS_APPLICABLE)
    return enrich_orders(current_versions.filter("NOT is_deleted")).drop(
        "row_id", "is_deleted"
    )
