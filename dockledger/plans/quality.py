"""Data quality reports that help upstream producers correct their raw data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.fields import is_malformed, parse_field
from dockledger.functions.text import normalise_status
from dockledger.operators.fuzzy import fuzzy_match_names
from dockledger.operators.lookup import lookup_join
from dockledger.operators.orders import IS_USABLE, parse_orders, usable_orders
from dockledger.operators.outliers import upper_limit_of_histogram
from dockledger.operators.totals import sum_columns
from dockledger.registry import query
from dockledger.schemas import KNOWN_STATUSES, ORDER_FIELDS, FieldType
from dockledger.sources.feeds import Feeds
from dockledger.storage.mart import Mart
from dockledger.storage.scratch import materialize

# A missing discount defaults to 0, so that field is never null.
NULL_COUNTS = {
    name: f"count_if({name} IS NULL)" for name in ORDER_FIELDS if name != "discount"
}


def null_profile(typed_orders: DataFrame) -> DataFrame:
    """Return the null count for each field that contains nulls."""
    counts = typed_orders.selectExpr(
        *(f"{expr} AS {name}" for name, expr in NULL_COUNTS.items())
    )
    profile = counts.unpivot([], list(NULL_COUNTS), "column_name", "null_count")
    return profile.filter("null_count > 0")


@query
def orders_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing or unparseable values per order field."""
    return null_profile(parse_orders(Feeds(spark, folder).read("raw_orders")))


def audit_counts(typed_orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row of audit counts covering all input rows for the orders and inventory tables.

    Orders are scanned once and aggregated by ID, then by the retained row's quantity. Only the
    resulting histogram is materialized.
    """
    histogram = materialize(
        typed_orders.groupBy("order_id")
        .agg(
            F.expr("count(*) AS loaded"),
            F.expr(f"count_if({IS_USABLE}) AS usable"),
            F.expr(f"min_by(quantity, IF({IS_USABLE}, row_id, NULL)) AS quantity"),
        )
        .groupBy("quantity")
        .agg(*sum_columns("loaded", "usable"), F.expr("count(quantity) AS kept"))
    )
    upper_limit = upper_limit_of_histogram(histogram, "quantity", "kept")
    inventory_flags = inventory.selectExpr("1 AS listed", "below_reorder")
    metrics = {
        "orders_loaded": "loaded",
        "unusable_dropped": "loaded - usable",
        "duplicates_removed": "usable - kept",
        "orders_kept": "kept",
        "quantity_outliers": "IF(quantity > upper_limit, kept, 0)",
        "inventory_loaded": "listed",
        "below_reorder_rows": "below_reorder",
    }
    return (
        histogram.withColumn("upper_limit", upper_limit)
        .unionByName(inventory_flags, allowMissingColumns=True)
        .selectExpr(
            *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
        )
    )


@query
def etl_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report ETL audit counts for loaded, dropped, duplicate, retained and flagged rows."""
    feeds = Feeds(spark, folder)
    return audit_counts(parse_orders(feeds.read("raw_orders")), feeds.inventory())


def rejected_rows(raw_orders: DataFrame) -> DataFrame:
    """Return raw rows rejected by cleaning, with the ``reason`` and the order's ``kept_row_id``."""
    error = F.when(
        parse_field("quantity", FieldType.NUMBER).isNull(), "bad_quantity"
    ).when(parse_field("unit_price", FieldType.NUMBER).isNull(), "bad_unit_price")
    # An empty string is never a valid ID, so it is a safe sentinel for null join keys.
    keyed_orders = raw_orders.withColumns(
        {
            "_id": F.coalesce(parse_field("order_id", FieldType.TEXT), F.lit("")),
            "_fault": error,
        }
    )
    ids_with_rejects = (
        keyed_orders.groupBy("_id")
        .agg(
            F.expr("min(IF(_fault IS NULL, row_id, NULL)) AS kept_row_id"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1 OR kept_row_id IS NULL")
        .drop("copies")
    )
    return (
        lookup_join(keyed_orders, materialize(ids_with_rejects), "_id", "inner")
        .filter("row_id IS DISTINCT FROM kept_row_id")
        .selectExpr(
            *raw_orders.columns,
            "coalesce(_fault, 'duplicate') AS reason",
            "kept_row_id",
        )
    )


@query
def orders_rejected_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write rejected order rows to the quarantine table and return their rejection reasons."""
    rejected = rejected_rows(Feeds(spark, folder).read("raw_orders"))
    quarantine = Mart(spark, output).replace_table("orders_quarantine", rejected)
    order_id = parse_field("order_id", FieldType.TEXT).alias("order_id")
    return quarantine.select("row_id", "source_file", order_id, "reason", "kept_row_id")


def unparseable_values(raw_df: DataFrame, id_column: str) -> DataFrame:
    """Count each malformed raw value per order field. Rows with the same ID are counted once."""
    malformed_exprs = {
        name: F.when(is_malformed(name, field_type), F.col(name))
        for name, field_type in ORDER_FIELDS.items()
        if field_type is not FieldType.TEXT
    }
    return (
        raw_df.withColumns(malformed_exprs)
        .unpivot(id_column, list(malformed_exprs), "column_name", "raw_text")
        .filter("raw_text IS NOT NULL")
        .groupBy("column_name", "raw_text")
        .agg(
            F.count_distinct(id_column).alias("row_count"),
            F.min(id_column).alias("first_id"),
        )
    )


@query
def unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report the raw text of unparseable numbers and dates in orders and the change log."""
    feeds = Feeds(spark, folder)
    malformed_dfs = (
        unparseable_values(feeds.read(name), id_column).selectExpr(
            f"'{name}' AS source_table", "*"
        )
        for name, id_column in (
            ("raw_orders", "row_id"),
            ("order_changes", "change_id"),
        )
    )
    return reduce(DataFrame.unionByName, malformed_dfs)


def conflicting_duplicates(raw_orders: DataFrame) -> DataFrame:
    """Return version counts and first and last values for order IDs with multiple valid rows.

    Duplicate IDs are rare, so they are identified first and only their rows are parsed and
    compared.
    """
    counts = raw_orders.groupBy(
        parse_field("order_id", FieldType.TEXT).alias("order_id")
    ).count()
    duplicate_ids = materialize(counts.filter(F.col("count") > 1).select("order_id"))
    duplicates = usable_orders(
        lookup_join(raw_orders, duplicate_ids, "order_id", "inner")
    )
    versions = duplicates.groupBy(*ORDER_FIELDS, "revenue").agg(
        F.expr("count(*) AS copies"),
        F.expr("min(row_id) AS first_id"),
        F.expr("max(row_id) AS last_id"),
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS versions"),
            F.expr("min(first_id) AS first_row_id"),
            F.expr("max(last_id) AS last_row_id"),
            F.expr("min_by(revenue, first_id) AS first_revenue"),
            F.expr("max_by(revenue, last_id) AS last_revenue"),
            F.expr("min_by(status, first_id) AS first_status"),
            F.expr("max_by(status, last_id) AS last_status"),
        )
        .filter("copies > 1")
    )


@query
def duplicate_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate orders and whether their values conflict."""
    return conflicting_duplicates(Feeds(spark, folder).read("raw_orders"))


def status_variants(raw_orders: DataFrame) -> DataFrame:
    """Return each raw status with its normalised value, a known-status flag and its row count."""
    return (
        raw_orders.groupBy(parse_field("status", FieldType.TEXT).alias("raw_status"))
        .agg(F.expr("count(*) AS row_count"))
        .withColumn("status", normalise_status("raw_status"))
        .withColumn("is_known", F.col("status").isin(*KNOWN_STATUSES).eqNullSafe(True))
        .select("raw_status", "status", "is_known", "row_count")
    )


@query
def status_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each distinct raw status and its normalised value."""
    return status_variants(Feeds(spark, folder).read("raw_orders"))


def find_catalog_mismatches(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return orders that do not match the catalog, with the first failed check as ``problem``."""
    catalog_lookup = catalog.selectExpr(
        "product_id", "category AS catalog_category", "unit_price AS catalog_price"
    )
    columns = ("row_id", "order_id", "product_id", "category", "unit_price")
    mismatch_reason = """
        CASE WHEN catalog_category IS NULL THEN 'unknown_product'
             WHEN category IS DISTINCT FROM catalog_category THEN 'category'
             WHEN unit_price != catalog_price THEN 'price'
        END AS problem"""
    return (
        lookup_join(orders.select(*columns), catalog_lookup, "product_id")
        .selectExpr(*columns, "catalog_category", "catalog_price", mismatch_reason)
        .filter("problem IS NOT NULL")
    )


@query
def catalog_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders whose product, category or price does not match the catalog."""
    feeds = Feeds(spark, folder)
    return find_catalog_mismatches(feeds.orders(), feeds.read("product_catalog"))


def match_supplier_names(
    orders: DataFrame, suppliers: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match supplier names on orders to the supplier list within ``max_distance`` edits.

    Unmatched names are retained.
    """
    counts = orders.filter("supplier IS NOT NULL").groupBy("supplier").count()
    return fuzzy_match_names(
        counts, "supplier", suppliers, "supplier", max_distance
    ).selectExpr(
        "supplier",
        "matched_name AS matched_supplier",
        "distance",
        "`count` AS order_rows",
    )


@query
def supplier_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Report the closest known supplier for each supplier name found on orders."""
    feeds = Feeds(spark, folder)
    return match_supplier_names(feeds.orders(), feeds.read("supplier_list"))
