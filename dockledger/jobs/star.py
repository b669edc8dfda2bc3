"""The dashboard's star schema: order facts with product, supplier, warehouse and date dimensions.

Surrogate keys are stable and dimension members are never deleted. Dimensions are written before the
fact table, so referential integrity holds even if the job fails partway through.
"""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.operators.lookup import lookup_join
from dockledger.operators.ordered import Ordering
from dockledger.operators.orders import clean_orders
from dockledger.registry import query
from dockledger.session import run_concurrently
from dockledger.sources.feeds import Feeds
from dockledger.storage.mart import Mart
from dockledger.storage.scratch import scratch_tables

# Surrogate key of the unknown member, which represents null in every dimension.
UNKNOWN_MEMBER_KEY = 0

_DATE_KEY_SQL = f"coalesce(bigint(date_format(order_date, 'yyyyMMdd')), {UNKNOWN_MEMBER_KEY}) AS date_key"
_CALENDAR_COLUMNS = (
    "order_date",
    "order_year",
    "order_quarter",
    "order_month",
    "order_month_name",
    "order_yearmonth",
)


class Dimension(NamedTuple):
    """A dimension ``table``, its surrogate ``key`` and the natural key (``name``) orders use."""

    table: str
    key: str
    name: str
    feed: str
    attributes: tuple[str, ...]


DIMENSIONS = (
    Dimension(
        "dim_product",
        "product_key",
        "product_id",
        "product_catalog",
        ("category AS catalog_category", "unit_price AS list_price"),
    ),
    Dimension("dim_supplier", "supplier_key", "supplier", "supplier_list", ()),
    Dimension(
        "dim_warehouse",
        "warehouse_key",
        "warehouse",
        "warehouse_sites",
        ("territory", "latitude", "longitude"),
    ),
)


def extend_dimension(
    dimension: Dimension, listed: DataFrame, orders: DataFrame, mart: Mart
) -> DataFrame:
    """Assign surrogate keys to new members in ``listed`` or ``orders``; refresh all attributes."""
    table, key, natural_key, _, attributes = dimension
    existing = mart.spark.sql(
        f"SELECT {UNKNOWN_MEMBER_KEY}L AS {key}, string(NULL) AS {natural_key}"
    )
    if mart.has_table(table):
        existing = mart.spark.read.parquet(mart.table_path(table)).select(
            key, natural_key
        )
    incoming = (
        listed.select(natural_key).union(orders.select(natural_key)).dropna().distinct()
    )
    ordering = Ordering(within=(), order=(natural_key,))
    new = ordering.running_totals(
        ordering.slice(incoming.join(existing, natural_key, "left_anti")), place="1"
    )
    max_key = existing.agg(F.max(key)).first()[0]
    members = (
        existing.union(new.selectExpr(f"{max_key} + place", natural_key))
        .join(
            listed.selectExpr(natural_key, *attributes, "true AS is_listed"),
            natural_key,
            "left",
        )
        .fillna({"is_listed": False})
    )
    return mart.replace_table(table, members)


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last order date, plus the unknown member."""
    min_date, max_date = orders.agg(F.min("order_date"), F.max("order_date")).first()
    num_days = (max_date - min_date).days + 1 if min_date else 0
    return (
        orders.sparkSession.range(-1, num_days, numPartitions=1)
        .selectExpr(
            f"IF(id < 0, NULL, DATE '{min_date or date.min}' + int(id)) AS order_date"
        )
        .selectExpr(
            _DATE_KEY_SQL,
            "order_date",
            "year(order_date) AS order_year",
            "quarter(order_date) AS order_quarter",
            "month(order_date) AS order_month",
        )
    )


def build_star_schema(feeds: Feeds, mart: Mart) -> DataFrame:
    """Extend the four dimensions, then overwrite and return ``fact_orders``.

    Each order must match exactly one member of every dimension. Otherwise the job fails and leaves
    the existing fact table unchanged.
    """
    with scratch_tables(mart.spark) as store:
        facts = orders = clean_orders(feeds.read("raw_orders"), store=store)
        dates = build_date_dimension(orders)
        if mart.has_table("dim_date"):
            dates = dates.union(
                mart.spark.read.parquet(mart.table_path("dim_date"))
            ).distinct()
        jobs = [
            partial(extend_dimension, d, feeds.read(d.feed), orders, mart)
            for d in DIMENSIONS
        ]
        tables = run_concurrently(
            mart.spark, [*jobs, partial(mart.replace_table, "dim_date", dates)]
        )
        key_pairs = [(d.key, d.name) for d in DIMENSIONS] + [("date_key", "order_date")]
        for (key, natural_key), members in zip(key_pairs, tables, strict=True):
            _require_unique(members, key, natural_key)
            key_or_error = f"coalesce({key}, raise_error('no member for {natural_key} ' || {natural_key}))"
            facts = lookup_join(
                facts, members.select(key, natural_key), natural_key
            ).withColumn(
                key,
                F.expr(
                    f"IF({natural_key} IS NULL, {UNKNOWN_MEMBER_KEY}, {key_or_error})"
                ),
            )
        facts = facts.drop(*(d.name for d in DIMENSIONS), *_CALENDAR_COLUMNS)
        return mart.replace_table("fact_orders", facts.sortWithinPartitions("date_key"))


def _require_unique(members: DataFrame, key: str, natural_key: str) -> None:
    counts = members.selectExpr(
        "count(*)", f"count(DISTINCT {key})", f"count(DISTINCT {natural_key}) + 1"
    )
    if len(set(counts.first())) > 1:
        raise ValueError(f"a {key} or a {natural_key} stands for more than one member")


@query
def star_schema_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the star schema and return the order facts joined to their four dimensions."""
    mart = Mart(spark, output)
    facts = build_star_schema(Feeds(spark, folder), mart)
    columns_by_table = {
        "dim_product": ("product_key", "product_id", "catalog_category"),
        "dim_supplier": ("supplier_key", "supplier", "is_listed AS supplier_listed"),
        "dim_warehouse": ("warehouse_key", "warehouse", "territory"),
        "dim_date": ("date_key", "order_date", "order_quarter"),
    }
    key_cols, attribute_cols = [], []
    for table, columns in columns_by_table.items():
        members = spark.read.parquet(mart.table_path(table)).selectExpr(*columns)
        facts = lookup_join(facts, members, columns[0], "inner")
        key_cols.append(columns[0])
        attribute_cols += members.columns[1:]
    return facts.select(
        "row_id", "order_id", *key_cols, *attribute_cols, "revenue", "is_late"
    )
