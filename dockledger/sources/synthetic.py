"""Synthetic orders and inventory for demos and load tests.

Values are derived from a hash of the seed and row key, so generation runs in parallel and is
deterministic across clusters and task retries.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.amounts import round_half_even
from dockledger.operators.lookup import lookup_join
from dockledger.operators.ordered import Ordering
from dockledger.session import run_concurrently
from dockledger.storage.scratch import materialize

# Inclusive ranges and relative weights for generated values.
ORDER_DATE_RANGE = (date(2023, 1, 1), date(2024, 12, 31))
QUANTITY_RANGE = (1, 100)
PROMISED_DAYS_RANGE = (3, 14)
DELIVERY_VARIANCE_RANGE = (-2, 10)
DISCOUNT_WEIGHTS = {0.0: 3, 0.05: 1, 0.1: 1, 0.15: 1}
STATUS_WEIGHTS = {
    "Delivered": 3,
    "Pending": 1,
    "In Transit": 1,
    "Delayed": 1,
    "Cancelled": 1,
}
MISSING_EMAIL_PERCENT = 5
RESTOCK_DATE_RANGE = (date(2024, 1, 1), date(2024, 12, 1))
STOCK_LEVEL_RANGE = (50, 500)
REORDER_LEVEL_RANGE = (20, 80)
COST_SHARE_OF_PRICE = 0.6


@dataclass(frozen=True)
class Assortment:
    """Dimension tables for synthetic orders, modelled on the catalog, supplier and site feeds."""

    catalog: DataFrame
    suppliers: DataFrame
    warehouses: DataFrame

    @classmethod
    def invented(
        cls, spark: SparkSession, products: int = 10, partners: int = 5
    ) -> "Assortment":
        """Generate products in five categories, and equal numbers of suppliers and warehouses."""
        catalog = spark.range(1, products + 1).selectExpr(
            "format_string('P%03d', id) AS product_id",
            "concat('Category ', id % 5 + 1) AS category",
            "double(10 + id * 137 % 491) AS unit_price",
        )
        partner_ids = spark.range(1, partners + 1)
        return cls(
            catalog,
            partner_ids.selectExpr("concat('Supplier ', id) AS supplier"),
            partner_ids.selectExpr("concat('Warehouse ', id) AS warehouse"),
        )


@dataclass(frozen=True)
class _RandomSampler:
    """Deterministic hash-based sampler with one independent draw per row and ``salt``."""

    seed: int
    row: str

    def between(self, salt: str, low: int, high: int) -> Column:
        row_hash = F.xxhash64(F.lit(self.seed), F.lit(salt), self.row)
        return F.pmod(row_hash, F.lit(high - low + 1)) + low

    def day(self, salt: str, start: date, end: date) -> Column:
        return F.date_add(
            F.lit(start), self.between(salt, 0, (end - start).days).cast("int")
        )

    def weighted(self, salt: str, weights: dict) -> Column:
        population = [value for value, weight in weights.items() for _ in range(weight)]
        return F.element_at(
            F.lit(population), self.between(salt, 1, len(population)).cast("int")
        )


def _index_choices(choices: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return ``choices`` with a 1-based index column ``lot``, along with its row count."""
    ordering = Ordering(within=(), order=(key,))
    indexed = materialize(ordering.running_totals(ordering.slice(choices), lot="1"))
    return indexed, indexed.count()


def generate_orders(
    assortment: Assortment, count: int = 2000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` orders with all 13 fields at list price. Empty dimensions yield nulls."""
    spark = assortment.catalog.sparkSession
    sampler = _RandomSampler(seed, "id")
    choices = {
        "product_id": assortment.catalog.select("product_id", "category", "unit_price"),
        "supplier": assortment.suppliers.select("supplier"),
        "warehouse": assortment.warehouses.select("warehouse"),
    }
    indexed = run_concurrently(
        spark, [partial(_index_choices, choices[key], key) for key in choices]
    )
    orders = spark.range(1, count + 1)
    for key, (lookup_df, size) in zip(choices, indexed, strict=True):
        keyed_orders = orders.withColumn("lot", sampler.between(key, 1, max(size, 1)))
        orders = lookup_join(keyed_orders, lookup_df, "lot", spread_by="id")

    promised_days = sampler.between("promise", *PROMISED_DAYS_RANGE)
    actual_days = promised_days + sampler.between("variance", *DELIVERY_VARIANCE_RANGE)
    has_email = sampler.between("email", 1, 100) > MISSING_EMAIL_PERCENT
    return orders.select(
        F.format_string("ORD-%05d", "id").alias("order_id"),
        "product_id",
        "category",
        "supplier",
        "warehouse",
        sampler.between("quantity", *QUANTITY_RANGE).cast("int").alias("quantity"),
        "unit_price",
        sampler.weighted("discount", DISCOUNT_WEIGHTS).alias("discount"),
        sampler.day("day", *ORDER_DATE_RANGE).alias("order_date"),
        promised_days.cast("int").alias("promised_delivery_days"),
        actual_days.cast("int").alias("actual_delivery_days"),
        sampler.weighted("status", STATUS_WEIGHTS).alias("status"),
        F.when(has_email, F.format_string("buyer%d@example.com", "id")).alias(
            "contact_email"
        ),
    )


def generate_inventory(catalog: DataFrame, seed: int = 42) -> DataFrame:
    """Generate one row with the six inventory fields for each catalog product."""
    sampler = _RandomSampler(seed, "product_id")
    return catalog.select(
        "product_id",
        "category",
        sampler.between("stock", *STOCK_LEVEL_RANGE).cast("int").alias("stock_on_hand"),
        sampler.between("reorder", *REORDER_LEVEL_RANGE)
        .cast("int")
        .alias("reorder_level"),
        round_half_even(f"unit_price * {COST_SHARE_OF_PRICE}D", 2).alias("unit_cost"),
        sampler.day("restock", *RESTOCK_DATE_RANGE).alias("last_restocked"),
    )
