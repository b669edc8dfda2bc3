"""Tests that the star schema has one row per order and stable surrogate keys across loads."""

from datetime import date

from dockledger.crosscheck import with_cleaned_feeds
from dockledger.jobs.star import star_schema_build
from dockledger.storage.mart import Mart
from tests.support import assert_matches_sql, collect_rows, write_feeds

KEYS = {
    "product_key": "product_id",
    "supplier_key": "supplier",
    "warehouse_key": "warehouse",
    "date_key": "order_date",
}
DENORMALISED_ORDERS_SQL = """
    SELECT row_id, order_id, product_id, c.category AS catalog_category, supplier,
           coalesce(supplier IN (FROM supplier_list), false) AS supplier_listed, warehouse,
           territory, order_date, order_quarter, revenue, is_late
    FROM kept_orders LEFT JOIN product_catalog c USING (product_id)
    LEFT JOIN warehouse_sites USING (warehouse)"""


def test_fact_joined_to_dimensions_matches_source_orders(
    spark, awkward_folder, as_if_large
):
    result = star_schema_build(spark, awkward_folder)
    assert_matches_sql(
        result.drop(*KEYS), with_cleaned_feeds(DENORMALISED_ORDERS_SQL), awkward_folder
    )
    rows = result.collect()
    for surrogate_key, natural_key in KEYS.items():
        key_pairs = {(row[surrogate_key], row[natural_key]) for row in rows}
        surrogate_values, natural_values = map(set, zip(*key_pairs, strict=True))
        assert (
            len(key_pairs) == len(surrogate_values) == len(natural_values)
            and None not in surrogate_values
        )


def test_reload_adds_dimension_members_and_preserves_surrogate_keys(spark, tmp_path):
    mart = Mart(spark, str(tmp_path / "mart"))

    def load_and_get_product_keys(name, orders):
        catalog = [{"product_id": "unsold", "category": "Tools", "unit_price": 1.0}]
        folder = write_feeds(
            tmp_path / name, raw_orders=orders, product_catalog=catalog
        )
        assert star_schema_build(spark, folder, mart.folder).count() == len(orders)
        products_df = spark.read.parquet(mart.table_path("dim_product"))
        return dict(collect_rows(products_df, "product_id", "product_key"))

    initial_keys = load_and_get_product_keys(
        "first",
        [{"product_id": "M"}, {"product_id": "gone", "order_date": "2024-01-18"}],
    )
    assert initial_keys == {None: 0, "M": 1, "gone": 2, "unsold": 3}
    assert load_and_get_product_keys(
        "second", [{"product_id": "A"}, {"product_id": "M"}, {}]
    ) == initial_keys | {"A": 4, "P1": 5}
    dates_by_key = dict(
        collect_rows(
            spark.read.parquet(mart.table_path("dim_date")), "date_key", "order_date"
        )
    )
    assert dates_by_key == {0: None} | {
        20240100 + day: date(2024, 1, day) for day in range(15, 19)
    }
