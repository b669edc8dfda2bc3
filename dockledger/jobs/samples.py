"""Generate synthetic raw files for trying out or load-testing the jobs without real orders."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.jobs.etl import CsvInputs
from dockledger.sources.feeds import Feeds
from dockledger.sources.synthetic import Assortment, generate_inventory, generate_orders
from dockledger.storage.mart import write_csv

ORDERS_PER_PRODUCT = 70


def write_sample_inputs(
    assortment: Assortment, folder: str, num_orders: int = 2000, seed: int = 42
) -> CsvInputs:
    """Write the CSV folders ``orders`` and ``inventory``, which must not exist yet."""
    inputs = CsvInputs(f"{folder}/orders", f"{folder}/inventory")
    write_csv(generate_orders(assortment, num_orders, seed), inputs.orders)
    write_csv(generate_inventory(assortment.catalog, seed), inputs.inventory)
    return inputs


def synthetic_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic orders for the real products, suppliers and warehouses, 70 per product."""
    feeds = Feeds(spark, folder)
    catalog = feeds.read("product_catalog")
    assortment = Assortment(
        catalog, feeds.read("supplier_list"), feeds.read("warehouse_sites")
    )
    return generate_orders(assortment, ORDERS_PER_PRODUCT * catalog.count())


def synthetic_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic inventory for every product in the real catalog."""
    return generate_inventory(Feeds(spark, folder).read("product_catalog"))
