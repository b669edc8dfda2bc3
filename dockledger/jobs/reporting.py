"""Write the cleaned tables and publish the standard reports from them."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators.orders import clean_orders
from dockledger.operators.totals import SharedTotals
from dockledger.plans.reports import GROUPINGS, all_reports
from dockledger.registry import query
from dockledger.session import run_concurrently
from dockledger.sources.feeds import Feeds
from dockledger.storage.mart import Mart, control_totals
from dockledger.storage.scratch import scratch_tables


@query
def orders_clean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the orders table with the cleaned order feed."""
    with scratch_tables(spark) as store:
        orders = clean_orders(Feeds(spark, folder).read("raw_orders"), store=store)
        return Mart(spark, output).replace_orders(orders)


@query
def inventory_clean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the inventory table with the cleaned inventory feed."""
    return Mart(spark, output).replace_inventory(Feeds(spark, folder).inventory())


def run_reports(mart: Mart, output: Mart | None = None) -> DataFrame:
    """Overwrite the ten report files, read them back and return each one's size and control total.

    Reports are written to the source mart unless ``output`` specifies another one.
    """
    orders = mart.orders()
    inventory = mart.inventory()
    with scratch_tables(mart.spark) as store:
        totals = SharedTotals(orders, GROUPINGS, store)
        reports = (output or mart).export_summaries(
            all_reports(orders, inventory, totals)
        )
    return control_totals(reports).withColumnRenamed("name", "report")


@query
def sql_report_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store both cleaned feeds, then write the ten standard reports from the stored tables."""
    mart = Mart(spark, output)
    run_concurrently(
        spark,
        [
            lambda: orders_clean(spark, folder, mart.folder),
            lambda: inventory_clean(spark, folder, mart.folder),
        ],
    )
    return run_reports(mart)
