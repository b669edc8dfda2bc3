"""Full load: read order and inventory CSV files and write tables, cleaned files and KPI exports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockledger import __version__
from dockledger.operators.inventory import build_inventory_table
from dockledger.operators.orders import IS_USABLE, build_orders_table
from dockledger.operators.tally import ObservedMetrics
from dockledger.operators.totals import SharedTotals
from dockledger.plans.kpis import all_exports
from dockledger.plans.quality import NULL_COUNTS
from dockledger.plans.reports import GROUPINGS, all_reports
from dockledger.schemas import (
    INVENTORY_FIELDS,
    INVENTORY_TABLE,
    ORDER_FIELDS,
    ORDERS_TABLE,
    InputRejectedError,
    column_names,
)
from dockledger.session import run_concurrently, sortable_splits
from dockledger.sources.csv_files import read_csv
from dockledger.storage.files import PARQUET_WRITE_OPTIONS
from dockledger.storage.mart import Mart, control_totals, row_checksum
from dockledger.storage.publication import Publication
from dockledger.storage.scratch import scratch_tables

log = logging.getLogger(__name__)

REFUSED = "refused"

# These grow with the input, so they are folders of part files. Other CSV outputs are single files.
CLEANED_FILES = ("orders_cleaned", "inventory_cleaned")


@dataclass(frozen=True)
class CsvInputs:
    """Input paths and read options. Each path is a CSV file with a header, or a folder of them.

    Deduplication keeps each order's first occurrence in file order or, if ``position_column`` names
    a row number column, the one with the lowest number. Dates must be year-month-day or match one
    of the additional ``date_formats``, such as ``%Y/%m/%d``.
    """

    orders: str
    inventory: str
    position_column: str | None = None
    date_formats: tuple[str, ...] = ()


@dataclass(frozen=True)
class ExtractedInputs:
    """Parsed orders and inventory, each with ``row_id`` and ``is_faulty`` columns."""

    orders: DataFrame
    inventory: DataFrame


def extract(spark: SparkSession, inputs: CsvInputs) -> ExtractedInputs:
    """Read both inputs. Raises ``InputError``, or ``InputRejectedError`` for an unclosed quote."""
    read_options = inputs.position_column, inputs.date_formats
    orders, inventory = run_concurrently(
        spark,
        [
            lambda: read_csv(spark, inputs.orders, ORDER_FIELDS, *read_options),
            lambda: read_csv(spark, inputs.inventory, INVENTORY_FIELDS, *read_options),
        ],
    )
    return ExtractedInputs(orders, inventory)


def load_tables(source: ExtractedInputs, publication: Publication) -> Mart:
    """Validate and clean both inputs, write them to a draft mart, and return that mart.

    Raises ``InputRejectedError`` before anything is written. Each input is scanned once; error
    counts and logged row counts are collected as observed metrics in the same pass.
    """
    spark = publication.spark
    orders_input_metrics = ObservedMetrics(
        faulty="count_if(is_faulty)",
        rows="count(*)",
        usable=f"count_if({IS_USABLE})",
        **NULL_COUNTS,
    )
    inventory_input_metrics = ObservedMetrics(faulty="count_if(is_faulty)")
    orders_output_metrics, inventory_output_metrics = (
        ObservedMetrics(
            digest=row_checksum(column_names(ddl)),
            rows="count(*)",
            flagged=f"sum({flag})",
        )
        for ddl, flag in (
            (ORDERS_TABLE, "is_quantity_outlier"),
            (INVENTORY_TABLE, "below_reorder"),
        )
    )
    # Spark sizes splits by bytes on disk, so compressed splits contain several times as many rows.
    with sortable_splits(spark), scratch_tables(
        spark, **PARQUET_WRITE_OPTIONS
    ) as store:
        orders, inventory = run_concurrently(
            spark,
            [
                lambda: build_orders_table(
                    orders_input_metrics.on(source.orders), store=store
                ),
                lambda: store(
                    build_inventory_table(inventory_input_metrics.on(source.inventory))
                ),
            ],
        )
        if orders_input_metrics["faulty"] or inventory_input_metrics["faulty"]:
            # Observed metrics double-count rerun tasks, so recount to report an exact figure.
            flags = source.orders.select("is_faulty").union(
                source.inventory.select("is_faulty")
            )
            malformed_count = flags.selectExpr("count_if(is_faulty)").first()[0]
            raise InputRejectedError(
                malformed_count,
                "have too many fields or an unreadable date, count or cost",
            )

        def write_tables(mart: Mart) -> str:
            run_concurrently(
                spark,
                [
                    lambda: mart.replace_orders(orders_output_metrics.on(orders)),
                    lambda: mart.replace_inventory(
                        inventory_output_metrics.on(inventory)
                    ),
                ],
            )
            return f"{__version__}_{orders_output_metrics['digest']}_{inventory_output_metrics['digest']}"

        mart = publication.draft(write_tables)
    row_counts = {
        "orders_loaded": orders_input_metrics["rows"],
        "unusable_dropped": orders_input_metrics["rows"]
        - orders_input_metrics["usable"],
        "duplicates_removed": orders_input_metrics["usable"]
        - orders_output_metrics["rows"],
        "orders_kept": orders_output_metrics["rows"],
        "quantity_outliers": orders_output_metrics["flagged"],
        "inventory_loaded": inventory_output_metrics["rows"],
        "below_reorder_rows": inventory_output_metrics["flagged"],
    }
    log.info("row counts: %s", row_counts)
    null_counts = {
        field: orders_input_metrics[field]
        for field in NULL_COUNTS
        if orders_input_metrics[field]
    }
    log.info("nulls in order fields: %s", null_counts)
    return mart


def write_missing_outputs(mart: Mart, with_reports: bool) -> dict[str, DataFrame]:
    """Write any CSV outputs missing from the mart and return all output DataFrames by name."""

    def build_exports(totals: DataFrame | SharedTotals) -> dict[str, DataFrame]:
        cleaned = dict(zip(CLEANED_FILES, (orders, inventory), strict=True))
        reports = all_reports(orders, inventory, totals) if with_reports else {}
        return cleaned | all_exports(totals) | reports

    def write_summaries() -> None:
        with scratch_tables(mart.spark) as store:
            preaggregated_exports = build_exports(
                SharedTotals(orders, GROUPINGS, store)
            )
            mart.export_summaries(
                {name: preaggregated_exports[name] for name in summary_names}
            )

    orders = mart.orders()
    inventory = mart.inventory()
    exports = build_exports(orders)
    missing = [name for name in exports if not mart.has_export(name)]
    summary_names = [name for name in missing if name not in CLEANED_FILES]
    jobs = [
        partial(mart.export, name, exports[name])
        for name in missing
        if name in CLEANED_FILES
    ]
    run_concurrently(mart.spark, [*jobs, write_summaries] if summary_names else jobs)
    return exports


def summarise_outputs(mart: Mart, exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``output_name``, ``row_count`` and ``amount`` for both tables and each export."""
    stored_exports = {
        name: mart.exported(name, df.schema) for name, df in exports.items()
    }
    totals = control_totals(
        {"orders": mart.orders(), "inventory": mart.inventory(), **stored_exports}
    )
    return totals.selectExpr("name AS output_name", "row_count", "amount")


def run_etl(
    spark: SparkSession, inputs: CsvInputs, output: str | None = None
) -> DataFrame:
    """Publish all nine outputs, read them back, and return their row counts and control totals.

    If the input is rejected, return a single ``refused`` row with the number of malformed rows.
    """
    publication = Publication(spark, output)
    try:
        mart = load_tables(extract(spark, inputs), publication)
    except InputRejectedError as error:
        log.error("input refused: %s", error)
        return spark.range(1).selectExpr(
            f"'{REFUSED}' AS output_name", f"{error.rows}L AS row_count", "0D AS amount"
        )
    exports = write_missing_outputs(mart, with_reports=False)
    publication.publish(mart)
    return summarise_outputs(publication.current, exports)
