"""Publish all outputs for downstream consumers. A restart skips completed stages."""

import logging
import zlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger import __version__
from dockledger.functions.fields import has_fatal_parse_error, parse_fields
from dockledger.jobs.etl import (
    CsvInputs,
    ExtractedInputs,
    write_missing_outputs,
    extract,
    load_tables,
    summarise_outputs,
)
from dockledger.plans.kpis import EXPORTS
from dockledger.registry import query
from dockledger.schemas import (
    INVENTORY_FIELDS,
    ORDER_FIELDS,
    Fields,
    InputRejectedError,
)
from dockledger.sources.csv_files import fingerprint
from dockledger.sources.feeds import Feeds
from dockledger.storage.mart import Mart, control_totals
from dockledger.storage.publication import Publication

log = logging.getLogger(__name__)

DASHBOARD_OUTPUTS = (*EXPORTS, "sql_anomalies", "sql_mom_growth")

# The year-end load includes only rows received before this date.
YEAR_END_CUTOFF = date(2025, 1, 1)


def ensure_tables(inputs: CsvInputs, publication: Publication) -> Mart:
    """Run the first stage: load the tables, unless already loaded from identical inputs."""
    read_config = repr(
        (__version__, inputs.position_column, inputs.date_formats)
    ).encode()
    input_fingerprint = fingerprint(publication.spark, inputs.orders, inputs.inventory)
    label = f"from-{input_fingerprint}-as-{zlib.crc32(read_config):08x}"
    if mart := publication.find(label):
        log.info("the tables are up to date")
        return mart
    mart = load_tables(extract(publication.spark, inputs), publication)
    publication.label(mart, label)
    return mart


def refresh_dashboard(
    spark: SparkSession, inputs: CsvInputs, output: str | None = None
) -> DataFrame:
    """Run any incomplete stages and return each feed's row count and control total.

    After the tables, each CSV output is a separate stage. All are published atomically once the
    last is ready. If the input is rejected, nothing is written and the result is empty.
    """
    publication = Publication(spark, output)
    try:
        mart = ensure_tables(inputs, publication)
    except InputRejectedError as error:
        log.error("input refused: %s", error)
        return spark.createDataFrame([], "feed string, row_count bigint, amount double")
    exports = write_missing_outputs(mart, with_reports=True)
    publication.publish(mart)
    feeds = {
        name: publication.current.exported(name, exports[name].schema)
        for name in DASHBOARD_OUTPUTS
    }
    return control_totals(feeds).selectExpr("name AS feed", "row_count", "amount")


def publish_load(
    raw_orders: DataFrame,
    raw_inventory: DataFrame,
    publication: Publication,
    database: str,
) -> DataFrame:
    """Publish raw rows as two tables in ``database`` and 17 CSV outputs, and summarise the result.

    Raises ``InputRejectedError`` without changing anything if a date, count or cost is malformed.
    """

    def validate_and_parse(raw_df: DataFrame, fields: Fields) -> DataFrame:
        return raw_df.withColumn(
            "is_faulty", has_fatal_parse_error(fields)
        ).withColumns(parse_fields(fields))

    source = ExtractedInputs(
        validate_and_parse(raw_orders, ORDER_FIELDS),
        validate_and_parse(raw_inventory, INVENTORY_FIELDS),
    )
    mart = load_tables(source, publication)
    exports = write_missing_outputs(mart, with_reports=True)
    publication.publish(mart)
    publication.register(database)
    current = publication.current
    paths = {
        name: current.csv_path(name).removeprefix(f"{current.folder}/")
        for name in exports
    }
    path_map = F.create_map(*(F.lit(text) for pair in paths.items() for text in pair))
    return summarise_outputs(current, exports).select(
        "output_name",
        F.try_element_at(path_map, "output_name").alias("path"),
        "row_count",
        "amount",
    )


@query
def mart_publish(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Publish the year-end load, republish with late-arriving rows, and compare row counts."""
    feeds = Feeds(spark, folder)
    publication = Publication(spark, output)
    orders = feeds.read("raw_orders")
    inventory = feeds.read("raw_inventory")
    load_summaries = []
    for batch_df in (
        orders.filter(f"received_at < TIMESTAMP_NTZ '{YEAR_END_CUTOFF}'"),
        orders,
    ):
        try:
            load_summaries.append(
                publish_load(batch_df, inventory, publication, database).collect()
            )
        except InputRejectedError as error:
            log.error("load refused: %s", error)
    first, latest = (
        (load_summaries[0], load_summaries[-1]) if load_summaries else ([], [])
    )
    previous_counts = {row.output_name: row.row_count for row in first}
    return spark.createDataFrame(
        [(*row, previous_counts[row.output_name]) for row in latest],
        "output_name string, path string, row_count bigint, amount double, previous_rows bigint",
    )
