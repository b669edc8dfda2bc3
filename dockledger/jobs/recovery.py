"""Reprocess rejected files with lenient parsing, validating each line independently."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.fields import parse_fields
from dockledger.operators.drops import FIELDS_BY_KIND, validate_files, parse_lines
from dockledger.operators.inventory import enrich_inventory
from dockledger.operators.lookup import lookup_join
from dockledger.operators.orders import enrich_orders
from dockledger.registry import query
from dockledger.schemas import INVENTORY_FIELDS, ORDER_FIELDS
from dockledger.session import run_concurrently
from dockledger.sources.feeds import Feeds
from dockledger.storage.mart import Mart
from dockledger.storage.scratch import scratch_tables

# Date formats used by reseller systems, in addition to year-month-day.
RESELLER_DATE_FORMATS = ("%Y/%m/%d", "%d.%m.%Y", "%Y-%m-%dT%H:%M:%S")

_LINE_KEY_COLUMNS = ("line_id", "file_name")
_OUTCOME_SQL = """
    CASE WHEN missing_columns != '' THEN 'missing_column'
         WHEN equals_header THEN 'repeated_header'
         WHEN is_bad_line THEN 'bad_line'
         WHEN has_bad_value THEN 'bad_value'
         ELSE 'recovered' END"""


def recover_files(
    lines: DataFrame, mart: Mart, date_formats: Sequence[str] = RESELLER_DATE_FORMATS
) -> list[DataFrame]:
    """Overwrite and return ``recovered_orders``, ``recovered_inventory`` and ``quarantine``.

    Every data line of a rejected file goes to one of these tables. Lenient parsing accepts
    semicolon delimiters, case-insensitive headers and the extra date formats. Lines that parse are
    stored as typed rows; the rest are quarantined as raw text with their ``outcome``.
    """
    fields = {**ORDER_FIELDS, **INVENTORY_FIELDS}
    with scratch_tables(mart.spark) as store:
        rejected = store(
            validate_files(parse_lines(lines))
            .filter("NOT accepted")
            .select("file_name")
        )
        rejected_lines = lookup_join(
            lines, rejected, "file_name", "inner", spread_by="line_id"
        )
        validated = store(
            parse_lines(rejected_lines, lenient=True, date_formats=date_formats)
            .filter("is_data")
            .withColumns(
                {"outcome": F.expr(_OUTCOME_SQL), **parse_fields(fields, date_formats)}
            )
            .select(*_LINE_KEY_COLUMNS, "kind", "outcome", "line_text", *fields)
        )
        recovered = validated.filter("outcome = 'recovered'")
        tables = {
            f"recovered_{kind}": recovered.filter(F.col("kind") == kind).select(
                *_LINE_KEY_COLUMNS, *cols
            )
            for kind, cols in FIELDS_BY_KIND.items()
        }
        invalid = validated.filter("outcome != 'recovered'")
        tables["quarantine"] = invalid.select(
            *_LINE_KEY_COLUMNS, "line_text", "outcome"
        )
        return run_concurrently(
            mart.spark, [partial(mart.replace_table, *t) for t in tables.items()]
        )


@query
def refused_files_recovery(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recover the parseable lines of rejected files and return the outcome of each data line."""
    lines = Feeds(spark, folder).read("csv_lines")
    orders, inventory, quarantine = recover_files(lines, Mart(spark, output))
    common_cols = (*_LINE_KEY_COLUMNS, "'recovered' AS outcome")
    results = [
        enrich_orders(orders).selectExpr(
            *common_cols,
            "order_id",
            "product_id",
            "order_date AS record_date",
            "revenue AS amount",
        ),
        enrich_inventory(inventory).selectExpr(
            *common_cols,
            "product_id",
            "last_restocked AS record_date",
            "inventory_value AS amount",
        ),
        quarantine.drop("line_text"),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
