"""Command-line interface. Exits with 1 if an input is rejected and 2 if an input is missing."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockledger.jobs.dashboard import refresh_dashboard
from dockledger.jobs.drops import load_inventory_drops, load_order_drops
from dockledger.jobs.etl import REFUSED, CsvInputs, run_etl
from dockledger.jobs.reporting import run_reports
from dockledger.jobs.samples import write_sample_inputs
from dockledger.operators.drops import validate_files, parse_lines
from dockledger.registry import all_queries
from dockledger.schemas import InputError
from dockledger.session import build_session
from dockledger.sources.csv_files import read_lines
from dockledger.sources.synthetic import Assortment
from dockledger.storage.mart import Mart, format_doubles_as_decimals
from dockledger.storage.publication import Publication
from dockledger.storage.scratch import cached

log = logging.getLogger(__name__)


def _show_result(result: DataFrame, options: argparse.Namespace) -> int:
    format_doubles_as_decimals(result).show(options.rows, truncate=60)
    return 0


def _build_csv_inputs(options: argparse.Namespace) -> CsvInputs:
    date_formats = tuple(options.date_format)
    return CsvInputs(
        options.orders, options.inventory, options.position_column, date_formats
    )


def _tables(options: argparse.Namespace) -> Mart:
    """Return the published mart, falling back to tables written directly by a standalone job."""
    current = Publication(build_session(), options.tables).current
    return (
        current if current.has_table("orders") else Mart(current.spark, options.tables)
    )


def _report_load_status(options: argparse.Namespace, is_rejected: bool) -> int:
    if options.database and not is_rejected:
        Publication(build_session(), options.output).register(options.database)
    return int(is_rejected)


def _cmd_generate(options: argparse.Namespace) -> int:
    """Generate synthetic order and inventory CSV files."""
    assortment = Assortment.invented(build_session(), options.products)
    inputs = write_sample_inputs(
        assortment, options.output, options.orders, options.seed
    )
    log.info("wrote %s and %s", inputs.orders, inputs.inventory)
    return 0


def _cmd_etl(options: argparse.Namespace) -> int:
    """Load order and inventory CSV files and write the KPI exports."""
    with cached(
        run_etl(build_session(), _build_csv_inputs(options), options.output)
    ) as outputs:
        _show_result(outputs, options)
        return _report_load_status(options, outputs.first().output_name == REFUSED)


def _cmd_refresh(options: argparse.Namespace) -> int:
    """Run the load and the reports, skipping completed stages."""
    with cached(
        refresh_dashboard(build_session(), _build_csv_inputs(options), options.output)
    ) as feeds:
        _show_result(feeds, options)
        return _report_load_status(options, feeds.isEmpty())


def _cmd_report(options: argparse.Namespace) -> int:
    """Write the ten standard reports from the stored tables."""
    tables = _tables(options)
    return _show_result(
        run_reports(tables, Mart(tables.spark, options.output or tables.folder)),
        options,
    )


def _cmd_sql(options: argparse.Namespace) -> int:
    """Run Spark SQL against the stored orders and inventory tables."""
    mart = _tables(options)
    result = mart.sql(options.statement)
    return _show_result(
        mart.export(options.export, result) if options.export else result, options
    )


def _cmd_check_drops(options: argparse.Namespace) -> int:
    """Validate the CSV files in a drop folder."""
    validation_df = validate_files(
        parse_lines(read_lines(build_session(), options.drops))
    )
    return _show_result(validation_df.orderBy("accepted", "file_name"), options)


def _cmd_load_drops(options: argparse.Namespace) -> int:
    """Overwrite a table with the valid CSV files in a drop folder."""
    spark = build_session()
    load = load_order_drops if options.kind == "orders" else load_inventory_drops
    return _show_result(
        load(read_lines(spark, options.drops), Mart(spark, options.output)), options
    )


def _cmd_superseded(options: argparse.Namespace) -> int:
    """List superseded loads, tables and exports that are no longer in use."""
    for folder in Publication(build_session(), options.tables).superseded_folders():
        print(folder)
    return 0


def _cmd_list(options: argparse.Namespace) -> int:
    """List the available queries with their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:34}{inspect.getdoc(query)}")
    return 0


def _cmd_query(options: argparse.Namespace) -> int:
    """Run a query on a folder of Parquet feeds."""
    spark = build_session()
    query = all_queries()[options.name]
    if "output" in inspect.signature(query).parameters:
        return _show_result(query(spark, options.feeds, options.output), options)
    result = query(spark, options.feeds)
    if options.output:
        result = Mart(spark, options.output).export(options.name, result)
    return _show_result(result, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dockledger", description="Order and inventory analytics."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True, metavar="PATH")
        return subparser

    generate_parser = add_command("generate", _cmd_generate, "output")
    generate_parser.add_argument("--orders", type=int, default=2000)
    generate_parser.add_argument("--products", type=int, default=10)
    generate_parser.add_argument("--seed", type=int, default=42)
    for name, handler in (("etl", _cmd_etl), ("refresh", _cmd_refresh)):
        load_parser = add_command(name, handler, "orders", "inventory", "output")
        load_parser.add_argument(
            "--position-column",
            help="a column that numbers the rows, in place of file order",
        )
        load_parser.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="a further format, like %%d.%%m.%%Y",
        )
        load_parser.add_argument(
            "--database", help="enter the two tables in this database of the catalog"
        )
    add_command("report", _cmd_report, "tables").add_argument(
        "--output", metavar="PATH"
    )
    sql_parser = add_command("sql", _cmd_sql, "tables")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--export", metavar="NAME", help="keep the result as a CSV export"
    )
    add_command("check-drops", _cmd_check_drops, "drops")
    add_command("load-drops", _cmd_load_drops, "drops", "output").add_argument(
        "kind", choices=["orders", "inventory"]
    )
    add_command("superseded", _cmd_superseded, "tables")
    add_command("list", _cmd_list)
    query_parser = add_command("query", _cmd_query, "feeds")
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output", metavar="PATH", help="where to keep its tables or its CSV file"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dockledger").setLevel(logging.INFO)
    try:
        return options.run(options)
    except InputError as error:
        log.error("%s", error)
        return 2
