"""CSV readers that resolve columns by header name and number rows in file order."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.csv_text import CSV_DIALECT, parse_csv_line
from dockledger.functions.fields import has_fatal_parse_error, parse_fields
from dockledger.operators.lookup import lookup_join
from dockledger.operators.ordered import Ordering
from dockledger.schemas import Fields, InputError, require_columns
from dockledger.sources.quoting import find_multiline_files
from dockledger.storage.scratch import materialize

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Row position: the source file and split, plus the row's offset within the task that read it.
_POSITION_EXPRS = (
    "concat(_metadata.file_path, ' ', lpad(string(_metadata.file_block_start), 19, '0')) AS _split",
    "monotonically_increasing_id() AS _offset",
)


def _text(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.text(path)
    except AnalysisException as error:
        raise InputError(f"no input at {path}") from error


def _with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Number rows from 1 by file path and line, using materialized :data:`_POSITION_EXPRS`."""
    file_order = Ordering(within=(), order=("_split",))
    split_stats = df.groupBy("_split").agg(
        F.expr("count(*) AS _rows"), F.expr("min(_offset) AS _first")
    )
    shifts = file_order.running_totals(file_order.slice(split_stats), _through="_rows")
    shifts = shifts.selectExpr("_split", "_through - _rows + 1 - _first AS _shift")
    joined = lookup_join(df, shifts, "_split", "inner", spread_by="_offset")
    return joined.selectExpr(f"_offset + _shift AS {name}", "*").drop(
        "_split", "_offset", "_shift"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Fields,
    position_column: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file, or a directory of files with identical headers, into typed columns.

    Returns ``row_id``, the fields and ``is_faulty``, which flags rows with too many fields or a
    fatal parse error. ``row_id`` comes from ``position_column`` if given, and otherwise follows
    file order. A large file is split across tasks unless that file contains a multiline quoted
    field. Raises ``InputRejectedError`` on an unclosed quote.
    """
    multiline_files = find_multiline_files(_text(spark, path))
    schema = (
        spark.read.options(**CSV_DIALECT)
        .csv(path, multiLine=bool(multiline_files))
        .schema
    )
    num_columns = len(schema)
    first_column = next(iter(schema.names), "")
    log.info("%s has %d columns", path, num_columns)
    schema.add("_odd_line", "string")
    position_exprs = (
        [f"bigint(`{position_column}`) AS row_id"]
        if position_column
        else _POSITION_EXPRS
    )
    # Spark also marks rows with too few fields as corrupt, but those are just padded with nulls.
    fits_header = F.size(parse_csv_line("_odd_line")).between(0, num_columns)
    is_malformed = F.col("_odd_line").isNotNull() & ~fits_header.eqNullSafe(True)

    def parse_files(multiline: bool) -> DataFrame:
        reader = spark.read.options(
            **CSV_DIALECT, enforceSchema=False, columnPruning=False
        )
        df = reader.csv(
            path, schema, multiLine=multiline, columnNameOfCorruptRecord="_odd_line"
        )
        df = df.filter(F.col("_metadata.file_path").isin(multiline_files) == multiline)
        df = df.withColumnRenamed(
            first_column, first_column.removeprefix(BYTE_ORDER_MARK)
        )
        require_columns(
            df, [*fields, position_column] if position_column else fields, path
        )
        return (
            df.withColumn(
                "is_faulty", is_malformed | has_fatal_parse_error(fields, date_formats)
            )
            .selectExpr(*position_exprs, *fields, "is_faulty")
            .withColumns(parse_fields(fields, date_formats))
        )

    df = (
        parse_files(False).union(parse_files(True))
        if multiline_files
        else parse_files(False)
    )
    return df if position_column else _with_row_numbers(materialize(df), "row_id")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a directory of files as ``line_id``, ``file_name`` and ``line_text``."""
    lines = _text(spark, path).selectExpr(
        *_POSITION_EXPRS,
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line_text",
    )
    return _with_row_numbers(materialize(lines), "line_id")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the file metadata under ``paths`` to detect added, removed or rewritten files."""
    try:
        files = spark.read.format("binaryFile").load(list(paths))
    except AnalysisException as error:
        raise InputError(f"no input at {' or '.join(paths)}") from error
    digest = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(digest).first()[0]
