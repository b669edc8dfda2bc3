"""Parse and validate incoming CSV files, using each file's own header.

The input has one row per line (``line_id``, ``file_name``, ``line_text``). Only the headers are
aggregated per file; lines are parsed independently, so large files are processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.csv_text import parse_csv_line
from dockledger.functions.fields import has_fatal_parse_error
from dockledger.functions.text import sql_list
from dockledger.operators.lookup import lookup_join
from dockledger.schemas import INVENTORY_FIELDS, ORDER_FIELDS
from dockledger.storage.scratch import materialize

FIELDS_BY_KIND = {"orders": ORDER_FIELDS, "inventory": INVENTORY_FIELDS}

# File-level metadata and line-level flags returned by :func:`parse_lines`.
FILE_METADATA_COLUMNS = ("file_name", "kind", "column_count", "missing_columns")
LINE_FLAG_COLUMNS = ("is_data", "is_bad_line", "has_bad_value")

_ALL_FIELDS = {**ORDER_FIELDS, **INVENTORY_FIELDS}


def file_kind() -> Column:
    """Classify a file as ``inventory`` or ``orders`` by its file name prefix."""
    return F.expr("IF(startswith(file_name, 'inventory'), 'inventory', 'orders')")


def _split_line(line_expr: str) -> Column:
    return F.when(F.col("has_semicolons"), parse_csv_line(line_expr, ";")).otherwise(
        parse_csv_line(line_expr)
    )


def _parse_headers(lines: DataFrame, lenient: bool) -> DataFrame:
    """Return one row per file with each expected field's 1-based header position (0 if missing)."""
    header_expr = "min(IF(line_text != '', struct(line_id, line_text), NULL)) AS header"
    positions = {}
    for name in sorted(_ALL_FIELDS):
        kinds = sql_list(
            kind for kind, fields in FIELDS_BY_KIND.items() if name in fields
        )
        positions[name] = (
            f"IF(kind IN {kinds}, int(array_position(names, '{name}')), NULL)"
        )
    missing_names = ", ".join(
        f"IF({pos} = 0, '{name}', NULL)" for name, pos in positions.items()
    )
    has_semicolons = (
        f"{lenient} AND contains(header_text, ';') AND NOT contains(header_text, ',')"
    )
    header_names = _split_line("lower(header_text)" if lenient else "header_text")
    return (
        lines.groupBy("file_name")
        .agg(F.expr(header_expr))
        .withColumn(
            "header_text", F.regexp_replace("header.line_text", r"\A\x{FEFF}", "")
        )
        .withColumn("has_semicolons", F.expr(has_semicolons))
        .withColumns(
            {"kind": file_kind(), "names": F.coalesce(header_names, F.array())}
        )
        .selectExpr(
            "file_name",
            "kind",
            "header.line_id AS header_id",
            "header_text",
            "has_semicolons",
            "size(names) AS column_count",
            f"concat_ws(',', {missing_names}) AS missing_columns",
            *(f"{pos} AS place_of_{name}" for name, pos in positions.items()),
        )
    )


def parse_lines(
    lines: DataFrame, lenient: bool = False, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return every line with its ``line_id``, file metadata, validation flags and raw fields.

    Fields are mapped by header name, and fields missing from a line are null. If ``lenient``,
    header matching is case-insensitive, and a file whose header has semicolons but no comma is
    parsed as semicolon-delimited.
    """
    headers = materialize(_parse_headers(lines, lenient))
    field_exprs = [f"get(cells, place_of_{name} - 1) AS {name}" for name in _ALL_FIELDS]
    return (
        lookup_join(lines, headers, "file_name", "inner", spread_by="line_id")
        .withColumn("cells", _split_line("line_text"))
        .selectExpr(
            "line_id",
            "line_text",
            *FILE_METADATA_COLUMNS,
            "line_text = header_text AS equals_header",
            "line_text != '' AND line_id != header_id AS is_data",
            "cells IS NULL OR size(cells) > column_count AS is_bad_line",
            *field_exprs,
        )
        .withColumn("has_bad_value", has_fatal_parse_error(_ALL_FIELDS, date_formats))
    )


def validate_files(parsed_lines: DataFrame) -> DataFrame:
    """Summarise validation errors per file. A file is accepted only if it has none."""
    return (
        parsed_lines.groupBy(*FILE_METADATA_COLUMNS)
        .agg(
            F.expr("count_if(is_data) AS data_rows"),
            F.expr("count_if(is_data AND is_bad_line) AS bad_lines"),
            F.expr(
                "count_if(is_data AND NOT is_bad_line AND has_bad_value) AS bad_value_rows"
            ),
        )
        .selectExpr(
            "file_name",
            "kind",
            "column_count",
            "data_rows",
            "missing_columns",
            "bad_lines",
            "bad_value_rows",
            "missing_columns = '' AND bad_lines + bad_value_rows = 0 AS accepted",
        )
    )
