"""CSV parsing and formatting expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4180: embedded quotes are doubled, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Enough optional decimal places for the smallest double.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 339


def parse_csv_line(line: str, separator: str = ",") -> Column:
    """Parse a CSV line into an array of unquoted fields, or null if its quoting is malformed.

    A field must either contain no double quotes or be fully quoted with embedded quotes doubled.
    """
    # Possessive quantifiers keep matching linear and avoid a stack overflow on long lines.
    field_pattern = rf'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{separator}]*+)'
    return F.expr(rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, '{separator}')
             WHEN {line} RLIKE r'\A{field_pattern}(?:{separator}{field_pattern})*+\z' THEN transform(
                 regexp_extract_all(concat('{separator}', {line}), r'{separator}({field_pattern})'),
                 cell -> IF(startswith(cell, '"'),
                            replace(substr(cell, 2, length(cell) - 2), '""', '"'),
                            cell))
        END""")


def format_plain_number(value: str) -> Column:
    """Format a double at full precision without an exponent: ``10000000.0``, not ``1.0E7``."""
    return F.expr(f"""
        IF(abs({value}) >= 1e7D AND abs({value}) < double('inf')
               OR abs({value}) < 1e-3D AND {value} != 0,
           format_number({value}, '{_PLAIN_NUMBER_FORMAT}'),
           CAST({value} AS STRING))""")
