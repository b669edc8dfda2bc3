"""Parse raw string fields into typed values.

A field is *missing* if it is null or one of :data:`MISSING_TOKENS`, and *malformed* if it is
present but invalid for its type. Both parse to null. Spark's casts are too permissive (they accept
``8d``, ``inf`` and ``2024-05-06 08:15``), so each is guarded by a regex.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockledger.functions.text import sql_list, sql_text
from dockledger.schemas import LENIENT_FIELDS, Fields, FieldType

# Null markers written by spreadsheets and DataFrame libraries. Case-sensitive; nothing is trimmed.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,9}+(?:\.0*+)? *+\z"
_DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{1,2}+-[0-9]{1,2}+\z"

# The regex for each supported date format directive.
_DATE_DIRECTIVE_PATTERNS = {
    "%Y": "([1-9][0-9]{3})",
    "%m": "([0-9]{1,2})",
    "%d": "([0-9]{1,2})",
    "%H": "(?:[01][0-9]|2[0-3])",
    "%M": "[0-5][0-9]",
    "%S": "[0-5][0-9]",
}
_YMD_DIRECTIVES = ("%Y", "%m", "%d")


def _is_present_sql(name: str) -> str:
    return f"{name} NOT IN {sql_list(MISSING_TOKENS)}"


def _parse_number_sql(name: str) -> str:
    """Return SQL that parses a finite double, with a fast path that skips the regex.

    Nearly every number is a short run of digits with at most one decimal point. Among strings that
    start with a digit, only these can still be cast with ``e0`` appended.
    """
    return f"""coalesce(
        CASE WHEN {name} >= '0' AND {name} < ':' AND octet_length({name}) < 300
             THEN TRY_CAST({name} || 'e0' AS DOUBLE) END,
        CASE WHEN {name} RLIKE r'{_NUMBER_PATTERN}' AND abs(TRY_CAST({name} AS DOUBLE)) < double('inf')
             THEN TRY_CAST({name} AS DOUBLE) END)"""


def _parse_date_sql(name: str, date_format: str) -> str:
    """Return SQL that parses a date in a format such as ``%d.%m.%Y``.

    Any time component is validated and then discarded.
    """
    tokens = re.findall("%.|.", date_format)
    ymd_order = [token for token in tokens if token in _YMD_DIRECTIVES]
    directives = {token for token in tokens if len(token) > 1}
    if (
        sorted(ymd_order) != sorted(_YMD_DIRECTIVES)
        or not directives <= _DATE_DIRECTIVE_PATTERNS.keys()
    ):
        raise ValueError(
            f"{date_format!r} must have %Y, %m and %d once, and may have %H, %M, %S"
        )
    pattern = "".join(
        _DATE_DIRECTIVE_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    anchored = sql_text(rf"\A{pattern}\z")
    replacement = "-".join(
        f"${ymd_order.index(directive) + 1}" for directive in _YMD_DIRECTIVES
    )
    return f"TRY_CAST(regexp_replace(regexp_substr({name}, {anchored}), {anchored}, '{replacement}') AS DATE)"


def _value(name: str, field_type: FieldType, date_formats: Sequence[str] = ()) -> str:
    parsed = {
        FieldType.TEXT: f"CASE WHEN {_is_present_sql(name)} THEN {name} END",
        FieldType.NUMBER: _parse_number_sql(name),
        FieldType.WHOLE: f"CASE WHEN {name} RLIKE r'{_INTEGER_PATTERN}' THEN int(double({name})) END",
        FieldType.DATE: f"CASE WHEN {name} RLIKE r'{_DATE_PATTERN}' THEN TRY_CAST({name} AS DATE) END",
    }[field_type]
    if field_type is not FieldType.DATE or not date_formats:
        return parsed
    return f"coalesce({parsed}, {', '.join(_parse_date_sql(name, fmt) for fmt in date_formats)})"


def _is_malformed_sql(
    name: str, field_type: FieldType, date_formats: Sequence[str] = ()
) -> str:
    parsed = _value(name, field_type, date_formats)
    return f"({name} IS NOT NULL AND {parsed} IS NULL AND {_is_present_sql(name)})"


def parse_field(name: str, field_type: FieldType) -> Column:
    """Parse a raw string column, returning null for missing or malformed values."""
    return F.expr(_value(name, field_type))


def parse_fields(fields: Fields, date_formats: Sequence[str] = ()) -> dict[str, Column]:
    """Return parse expressions for ``withColumns``, also accepting any extra ``date_formats``."""
    return {
        name: F.expr(_value(name, field_type, date_formats))
        for name, field_type in fields.items()
    }


def is_malformed(name: str, field_type: FieldType) -> Column:
    """Return true where a raw string value is present but invalid for its type. Never null."""
    return F.expr(_is_malformed_sql(name, field_type))


def has_fatal_parse_error(fields: Fields, date_formats: Sequence[str] = ()) -> Column:
    """Return true where a raw row has a malformed field that causes its file to be rejected."""
    checks = [
        _is_malformed_sql(name, field_type, date_formats)
        for name, field_type in fields.items()
        if field_type is not FieldType.TEXT and name not in LENIENT_FIELDS
    ]
    return F.expr(" OR ".join(checks))
