"""Text normalisation and SQL literal helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockledger.schemas import KNOWN_STATUSES

# The lookbehind prevents a long run of inner whitespace from being rescanned at every position.
_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_WORD_START = r"(?<!\p{L})(?=\p{L})"
_SPACE_BEFORE_WORD = r" (?=\p{L})"


def sql_text(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Iterable[str]) -> str:
    """Format strings as a list of literals for a SQL ``IN`` clause."""
    return f"({', '.join(map(sql_text, values))})"


def title_case(text: str) -> Column:
    """Trim Unicode whitespace and capitalise each run of letters, as in ``In-Transit``.

    ``initcap`` only starts a word after a space, so a temporary space is inserted before each run.
    """
    stripped = f"regexp_replace({text}, r'{_OUTER_WHITE_SPACE}', '')"
    spaced = f"regexp_replace({stripped}, r'{_WORD_START}', ' ')"
    return F.expr(f"regexp_replace(initcap({spaced}), r'{_SPACE_BEFORE_WORD}', '')")


def normalise_status(status: str = "status") -> Column:
    """Convert a status to title case. Most values are already canonical and skip the regexes."""
    is_canonical = F.expr(f"{status} IN {sql_list(KNOWN_STATUSES)}")
    return F.when(is_canonical, F.expr(status)).otherwise(title_case(status))
