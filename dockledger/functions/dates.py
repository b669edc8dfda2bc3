"""Date column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The month label for orders without a date. It sorts after every real month.
UNDATED_MONTH = "NaT"


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``, or return :data:`UNDATED_MONTH` if it is null."""
    return F.expr(f"coalesce(date_format({date_col}, 'yyyy-MM'), '{UNDATED_MONTH}')")


def month_start(date_col: str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the label."""
    return F.expr(f"trunc({date_col}, 'MONTH')")


def month_index(date_col: str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")
