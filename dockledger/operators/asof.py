"""As-of joins for point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    join_key: str,
    date_col: str,
    state_date_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``value_cols`` from the latest state for each row's key on or before its ``date_col``.

    The values are null if no such state exists. Both inputs are unioned and windowed by key, so
    each row matches at most one state. Each key is sorted in a single task: pre-aggregate ``df`` by
    key and date to bound the partition size, and pass one state per key and date.
    """
    valid_states = states.filter(
        f"{join_key} IS NOT NULL AND {state_date_col} IS NOT NULL"
    ).select(
        join_key,
        F.col(state_date_col).alias(date_col),
        F.struct(*value_cols).alias("_state"),
    )
    window = (
        Window.partitionBy(join_key)
        .orderBy(F.asc_nulls_first(date_col), F.isnull("_state"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(valid_states, allowMissingColumns=True)
        .withColumn("_latest", F.last("_state", ignorenulls=True).over(window))
        .filter("_state IS NULL")
        .selectExpr(*df.columns, "_latest.*")
    )
