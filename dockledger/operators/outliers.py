"""Detect high outliers with the three-sigma rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEVIATIONS = 3.0


def upper_limits(
    df: DataFrame, value_col: str, *keys: str, deviations: float = DEVIATIONS
) -> DataFrame:
    """Compute ``observations``, ``mean``, ``std``, ``largest`` and ``upper_limit`` per key.

    With no keys, all rows form one group. The limit is null when all values are equal, because
    floating-point error could put the mean slightly below them and produce false outliers.
    """
    limit = f"avg({value_col}) + {deviations}D * stddev_samp({value_col})"
    return df.groupBy(*keys).agg(
        F.expr(f"count({value_col}) AS observations"),
        F.expr(f"avg({value_col}) AS mean"),
        F.expr(f"stddev_samp({value_col}) AS std"),
        F.expr(f"max({value_col}) AS largest"),
        F.expr(
            f"IF(max({value_col}) > min({value_col}), {limit}, NULL) AS upper_limit"
        ),
    )


def upper_limit_of_histogram(
    histogram: DataFrame, value_col: str, count_col: str, deviations: float = DEVIATIONS
) -> Column:
    """Return the :func:`upper_limits` limit as a scalar subquery, from a row per distinct value."""
    non_null_df = histogram.filter(f"{value_col} IS NOT NULL")
    mean = non_null_df.selectExpr(
        f"sum({value_col} * {count_col}) / sum({count_col})"
    ).scalar()
    variance = f"try_divide(sum({count_col} * pow({value_col} - mean, 2)), sum({count_col}) - 1)"
    limit = f"IF(count(*) > 1, first(mean) + {deviations}D * sqrt({variance}), NULL)"
    return non_null_df.withColumn("mean", mean).selectExpr(limit).scalar()


def flag_high_outliers(
    df: DataFrame, value_col: str, flag_col: str, deviations: float = DEVIATIONS
) -> DataFrame:
    """Add ``flag_col``: 1 if ``value_col`` exceeds the global ``mean + deviations * std``, else 0.

    The limit is a scalar subquery, which reads only the columns it needs.
    """
    limit = (
        upper_limits(df, value_col, deviations=deviations)
        .select("upper_limit")
        .scalar()
    )
    return df.withColumn(flag_col, F.when(F.col(value_col) > limit, 1).otherwise(0))
