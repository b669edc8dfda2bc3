"""Running totals, ranks and lag values that scale to groups of any size.

A standard window sorts each group in one task. Here, rows are range-partitioned by the group and
sort columns into evenly sized *slices*, and the window runs within each slice. Only a slice's first
group can start in an earlier slice, so the carry-over is at most one row per shuffle partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockledger.session import shuffle_partitions
from dockledger.storage.scratch import materialize

_SLICE = "_slice"


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition directly by slice ID, since hashing would distribute slices unevenly."""
    return sliced_df.repartitionById(shuffle_partitions(sliced_df.sparkSession), _SLICE)


@dataclass(frozen=True)
class Ordering:
    """A sort order within groups. If ``within`` is empty, all rows form one group."""

    within: tuple[str, ...]
    order: tuple[str | Column, ...]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition rows into the slices that the other methods require.

        Range boundaries are sampled, so the result is materialized to keep them stable.
        """
        partitioned_df = df.repartitionByRange(*self.within, *self.order)
        return materialize(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))

    def running_totals(self, sliced_df: DataFrame, **totals: str) -> DataFrame:
        """Add a cumulative sum per group, including the current row, for each ``name=expression``.

        The sort order must have no ties and the expressions must not be null. Summing ``1`` gives
        the row number.
        """
        running_window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_df = _repartition_by_slice(sliced_df).withColumns(
            {
                name: F.expr(f"sum({expr})").over(running_window)
                for name, expr in totals.items()
            }
        )
        preceding_window = (
            Window.partitionBy("_group")
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in totals)
        )
        offsets_df = (
            sliced_df.groupBy(_SLICE, self._group().alias("_group"))
            .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
            .withColumns(
                {
                    "_carried": offsets,
                    "_earlier_slices": F.count("*").over(preceding_window),
                }
            )
            .filter("_earlier_slices > 0")
            .select(_SLICE, "_group", "_carried")
        )
        is_same_group = F.col("_group") == self._group()
        adjusted_totals = {
            name: F.when(is_same_group, F.expr(f"{name} + _carried.{name}")).otherwise(
                F.col(name)
            )
            for name in totals
        }
        return (
            partial_df.join(F.broadcast(offsets_df), _SLICE, "left")
            .withColumns(adjusted_totals)
            .drop(_SLICE, "_group", "_carried")
        )

    def with_previous(self, sliced_df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``: a struct of the preceding row's ``columns``, null on a group's first row.

        The sort order must be ascending. The result, or any subset of it, is still sliced. The only
        unpartitioned window processes a single row per slice.
        """
        value = F.struct(*columns)
        lagged_df = _repartition_by_slice(sliced_df).withColumn(
            "previous", F.lag(value).over(self._in_slice())
        )
        last_row = F.max(
            F.struct(self._group().alias("group"), *self.order, value.alias("value"))
        )
        boundary_df = (
            sliced_df.groupBy(_SLICE)
            .agg(last_row.alias("_last"))
            .select(
                _SLICE, F.lag("_last").over(Window.orderBy(_SLICE)).alias("_carried")
            )
        )
        boundary_value = F.when(
            F.col("_carried.group") == self._group(), F.col("_carried.value")
        )
        return (
            lagged_df.join(F.broadcast(boundary_df), _SLICE, "left")
            .withColumn("previous", F.coalesce("previous", boundary_value))
            .drop("_carried")
        )

    def _group(self) -> Column:
        """Return the group key as a single value that supports null-safe comparison."""
        return F.struct(*self.within) if self.within else F.lit(True)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.within).orderBy(*self.order)


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a higher ``value_col``.

    Ties are pre-aggregated, so any number of them is supported. ``df`` is read twice, and the
    ``keys`` and ``value_col`` columns must not contain nulls.
    """
    ordering = Ordering(tuple(keys), (F.desc(value_col),))
    value_counts = ordering.slice(
        df.groupBy(*keys, value_col).agg(F.expr("count(*) AS _tied"))
    )
    ranks = ordering.running_totals(value_counts, _through="_tied").selectExpr(
        *keys, value_col, f"CAST(_through - _tied + 1 AS INT) AS {rank_col}"
    )
    return df.join(ranks, [*keys, value_col])
