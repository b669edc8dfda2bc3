"""Deduplicate rows by key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.operators.sieve import build_duplicate_key_filter, split_by_filter
from dockledger.storage.scratch import Store


@dataclass(frozen=True)
class Deduplicator:
    """Keep one row per key: the lowest by ``order``, or the highest if ``highest`` is set.

    Null keys compare equal. ``order`` holds column names or SQL expressions, with nulls sorting
    lowest.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    highest: bool = False

    @property
    def standing(self) -> str:
        """The row's sort key as a SQL struct expression."""
        return f"struct({', '.join(self.order)})"

    def beats(self, other_sort_key: str) -> str:
        """Return a SQL predicate for rows that rank strictly ahead of ``other_sort_key``."""
        return f"{self.standing} {'>' if self.highest else '<'} {other_sort_key}"

    def pick(self, df: DataFrame, eligible: str = "true") -> DataFrame:
        """Keep the top-ranked row per key among those that satisfy the ``eligible`` predicate.

        Spark also applies the ``= 1`` limit before the shuffle, so even a heavily skewed key sends
        its reducer only one row per input partition. The predicate is included in the sort and
        applied afterwards: an earlier filter would be pushed down below the parsing of the fields
        it references, causing them to be parsed twice.
        """
        direction = "DESC" if self.highest else "ASC"
        order_by = ", ".join(f"{expr} {direction}" for expr in self.order)
        window = (
            f"PARTITION BY {', '.join(self.key)} ORDER BY _eligible DESC, {order_by}"
        )
        return (
            df.withColumn("_eligible", F.expr(eligible))
            .withColumn("_place", F.expr(f"row_number() OVER ({window})"))
            .filter("_place = 1 AND _eligible")
            .drop("_place", "_eligible")
        )

    def pick_stored(
        self, df: DataFrame, store: Store, eligible: str = "true"
    ) -> DataFrame:
        """Deduplicate like :meth:`pick`, materializing the rows so they are cheap to reread.

        For rows with a unique key, only a hash of the key is shuffled. The remaining rows are
        shuffled in full.
        """
        candidates = store(df).filter(eligible)
        duplicate_filter = store(build_duplicate_key_filter(candidates, self.key))
        possible_duplicates, unique_rows = split_by_filter(
            candidates, self.key, duplicate_filter
        )
        return unique_rows.unionByName(store(self.pick(possible_duplicates)))
