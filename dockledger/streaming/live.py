"""Write streams to keyed tables and incrementally maintain aggregates over them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockledger.operators.totals import sum_columns
from dockledger.session import settings, shuffle_partitions
from dockledger.storage.keyed import KeyedTable
from dockledger.storage.scratch import cached

# Without watermarks, state is never evicted, so keep it on disk instead of on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


@dataclass(frozen=True)
class StreamingTable:
    """A source stream, its micro-batch handler and its target table.

    ``apply`` passes the batch id to each table it writes, so a batch replayed after a restart takes
    effect exactly once. State is stored in RocksDB regardless of the session configuration.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, int], None]
    table: KeyedTable
    keeps_state: bool = False

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.keeps_state:
            self.apply(batch_df, batch_id)
            return
        # Evaluating the batch commits its state, so evaluate it once, even on a replay that writes
        # nothing. Spark fails to cache a batch that reports an output ordering; coalesce clears it.
        with cached(
            batch_df.coalesce(shuffle_partitions(batch_df.sparkSession))
        ) as cached_df:
            self.apply(cached_df, batch_id)

    def _start(self, **trigger: object) -> StreamingQuery:
        with settings(self.stream.sparkSession, _ROCKSDB_STATE_CONF):
            return (
                self.stream.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.table.folder}/checkpoint")
                .foreachBatch(self._apply_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.table.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll for new files at the given interval until the returned query is stopped."""
        return self._start(processingTime=interval)


def update_totals(
    summary: KeyedTable,
    source: KeyedTable,
    batch_id: int,
    to_measures: Callable[[DataFrame], DataFrame],
) -> None:
    """Update ``summary`` by adding a batch's ``source`` rows and retracting those they replaced.

    ``to_measures`` maps source rows to the summary's key and additive measures. Only the groups
    affected by the batch are written.
    """
    measure_columns = [name for name in summary.columns if name not in summary.key]
    upserted, replaced = map(to_measures, source.changes(batch_id))
    retractions = replaced.withColumns({name: -F.col(name) for name in measure_columns})
    updated = (
        upserted.unionByName(retractions)
        .withColumn("is_touched", F.lit(True))
        .unionByName(summary.read(), allowMissingColumns=True)
        .groupBy(*summary.key)
        .agg(*sum_columns(*measure_columns), F.expr("any(is_touched) AS is_touched"))
        .filter("is_touched")
    )
    summary.put(updated, batch_id)
