"""Start streams that write to a store, with table layouts that limit a micro-batch's cost to the data it touches."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertlake.session import with_options
from alertlake.sources.store import Store, Table, Transaction

_ID_RANGE_BITS = 16
_ID_PARTS = 4096

# For state keyed by file or event: keep it on disk and checkpoint only the keys that each batch changed.
LARGE_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def id_range_partitioned_table(name: str, ddl: str, id_column: str) -> Table:
    """Define a table partitioned by ID range. IDs increase over time, so each batch touches few partitions."""

    def id_range() -> Column:
        return F.pmod(F.shiftright(id_column, _ID_RANGE_BITS), F.lit(_ID_PARTS))

    return Table(
        name,
        f"{ddl}, id_range string",
        split_by="id_range",
        defaults={"id_range": id_range},
    )


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Conform `df` to the table's schema and rebalance it to write few files per partition."""
    return table.conform(df).hint("rebalance", *filter(None, [table.split_by]))


@dataclass(frozen=True)
class LatestRowsView:
    """A view of the latest row (highest state_no) per `key` in the append-only changelog `log`.

    The view excludes state_no and all columns after it.
    """

    log: Table
    key: Sequence[str]

    def of(self, log_df: DataFrame) -> DataFrame:
        """Return the latest row per key from the given changelog rows."""
        columns = self.log.schema.names[: self.log.schema.names.index("state_no")]
        latest = log_df.groupBy(*self.key).agg(
            F.max_by(F.struct(*columns), "state_no").alias("latest")
        )
        return latest.select("latest.*")

    def __call__(
        self, transaction: Transaction, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self.of(transaction.read(self.log, partitions))

    def upsert(self, transaction: Transaction, updates: DataFrame) -> DataFrame:
        """Append `updates`, one row per key, to the changelog and return the written rows."""
        versioned = updates.withColumn("state_no", F.lit(transaction.number))
        return transaction.append(
            self.log, repartition_for_write(self.log, versioned)
        ).rows

    def compact(self, store: Store) -> None:
        """Overwrite the changelog with the latest row per key. The stream must not be running."""
        with store.transaction() as transaction:
            log_df = transaction.read(self.log)
            latest = log_df.groupBy(*self.key).agg(
                F.max_by(F.struct("*"), "state_no").alias("latest")
            )
            transaction.overwrite(
                self.log, repartition_for_write(self.log, latest.select("latest.*"))
            )


@dataclass(frozen=True)
class StreamChain:
    """A chain of streaming queries, each feeding the next, that terminate together."""

    queries: Sequence[StreamingQuery]

    def awaitTermination(self) -> None:
        """Wait for the last query to terminate, raising the exception of any query that fails."""
        try:
            while not self.queries[-1].awaitTermination(1):
                for error in filter(
                    None, (query.exception() for query in self.queries)
                ):
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that is checkpointed in the store.

    With `poll_seconds`, it polls until stopped. Otherwise it processes the available data and terminates.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    return writer.trigger(**trigger).foreachBatch(handle_batch).start()


def start_exactly_once_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
    poll_seconds: float | None = None,
    has_large_state: bool = False,
) -> StreamingQuery:
    """Apply each micro-batch exactly once. The batch ID is committed with its writes, so replays are skipped."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            if transaction.claim_batch(name, batch_id):
                apply_batch(transaction, batch_df)
            else:
                # A streaming aggregation commits its state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    with with_options(
        stream_df.sparkSession, LARGE_STATE_OPTIONS if has_large_state else {}
    ):
        return start_stream(store, name, stream_df, handle_batch, poll_seconds)
