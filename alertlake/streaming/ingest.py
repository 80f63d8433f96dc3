"""Continuous ingestion: each micro-batch executes a full run, including the heartbeat."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertlake.plans.maintenance import compact_small_writes
from alertlake.plans.run import run_once
from alertlake.session import materialize
from alertlake.settings import Settings
from alertlake.sinks.senders import Sender
from alertlake.sources.changes import stream_changes
from alertlake.sources.inbox import FolderInbox, TableInbox
from alertlake.sources.store import Store
from alertlake.streaming.batches import start_stream

log = logging.getLogger(__name__)

POLL_SECONDS = 5
CYCLES_PER_MAINTENANCE = 100

_REQUIRED_SETTINGS = ("inputs", "archive", "job", "heartbeat_token")


def _ticks(spark: SparkSession) -> DataFrame:
    """Emit one dummy directory row per trigger, so that an idle stream still retries sends and emits heartbeats."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return rate_df.select(F.lit(True).alias("is_dir"))


def ingest_stream(
    file_observations: DataFrame,
    settings: Settings,
    sender: Sender,
    poll_seconds: float | None = POLL_SECONDS,
    at: datetime | None = None,
) -> StreamingQuery:
    """Ingest a stream of file observations. If `poll_seconds` is None, process only the data available now.

    File versions are tracked in the ledger rather than in streaming state. Ingestion is therefore idempotent
    for a version that reappears months later and for a batch that is replayed after a restart.
    """
    settings.require(*_REQUIRED_SETTINGS)
    spark = file_observations.sparkSession
    if poll_seconds:
        file_observations = file_observations.unionByName(
            _ticks(spark), allowMissingColumns=True
        )

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        run_once(
            spark,
            settings,
            sender,
            TableInbox(batch_df, row_count=batch_df.count()),
            at,
        )

    name = "ingest-polled" if poll_seconds else "ingest"
    return start_stream(
        Store(spark, settings.archive),
        name,
        file_observations,
        handle_batch,
        poll_seconds,
    )


def poll_folders(
    inbox: FolderInbox,
    settings: Settings,
    sender: Sender,
    poll_seconds: float | None = POLL_SECONDS,
    discard: Callable[[str], None] | None = None,
    **listing_options: float,
) -> StreamingQuery:
    """Ingest new and modified files from the input directories. If `poll_seconds` is None, poll only once.

    Each batch reads only the files changed since the previous one, even across restarts; `listing_options` are passed
    to `stream_changes`. Periodically, small writes are compacted and, if `discard` is given, the store is vacuumed.
    """
    settings.require(*_REQUIRED_SETTINGS)
    store = Store(inbox.spark, settings.archive)

    def handle_batch(changes: DataFrame, batch_id: int) -> None:
        run_once(
            inbox.spark, settings, sender, replace(inbox, changes=materialize(changes))
        )
        if (batch_id + 1) % CYCLES_PER_MAINTENANCE == 0:
            compact_small_writes(store)
            if discard:
                store.sweep(discard)

    listings = stream_changes(inbox, settings.inputs, **listing_options)
    return start_stream(store, "changes", listings, handle_batch, poll_seconds)


def run_with_restarts(
    start_query: Callable[[], StreamingQuery], pause_seconds: float = POLL_SECONDS
) -> None:
    """Run a streaming query until it finishes or is stopped. A failed batch is logged and retried after a delay."""
    while True:
        try:
            start_query().awaitTermination()
            return
        except StreamingQueryException:
            log.exception("a cycle failed; its files are taken in the next one")
            time.sleep(pause_seconds)
