"""Backfill and maintenance jobs for the store. Each job commits atomically and is safe to rerun.

Jobs that update events overwrite the affected month partitions. `Store.sweep` removes the superseded folders.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions.decode import recover_intact_events
from alertlake.functions.text import HASH_DIGITS
from alertlake.operators import archive, delivery, intake, ledger, legacy, retention
from alertlake.operators.events import is_dead_letter
from alertlake.operators.intake import FILE_KEY
from alertlake.operators.skew import with_partition_blocks, join_summary
from alertlake.operators.tagging import Codes
from alertlake.plans import backlog
from alertlake.plans.context import RunContext
from alertlake.plans.ingest import (
    archive_rows,
    to_unsent_archive_rows,
    with_archive_columns,
)
from alertlake.session import materialize, run_concurrently, materialize_to_table
from alertlake.sources.buckets import SMALL_WRITE_BUCKET, assign_buckets
from alertlake.sources.catalog import (
    ARCHIVE,
    EVENTS,
    FILE_STATES,
    FILES,
    HEARTBEATS,
    LEDGER,
    OPEN_FILES,
    RAW_FILES,
    RESENDS,
    SETTLED_ATTEMPTS,
    UNSENT_EVENTS,
)
from alertlake.sources.store import Store, Table, Transaction
from alertlake.sources.tables import read_table

EXPORTS = ("archived_events", "processed_files")

# Every run reads the work tables. Runs only append to the log tables.
WORK_TABLES = (FILES, UNSENT_EVENTS, OPEN_FILES)
LOG_TABLES = (RAW_FILES, SETTLED_ATTEMPTS, HEARTBEATS)


def _repartition_by_time_range(events: DataFrame) -> DataFrame:
    """Range-partition events so that each file in a month covers one delivery state and one time range."""
    return EVENTS.conform(events).repartitionByRange(EVENTS.split_by, *EVENTS.sort_by)


def _insert_new_rows(
    transaction: Transaction, events: DataFrame | None, entries: DataFrame | None
) -> None:
    """Insert rows with new IDs. Ledger entries without events can never complete, so they stay out of OPEN_FILES."""
    all_events = transaction.read(EVENTS)
    all_files = transaction.read(LEDGER)
    writes = []
    if entries is not None:
        entries = entries.join(all_files, "file_id", "left_anti")
        all_files = all_files.unionByName(entries)
        writes.append(
            lambda: transaction.append(
                FILES, assign_buckets(FILES, entries, entries.count())
            )
        )
    if events is not None:
        events = events.join(all_events, "event_id", "left_anti")
        all_events = all_events.unionByName(events, allowMissingColumns=True)
        writes.append(
            lambda: backlog.add_events(transaction, _repartition_by_time_range(events))
        )
    if all(
        rows is not None or transaction.folders(table)
        for rows, table in ((events, EVENTS), (entries, FILES))
    ):
        untracked = ledger.filter_unfinished(all_files).join(
            transaction.read(OPEN_FILES), "file_id", "left_anti"
        )
        new_open_files = join_summary(
            untracked, all_events.select(*FILE_KEY).distinct(), FILE_KEY
        )
        writes.append(lambda: transaction.append(OPEN_FILES, new_open_files))
    run_concurrently(transaction.spark, *writes)


def load_exports(store: Store, folder: str, names: Sequence[str] = EXPORTS) -> None:
    """Seed the store with a collector's exported archive and ledger, loading each export only once."""
    with store.transaction() as transaction:
        new_exports = [
            name for name in names if transaction.claim_batch(f"{folder}/{name}", 0)
        ]
        if new_exports:
            _insert_new_rows(
                transaction,
                *(
                    (
                        read_table(store.spark, folder, name)
                        if name in new_exports
                        else None
                    )
                    for name in EXPORTS
                ),
            )


def load_events(store: Store, events: DataFrame) -> None:
    """Load exported events into the archive, partitioned by archived_at month. Existing events are skipped."""
    with store.transaction() as transaction:
        _insert_new_rows(transaction, events, None)


def _add_new_events(transaction: Transaction, events: DataFrame) -> DataFrame:
    blocks = materialize(with_partition_blocks(EVENTS.conform(events)))
    return backlog.add_events(
        transaction, backlog.with_new_ids(transaction, EVENTS, blocks)
    ).rows


def backfill_legacy(run: RunContext, legacy_alerts: DataFrame) -> DataFrame:
    """Backfill legacy alerts into the archive and return the inserted rows.

    The legacy system already handled them, so they are marked as sent with a null sent_at and no run sends them.
    """
    with run.store.transaction() as transaction:
        files = intake.exclude_known_files(
            legacy.to_file_rows(legacy_alerts, run.at), transaction.read(EVENTS)
        )
        return _add_new_events(
            transaction,
            archive_rows(files, run.settings).withColumn("sent_syslog", F.lit(True)),
        )


def salvage_dead_letters(run: RunContext) -> DataFrame:
    """Archive intact alerts from dead letters as unsent events of the same file, and return the inserted rows.

    Their event_index starts at 1 because the dead letter is left unchanged at index 0.
    """
    with run.store.transaction() as transaction:
        events = transaction.read(EVENTS)
        dead_letters = events.filter(is_dead_letter()).select(
            F.col("event_id").alias("dead_letter_id"),
            *FILE_KEY,
            "alert_type",
            "raw_content",
        )
        unrecovered = dead_letters.join(
            events.select("dead_letter_id").dropna(), "dead_letter_id", "left_anti"
        )
        recovered = recover_intact_events(unrecovered, "raw_content").withColumn(
            "event_index", F.col("event_index") + 1
        )
        return _add_new_events(
            transaction,
            with_archive_columns(run, to_unsent_archive_rows(recovered, run.settings)),
        )


def merge_send_outcomes(store: Store, attempts: DataFrame) -> None:
    """Apply a resend log to the archive's delivery state without rewriting any events."""
    with store.transaction() as transaction:
        resends = RESENDS.conform(
            delivery.filter_delivery_attempts(attempts).filter(
                "attempt_kind = 'resend'"
            )
        )
        new_resends = resends.subtract(transaction.read(RESENDS))
        logged = transaction.append(
            RESENDS, new_resends, delivered=F.count_if("succeeded")
        )
        if logged.totals["delivered"]:
            backlog.dequeue_delivered(transaction, logged.rows)


def merge_file_actions(store: Store, actions: DataFrame) -> None:
    """Update the ledger from a log of deletions and moves, such as the inbox owner's report on released files."""
    with store.transaction() as transaction:
        backlog.update_file_states(
            transaction, ledger.apply_file_actions(transaction.read(LEDGER), actions)
        )


def _update_events(
    store: Store, column: str, with_new_value: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find changed rows and overwrite their month partitions, recomputing the value to avoid shuffling events."""
    with store.transaction() as transaction:
        changes = materialize_to_table(
            archive.changes(with_new_value(transaction.read(EVENTS)), column), "changes"
        )
        if months := EVENTS.parts_of(changes):
            updated = with_new_value(transaction.read(EVENTS, months)).withColumn(
                column, F.col("new_value")
            )
            transaction.overwrite(EVENTS, updated, months)
    return changes


def retag_archive(store: Store, station_codes: Codes) -> DataFrame:
    """Apply new station codes and return the event_id, old_value and new_value of each changed tag."""
    return _update_events(
        store, "cccc", lambda events: archive.with_new_tag(events, station_codes)
    )


def rehash_archive(store: Store, digits: int = HASH_DIGITS) -> DataFrame:
    """Normalize content hash lengths and return the event_id, old_value and new_value of each changed hash."""
    return _update_events(
        store, "content_hash", lambda events: archive.with_new_hash(events, digits)
    )


def compact_archive(store: Store) -> None:
    """Rewrite the archive, deduplicated and sorted by time, with resend outcomes merged into the event rows."""
    with store.transaction() as transaction:
        events = transaction.overwrite(
            EVENTS,
            _repartition_by_time_range(
                archive.deduplicate_events(transaction.read(ARCHIVE))
            ),
        )
        transaction.overwrite(
            UNSENT_EVENTS, backlog.to_unsent_events(transaction, events)
        )
        if transaction.folders(RESENDS):
            transaction.append(SETTLED_ATTEMPTS, transaction.read(RESENDS))
            transaction.clear(RESENDS)


def _overwrite_ledger(
    transaction: Transaction, entries: DataFrame, entry_count: int
) -> None:
    """Overwrite FILES with the given LEDGER rows, and prune the state log to open and unreadable files."""
    entries = transaction.overwrite(
        FILES, assign_buckets(FILES, entries, entry_count)
    ).rows
    if transaction.folders(FILE_STATES):
        states = transaction.read(FILE_STATES)
        open_file_states = states.join(
            entries.filter("not deleted"), "file_id", "left_semi"
        )
        transaction.overwrite(
            FILE_STATES, open_file_states.union(states.filter("file_id is null"))
        )


def compact_ledger(store: Store) -> None:
    """Rewrite the ledger into uniformly sized buckets with all state updates applied."""
    with store.transaction() as transaction:
        _overwrite_ledger(
            transaction, transaction.read(LEDGER), transaction.read(FILES).count()
        )


def compact_small_writes(
    store: Store, tables: Sequence[Table] = WORK_TABLES, min_writes: int = 16
) -> None:
    """Compact each table or partition with at least `min_writes` writes, as frequent runs leave many small folders."""
    with store.transaction() as transaction:
        for table in tables:
            write_counts = Counter(
                table.split_by and folder.rpartition("=")[2]
                for folder in transaction.folders(table)
            )
            fragmented = [
                partition
                for partition, count in write_counts.items()
                if count >= min_writes
            ]
            if table is FILES and SMALL_WRITE_BUCKET in fragmented:
                rows = transaction.read(FILES, [SMALL_WRITE_BUCKET])
                transaction.overwrite(
                    FILES,
                    assign_buckets(FILES, rows, rows.count()),
                    [SMALL_WRITE_BUCKET],
                )
            elif table is not FILES and fragmented:
                partitions, partition_cols = (
                    (fragmented, [table.split_by]) if table.split_by else (None, [])
                )
                transaction.overwrite(
                    table,
                    transaction.read(table, partitions).hint(
                        "rebalance", *partition_cols
                    ),
                    partitions,
                )


def _expire_partitions(
    transaction: Transaction, table: Table, held: DataFrame, since: datetime
) -> DataFrame:
    """Remove expired rows by overwriting their month partitions, and return the removed rows."""
    candidates = transaction.read(table).filter(
        F.col(table.split_by) < archive.format_month(since)
    )
    expired = retention.with_retention_reason(candidates, held, since).filter(
        "kept_for is null"
    )
    if months := table.parts_of(expired):
        rows = retention.with_retention_reason(
            transaction.read(table, months), held, since
        )
        transaction.overwrite(table, rows.filter("kept_for is not null"), months)
    return expired


def _expire_events(transaction: Transaction, held: DataFrame, since: datetime) -> None:
    expired = _expire_partitions(transaction, EVENTS, held, since)
    resends = transaction.read(RESENDS)
    if not resends.join(expired, "event_id", "left_semi").isEmpty():
        transaction.overwrite(RESENDS, resends.join(expired, "event_id", "left_anti"))
    expired_attempts = transaction.read(SETTLED_ATTEMPTS).filter(
        F.col("month") < archive.format_month(since)
    )
    if months := SETTLED_ATTEMPTS.parts_of(expired_attempts):
        transaction.clear(SETTLED_ATTEMPTS, months)


def _expire_files(transaction: Transaction, held: DataFrame, since: datetime) -> None:
    _expire_partitions(transaction, RAW_FILES, held, since)
    entries = retention.with_retention_reason(transaction.read(LEDGER), held, since)
    entry_count, retained_count = entries.agg(F.count("*"), F.count("kept_for")).first()
    if retained_count < entry_count:
        _overwrite_ledger(
            transaction, entries.filter("kept_for is not null"), retained_count
        )


def expire_months(
    store: Store, inbox_files: DataFrame, at: datetime, retained_months: int
) -> DataFrame:
    """Delete events, raw files and ledger rows older than the retention period, unless under a retention hold.

    Also deletes their logged states and old send attempts. Returns the files under a retention hold.
    """
    since = retention.get_retention_cutoff(at, retained_months)
    with store.transaction() as transaction:
        held = materialize_to_table(
            retention.find_retention_holds(
                transaction.read(UNSENT_EVENTS), transaction.read(LEDGER), inbox_files
            ),
            "held",
        )
        run_concurrently(
            store.spark,
            *(
                partial(job, transaction, held, since)
                for job in (_expire_events, _expire_files)
            ),
        )
    return held
