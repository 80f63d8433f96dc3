"""Track pending work in two narrow tables so that runs do not have to scan the full history.

Every job that adds events or changes a state uses these functions, which keep the tables up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.operators import disposal, ledger
from alertlake.operators.intake import FILE_KEY
from alertlake.operators.skew import broadcast_if_small, with_row_number
from alertlake.sources.catalog import EVENTS, FILE_STATES, OPEN_FILES, UNSENT_EVENTS
from alertlake.sources.store import Table, Transaction, WriteResult


def with_new_ids(
    transaction: Transaction, table: Table, blocks: DataFrame
) -> DataFrame:
    """Assign the table's next consecutive ids to materialized rows from `with_partition_blocks`."""
    numbered_df = with_row_number(blocks, table.id_column)
    return numbered_df.withColumn(
        table.id_column, F.col(table.id_column) + (transaction.next_id(table) - 1)
    )


def to_unsent_events(transaction: Transaction, write_result: WriteResult) -> DataFrame:
    """Build the UNSENT_EVENTS rows for events written by this transaction."""
    return write_result.rows.filter("not sent_syslog").withColumn(
        "archived_no", F.lit(transaction.number)
    )


def add_events(transaction: Transaction, events: DataFrame) -> WriteResult:
    """Archive events that already have ids, and enqueue the unsent ones in UNSENT_EVENTS."""
    write_result = transaction.append(
        EVENTS, events, unsent=F.count_if(~F.col("sent_syslog"))
    )
    if write_result.totals["unsent"]:
        transaction.append(UNSENT_EVENTS, to_unsent_events(transaction, write_result))
    return write_result


def events_of(transaction: Transaction, unsent_events: DataFrame) -> DataFrame:
    """Look up the archive rows for a non-empty set of UNSENT_EVENTS rows.

    The scan is pruned to data written to their months since the oldest of them, and to row groups with unsent events.
    """
    aggregates = (
        F.collect_set("archive_month"),
        F.min("archived_no"),
        F.min("event_id"),
        F.max("event_id"),
        F.count("*"),
    )
    months, min_archived_no, min_id, max_id, row_count = unsent_events.agg(
        *aggregates
    ).first()
    candidates = transaction.read(EVENTS, months, min_archived_no).filter(
        F.col("event_id").between(min_id, max_id)
    )
    unsent_ids = broadcast_if_small(unsent_events.select("event_id"), row_count)
    return candidates.filter("not sent_syslog").join(
        unsent_ids, "event_id", "left_semi"
    )


def dequeue_delivered(transaction: Transaction, resends: DataFrame) -> None:
    """Remove events with a successful attempt in `resends` from UNSENT_EVENTS."""
    remaining_df = transaction.read(UNSENT_EVENTS).join(
        resends.filter("succeeded"), "event_id", "left_anti"
    )
    transaction.overwrite(UNSENT_EVENTS, remaining_df)


def to_open_files(entries: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Join ledger rows to their quarantine location, if any, and add a row for each unreadable quarantined file."""
    locations = quarantined.select(*FILE_KEY, "stored_as", "move_error")
    unreadable_files = locations.filter("file_sha256 = ''").withColumns(
        {"all_sent": F.lit(True), "deleted": F.lit(False)}
    )
    return entries.join(locations, FILE_KEY, "left").unionByName(
        unreadable_files, allowMissingColumns=True
    )


def filter_open_files(files: DataFrame) -> DataFrame:
    """Return the files that still need processing in a later run."""
    last_outcome = F.coalesce("last_outcome", F.lit(""))
    is_resolved_unreadable = F.col("file_id").isNull() & last_outcome.isin(
        disposal.DONE, disposal.MISSING, disposal.CHANGED
    )
    is_handed_over = F.col("all_sent") & (last_outcome == disposal.HANDED_OVER)
    return ledger.filter_unfinished(files).filter(
        ~is_resolved_unreadable & ~is_handed_over
    )


def log_states(transaction: Transaction, states: DataFrame) -> WriteResult:
    """Append new file states to FILE_STATES. Expects at most one state per ledger row."""
    return transaction.append(
        FILE_STATES, states.withColumn("state_no", F.lit(transaction.number))
    )


def update_file_states(transaction: Transaction, states: DataFrame) -> DataFrame:
    """Log the states with `log_states`, apply them to OPEN_FILES, and return the logged rows."""
    write_result = log_states(transaction, states)
    if write_result.row_count and transaction.folders(OPEN_FILES):
        transaction.overwrite(
            OPEN_FILES,
            filter_open_files(
                ledger.apply_latest_state(
                    transaction.read(OPEN_FILES), write_result.rows
                )
            ),
        )
    return write_result.rows
