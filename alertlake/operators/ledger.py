"""Source file lifecycle: a file is complete once all its events are sent, and closed once it is removed from the inbox."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.operators.disposal import DONE, MISSING
from alertlake.operators.intake import FILE_KEY, get_latest_sightings
from alertlake.operators.skew import join_summary

# Messages and prefixes for the ledger's last_error column.
MOVED_PREFIX = "moved to error_dir: "
MOVE_FAILED_PREFIX = "move to error_dir failed: "
DELETE_FAILED_PREFIX = "delete failed: "
FILE_MISSING = "file missing"

# The mutable columns of a ledger row.
STATE_COLUMNS = ("all_sent", "deleted", "deleted_at", "last_error")


def apply_latest_state(entries: DataFrame, states: DataFrame) -> DataFrame:
    """Update each ledger row's STATE_COLUMNS from the latest state (highest state_no) logged for its file_id, if any."""
    states_by_file = states.filter("file_id is not null").groupBy("file_id")
    latest_states = states_by_file.agg(
        F.max_by(F.struct(*STATE_COLUMNS), "state_no").alias("latest")
    )
    updates = {
        name: F.when(F.col("latest").isNull(), F.col(name)).otherwise(
            F.col("latest")[name]
        )
        for name in STATE_COLUMNS
    }
    return (
        entries.join(latest_states, "file_id", "left")
        .withColumns(updates)
        .select(*entries.columns)
    )


def filter_unfinished(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that are not fully sent or not yet closed."""
    return ledger.filter(~F.col("all_sent") | ~F.col("deleted"))


def with_completion(files: DataFrame, events: DataFrame) -> DataFrame:
    """Add each file's event counts, completion flag and first unsent event. Files without events are dropped."""
    unsent_id = F.when(~F.col("sent_syslog"), F.col("event_id"))
    file_stats = events.groupBy(*FILE_KEY).agg(
        F.count("*").alias("total_events"),
        F.count_if("sent_syslog").alias("sent_events"),
        F.bool_and("sent_syslog").alias("is_complete"),
        F.min(unsent_id).alias("blocking_event_id"),
        F.min_by("send_error", unsent_id).alias("blocking_error"),
    )
    return join_summary(files, file_stats, FILE_KEY)


def filter_fully_sent(files: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows of `files` that have at least one event and no unsent events."""
    return with_completion(files, events).filter("is_complete").select(*files.columns)


def mark_sent(entries: DataFrame, is_complete: Column) -> DataFrame:
    """Mark complete ledger rows as fully sent, clearing last_error on the newly marked ones."""
    last_error = F.when(is_complete & ~F.col("all_sent"), "").otherwise(
        F.col("last_error")
    )
    return entries.withColumns(
        {"all_sent": F.col("all_sent") | is_complete, "last_error": last_error}
    )


def source_action() -> Column:
    """Return a file's disposal action: 'quarantine' if it has a stored_as in an error folder, else 'delete'."""
    return F.when(F.col("stored_as").isNull(), "delete").otherwise("quarantine")


def action_error() -> Column:
    """Build the error message for a failed delete or move from the `refusal` column; null if that is null."""
    return F.concat(
        F.when(F.col("stored_as").isNull(), DELETE_FAILED_PREFIX).otherwise(
            MOVE_FAILED_PREFIX
        ),
        "refusal",
    )


def apply_disposal_outcomes(entries: DataFrame, disposed_at: datetime) -> DataFrame:
    """Apply each open ledger row's `outcome`, if any. A row is closed only if its file was removed or is missing."""
    outcome = F.when(~F.col("deleted"), F.col("outcome"))
    is_removed = outcome.isin(DONE, MISSING)
    moved_message = F.concat(F.lit(MOVED_PREFIX), "stored_as")
    message = F.when(outcome == DONE, F.coalesce(moved_message, F.lit(""))).when(
        outcome == MISSING, FILE_MISSING
    )
    return entries.withColumns(
        {
            "deleted": F.coalesce(is_removed, "deleted"),
            "deleted_at": F.when(is_removed, F.lit(disposed_at)).otherwise(
                F.col("deleted_at")
            ),
            "last_error": F.coalesce(
                message.when(outcome.isNotNull(), action_error()), "last_error"
            ),
        }
    )


def get_files_awaiting_removal(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct files that are fully sent and have an open ledger row."""
    return filter_fully_sent(
        ledger.filter(~F.col("deleted")).select(*FILE_KEY).distinct(), events
    )


def get_disposable_files(
    ledger: DataFrame, events: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Return fully sent files that await removal, with their disposal: delete, changed or missing."""
    pending_files = get_files_awaiting_removal(ledger, events)
    digest = F.when(~F.col("is_dir"), F.sha2("raw_bytes", 256))
    last_seen = get_latest_sightings(
        sightings.select("source_path", "seen_at", digest.alias("seen_sha256"))
    )
    disposal = (
        F.when(F.col("seen_at").isNull(), "missing")
        .when(F.col("seen_sha256") == F.col("file_sha256"), "delete")
        .otherwise("changed")
    )
    return join_summary(pending_files, last_seen, ["source_path"], "left").select(
        *FILE_KEY, disposal.alias("disposal"), F.col("seen_at").alias("last_seen_at")
    )


def apply_file_actions(ledger: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply logged deletes and moves in chronological order and return only the affected ledger rows."""
    detail = F.coalesce("action_detail", F.lit("")).alias("detail")
    action_summary = (
        actions.filter(F.col("action_kind").isin("delete", "move"))
        .groupBy("file_id")
        .agg(
            F.max(F.struct("acted_at", "succeeded", "action_kind", detail)).alias(
                "last"
            ),
            F.max(F.when(F.col("succeeded"), F.col("acted_at"))).alias("removed_at"),
        )
    )
    is_move = F.col("last.action_kind") == "move"
    succeeded = F.col("last.succeeded")
    prefix = (
        F.when(is_move & succeeded, MOVED_PREFIX)
        .when(is_move, MOVE_FAILED_PREFIX)
        .when(~succeeded, DELETE_FAILED_PREFIX)
    )
    merged = ledger.join(action_summary, "file_id").withColumns(
        {
            "deleted": F.col("deleted") | F.col("removed_at").isNotNull(),
            "deleted_at": F.coalesce("removed_at", "deleted_at"),
            "last_error": F.coalesce(F.concat(prefix, "last.detail"), F.lit("")),
        }
    )
    return merged.select(*ledger.columns)
