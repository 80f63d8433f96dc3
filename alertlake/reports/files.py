"""Reports on source files: archive-to-ledger reconciliation, dead letters and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions.times import millis_between
from alertlake.operators.events import is_dead_letter
from alertlake.operators.intake import FILE_KEY
from alertlake.operators.ledger import MOVED_PREFIX
from alertlake.operators.skew import join_summary, with_last_preceding_value


def audit_archive_against_ledger(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files that are inconsistent between the archive and the ledger, with the first failed check."""
    ledger_counts = ledger.groupBy(*FILE_KEY).agg(F.count("*").alias("ledger_rows"))
    archive_stats = events.groupBy(*FILE_KEY).agg(
        F.count("*").alias("event_rows"),
        F.count_distinct("event_index").alias("distinct_indexes"),
        F.min("event_index").alias("first_index"),
        F.max("event_index").alias("last_index"),
    )
    count_cols = ["ledger_rows", "event_rows", "distinct_indexes"]
    problem = (
        F.when(F.col("ledger_rows") == 0, "no_ledger_row")
        .when(F.col("event_rows") == 0, "no_events")
        .when(
            (F.col("first_index") != 0)
            | (F.col("last_index") != F.col("distinct_indexes") - 1),
            "index_gap",
        )
        .when(
            (F.col("ledger_rows") > 1)
            | (F.col("event_rows") > F.col("distinct_indexes")),
            "taken_twice",
        )
    )
    files = ledger_counts.join(archive_stats, FILE_KEY, "full").fillna(0, count_cols)
    return files.select(*FILE_KEY, problem.alias("problem"), *count_cols).filter(
        "problem is not null"
    )


def dead_letter_recoveries(events: DataFrame) -> DataFrame:
    """Return each dead letter with the next valid file version archived at the same path, if any."""
    dead_letter_paths = events.filter(is_dead_letter()).select("source_path").distinct()
    history = join_summary(events, dead_letter_paths, ["source_path"]).select(
        "event_id",
        "source_path",
        "file_sha256",
        "archived_at",
        is_dead_letter().alias("is_dead"),
    )
    # Dead letters sort first on ties, so a valid row with the same timestamp is not counted as a recovery.
    newest_first = [F.desc("archived_at"), F.desc("is_dead"), F.desc("event_id")]
    valid_version = F.when(~F.col("is_dead"), F.struct("file_sha256", "archived_at"))
    return (
        with_last_preceding_value(
            history, ["source_path"], newest_first, valid_version, "next"
        )
        .filter("is_dead")
        .select(
            "event_id",
            "source_path",
            F.col("next.file_sha256").alias("recovered_sha256"),
            F.col("next.archived_at").alias("recovered_at"),
            millis_between("archived_at", "next.archived_at").alias("wait_ms"),
        )
    )


def copies(ledger: DataFrame) -> DataFrame:
    """Return file digests recorded under multiple paths, with the original file and the redundant bytes."""
    digest_stats = ledger.groupBy("file_sha256").agg(
        F.count_distinct("source_path").alias("path_count"),
        F.count("*").alias("ledger_rows"),
        F.min(F.struct("processed_at", "file_id", "source_path", "size_bytes")).alias(
            "original"
        ),
        F.sum("size_bytes").alias("total_bytes"),
    )
    return digest_stats.filter("path_count > 1").select(
        "file_sha256",
        "path_count",
        "ledger_rows",
        F.col("original.source_path").alias("first_path"),
        F.col("original.processed_at").alias("first_processed_at"),
        (F.col("total_bytes") - F.col("original.size_bytes")).alias("redundant_bytes"),
    )


def monthly_archive_summary(archive: DataFrame) -> DataFrame:
    """Summarize the archive by month and store."""
    return archive.groupBy("archive_month", "store_name").agg(
        F.count("*").alias("event_count"),
        F.count_distinct(*FILE_KEY).alias("file_count"),
        F.count_if(~F.col("sent_syslog")).alias("unsent_events"),
        F.min("archived_at").alias("first_archived_at"),
        F.max("archived_at").alias("last_archived_at"),
    )


def with_event_counts(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Add each file's event_count, dead_letters, sent_events and unsent_events (0 for files with no events)."""
    per_file = events.groupBy(*FILE_KEY).agg(
        F.count("*").alias("event_count"),
        F.count_if(is_dead_letter()).alias("dead_letters"),
        F.count_if("sent_syslog").alias("sent_events"),
        F.count_if(~F.col("sent_syslog")).alias("unsent_events"),
    )
    return join_summary(ledger, per_file, FILE_KEY, "left").fillna(
        0, per_file.drop(*FILE_KEY).columns
    )


def find_prematurely_closed_files(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return ledger rows marked as fully sent or deleted that still have unsent events in the archive.

    Files moved to an error directory are excluded, since they are moved regardless of delivery status.
    """
    is_deleted = F.col("deleted") & ~F.coalesce("last_error", F.lit("")).startswith(
        MOVED_PREFIX
    )
    unsent = (
        events.filter(~F.col("sent_syslog"))
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("unsent_events"),
            F.min("archived_at").alias("unsent_since"),
        )
    )
    return join_summary(
        ledger.filter(F.col("all_sent") | is_deleted), unsent, FILE_KEY
    ).select(
        "file_id",
        *FILE_KEY,
        is_deleted.alias("source_deleted"),
        "unsent_events",
        "unsent_since",
    )


def path_history(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize the ingestion history of each path in `versions`, whose rows must be distinct.

    is_known is true if any of the path's given versions is already in the ledger.
    """
    ingested = ledger.groupBy(*FILE_KEY).agg(
        F.count("*").alias("times"), F.max("processed_at").alias("taken_at")
    )
    ingested_at_paths = join_summary(
        ingested, versions.select("source_path").distinct(), ["source_path"]
    )
    return (
        ingested_at_paths.join(
            versions.withColumn("seen", F.lit(True)), FILE_KEY, "full"
        )
        .groupBy("source_path")
        .agg(
            F.zeroifnull(F.sum("times")).alias("times_taken"),
            F.count("times").alias("versions_taken"),
            F.max("taken_at").alias("last_taken_at"),
            F.bool_or(F.isnotnull("seen") & F.isnotnull("times")).alias("is_known"),
        )
    )
