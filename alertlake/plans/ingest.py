"""Ingest new files: archive their raw bytes and events, attempt delivery once, and record them in the ledger.

Each step reads the previous step's output, so files are read, decoded and sent only once. All
writes are committed atomically. A run that fails before the commit stores nothing, but may already
have sent lines that the next run sends again. With a deadline, this applies to each batch of files,
and events that cannot be sent in time are archived as unsent.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions.decode import split_events
from alertlake.functions.paths import monthly_store_name
from alertlake.operators import delivery, intake, quarantine
from alertlake.operators.archive import format_month
from alertlake.operators.intake import FILE_KEY
from alertlake.operators.routing import route
from alertlake.operators.skew import with_partition_blocks, broadcast_if_small
from alertlake.plans import backlog
from alertlake.plans.context import RunContext
from alertlake.session import (
    materialize,
    materialize_and_count,
    run_concurrently,
    small_arrow_batches,
)
from alertlake.settings import Settings
from alertlake.sources.buckets import assign_buckets, look_up
from alertlake.sources.catalog import (
    EVENTS,
    FILES,
    OPEN_FILES,
    QUARANTINE,
    RAW_FILES,
    SETTLED_ATTEMPTS,
)
from alertlake.sources.inbox import Inbox, Scan
from alertlake.sources.store import Transaction, WriteResult

# Broadcast threshold for known files (about 30 MB of paths and digests).
MAX_BROADCAST_FILES = 200_000


class IngestResult(NamedTuple):
    """Rows added by one ingestion, read back from the store."""

    events: DataFrame
    ledger: DataFrame
    quarantine: DataFrame


def _empty_result(run: RunContext) -> IngestResult:
    return IngestResult(
        *(table.empty(run.spark) for table in (EVENTS, FILES, QUARANTINE))
    )


def with_archive_columns(run: RunContext, rows: DataFrame) -> DataFrame:
    """Add the archived_at, archive_month and store_name columns from the run context."""
    month = F.lit(format_month(run.at))
    store_name = monthly_store_name(month, run.settings.store_prefix)
    return rows.withColumns(
        {"archived_at": F.lit(run.at), "archive_month": month, "store_name": store_name}
    )


def to_unsent_archive_rows(events: DataFrame, settings: Settings) -> DataFrame:
    """Convert decoded events to enriched, unsent archive rows, including event_time."""
    return intake.enrich(
        events, settings.station_codes, settings.hash_digits, dated=True
    ).withColumns(
        {
            "raw_content": F.make_valid_utf8(F.col("raw_bytes").cast("string")),
            "sent_syslog": F.lit(False),
            "send_error": F.lit(""),
            "sent_at": F.lit(None).cast("timestamp"),
        }
    )


def archive_rows(files: DataFrame, settings: Settings) -> DataFrame:
    """Decode rows of the raw_files table into unsent archive rows."""
    return to_unsent_archive_rows(
        split_events(files.filter("raw_bytes is not null"), with_flat=True), settings
    )


def _get_known_unreadable_files(transaction: Transaction, scan: Scan) -> DataFrame:
    """Return known unreadable files. Live scans track them only until moved, since the path may be reused."""
    return transaction.read(OPEN_FILES if scan.is_live else QUARANTINE).filter(
        "file_sha256 = ''"
    )


def find_new_files(run: RunContext, transaction: Transaction, scan: Scan) -> DataFrame:
    """Return routed files that are not yet in the store, including unreadable files to quarantine."""
    ingested = look_up(transaction, FILES, scan.paths, scan.path_count).select(
        *FILE_KEY
    )
    # A typical poll finds few known files, so a broadcast anti join drops them without a shuffle.
    known_with_count = materialize_and_count(
        ingested.union(
            _get_known_unreadable_files(transaction, scan).select(*FILE_KEY)
        ).distinct()
    )
    scanned_files = intake.with_digest(scan.sightings, keep_unreadable=True)
    new_files = scanned_files.join(
        broadcast_if_small(*known_with_count, MAX_BROADCAST_FILES),
        FILE_KEY,
        "left_anti",
    )
    routed = route(
        new_files if scan.is_live else intake.deduplicate_files(new_files),
        run.settings.inputs,
    )
    eligible = routed.filter(
        (F.col("file_sha256") != "") | F.col("error_dir").isNotNull()
    )
    return with_archive_columns(
        run, eligible.withColumn("size_bytes", F.octet_length("raw_bytes"))
    )


def send_and_assign_ids(
    run: RunContext, transaction: Transaction, events: DataFrame
) -> DataFrame:
    """Send rows from `to_unsent_archive_rows` if the run has a sender, and assign their IDs without a shuffle."""
    blocks = with_partition_blocks(
        EVENTS.conform(events, "event_time").drop("event_id", "tried_at")
    )
    if run.sender is None:
        return backlog.with_new_ids(
            transaction, EVENTS, materialize(blocks.drop("event_time"))
        )
    attempted = run.send(blocks, blocks.columns, decoded=True)
    return backlog.with_new_ids(
        transaction, EVENTS, delivery.with_first_outcome(attempted)
    )


def _write_quarantine(
    run: RunContext,
    transaction: Transaction,
    scan: Scan,
    files: DataFrame,
    events: DataFrame,
    error_root: str,
) -> DataFrame:
    """Quarantine unreadable and dead-lettered files whose input has an error folder."""
    if not any(spec.error_dir for spec in run.settings.inputs):
        return QUARANTINE.empty(run.spark)
    columns = [*FILE_KEY, "raw_bytes", "error_dir"]
    unreadable = files.filter("file_sha256 = ''").select(
        *columns, F.lit("unreadable").alias("reason")
    )
    invalid = events.filter("raw_bytes is not null").select(
        *columns, F.lit("invalid_json").alias("reason")
    )
    bad_files, bad_count = materialize_and_count(
        unreadable.union(invalid).filter("error_dir is not null")
    )
    if not bad_count:
        return QUARANTINE.empty(run.spark)
    named = quarantine.with_stored_name(
        bad_files, _get_known_unreadable_files(transaction, scan), error_root
    )
    copied = quarantine.copy_to_error_folders(named, error_root)
    return transaction.append(
        QUARANTINE, copied.withColumn("quarantined_at", F.lit(run.at))
    ).rows


def _write_ledger(
    run: RunContext, transaction: Transaction, files: WriteResult, events: DataFrame
) -> WriteResult:
    """Append an open ledger entry for each readable file."""
    pending_files = (
        events.filter("not sent_syslog")
        .select(*FILE_KEY)
        .distinct()
        .withColumn("all_sent", F.lit(False))
    )
    entries = files.rows.filter("file_sha256 != ''").join(
        pending_files, FILE_KEY, "left"
    )
    state_columns = {
        "mod_unix_nano": F.zeroifnull(
            F.try_multiply(F.unix_micros("modified_at"), F.lit(1000))
        ),
        "processed_at": F.lit(run.at),
        "all_sent": F.col("all_sent").isNull(),
        "deleted": F.lit(False),
        "last_error": F.lit(""),
    }
    blocks = materialize(
        with_partition_blocks(
            assign_buckets(
                FILES,
                FILES.conform(entries.withColumns(state_columns)),
                files.row_count,
            )
        )
    )
    return transaction.append(FILES, backlog.with_new_ids(transaction, FILES, blocks))


def _write_and_commit(
    run: RunContext,
    transaction: Transaction,
    inbox: Inbox,
    scan: Scan,
    files: WriteResult,
    events: DataFrame,
) -> IngestResult:
    """Send the events decoded from the stored raw files, write the downstream tables, and commit."""
    events = send_and_assign_ids(run, transaction, events)
    writes = [
        lambda: backlog.add_events(transaction, events),
        lambda: _write_ledger(run, transaction, files, events),
        lambda: _write_quarantine(
            run, transaction, scan, files.rows, events, run.error_root(inbox)
        ),
    ]
    if run.sender is not None:
        writes.append(
            lambda: run.log_attempts(transaction, SETTLED_ATTEMPTS, events, "first")
        )
    with small_arrow_batches(run.spark):
        archived, entries, quarantined, *_ = run_concurrently(run.spark, *writes)
    transaction.append(OPEN_FILES, backlog.to_open_files(entries.rows, quarantined))
    transaction.commit()
    run.count(files_ingested=entries.row_count, events_new=archived.row_count)
    run.deadline.finished_rows += entries.row_count
    return IngestResult(archived.rows, entries.rows, quarantined)


def _exclude_open_files(transaction: Transaction, inbox: Inbox, scan: Scan) -> Scan:
    """Exclude ingested files that are still open. They make up most of an inbox and need no ledger lookup."""
    if not (scan.path_count and scan.is_live and transaction.folders(OPEN_FILES)):
        return scan
    scanned_keys = intake.with_digest(scan.sightings, keep_unreadable=True).select(
        *FILE_KEY
    )
    candidates = intake.exclude_known_files(scanned_keys, transaction.read(OPEN_FILES))
    return inbox.look_at(*materialize_and_count(candidates.select("source_path")))


def _ingest_scan(run: RunContext, inbox: Inbox, scan: Scan) -> IngestResult:
    with run.deadline.enforced(run.spark), run.store.transaction() as transaction:
        if (scan := _exclude_open_files(transaction, inbox, scan)).path_count == 0:
            return _empty_result(run)
        files = transaction.append(RAW_FILES, find_new_files(run, transaction, scan))
        if not files.row_count:
            return _empty_result(run)
        return _write_and_commit(
            run, transaction, inbox, scan, files, archive_rows(files.rows, run.settings)
        )


def ingest_new_files(run: RunContext, inbox: Inbox) -> IngestResult:
    """Ingest new files from the inbox. Bad files become dead letters and do not block other files."""
    run.settings.require("inputs")
    with run.deadline.enforced(run.spark):
        scan = inbox.scan(run.settings.inputs)
    run.passed_over = scan.passed_over
    if not run.deadline:
        return _ingest_scan(run, inbox, scan)
    results = [
        _ingest_scan(run, inbox, inbox.look_at(*batch))
        for batch in run.deadline.slices(scan.paths, "source_path")
    ]
    return IngestResult(
        *(
            reduce(DataFrame.union, tables)
            for tables in zip(_empty_result(run), *results)
        )
    )


def ingest_bad_files(run: RunContext, inbox: Inbox) -> IngestResult:
    """Like `ingest_new_files`, but only for unreadable and invalid files. The rest are left for a later run."""
    transaction = run.store.transaction()
    scan = inbox.scan(run.settings.inputs)
    bad_files = materialize(
        quarantine.bad_files(find_new_files(run, transaction, scan))
    )
    dead_letters = to_unsent_archive_rows(
        intake.build_dead_letters(bad_files.filter("raw_bytes is not null")),
        run.settings,
    )
    return _write_and_commit(
        run,
        transaction,
        inbox,
        scan,
        transaction.append(RAW_FILES, bad_files),
        dead_letters,
    )
