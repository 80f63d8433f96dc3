"""Definitions of the store's tables and of the views that expose their current state.

Events and ledger rows are written once. Later updates go to narrow change logs, RESENDS and FILE_STATES, which the
ARCHIVE and LEDGER views join back in. Runs read neither view: they work from UNSENT_EVENTS and OPEN_FILES.
"""

from pyspark.sql import DataFrame

from alertlake.functions.times import utc_month
from alertlake.operators import delivery, ledger
from alertlake.sources.buckets import bucketed_table
from alertlake.sources.store import Table, Transaction, View
from alertlake.sources.tables import SCHEMAS

# One row per event, with the outcome of its first send attempt. Columns beyond the export schema are null in
# imported rows. Only whole-file dead letters have raw_content and raw_bytes, `copies` is set by compaction,
# and events recovered from a dead letter have its dead_letter_id. The sort order and small row groups let
# queries for unsent events, or for a time range, skip most of a monthly partition.
EVENTS = Table(
    "archive",
    SCHEMAS["archived_events"]
    + """, source_type string, flat_json string, normalized string, decode_error string, raw_bytes binary,
    error_dir string, copies bigint, dead_letter_id bigint, tried_at timestamp, archive_month string""",
    split_by="archive_month",
    sort_by=("sent_syslog", "archived_at", "event_id"),
    id_column="event_id",
    defaults={"archive_month": lambda: utc_month("archived_at")},
    parquet_options={
        "parquet.block.size": 32 << 20,
        "parquet.page.row.count.limit": 2000,
    },
)

# The raw bytes of every ingested file, stored once per file rather than with each event.
RAW_FILES = Table(
    "raw_files",
    """source_path string, file_sha256 string, modified_at timestamp, alert_type string, error_dir string,
    size_bytes bigint, raw_bytes binary, store_name string, archived_at timestamp, archive_month string""",
    split_by="archive_month",
)

# One row per file, with its state at ingestion.
FILES = bucketed_table(
    "ledger", SCHEMAS["processed_files"], "source_path", id_column="file_id"
)

# One row per send attempt. RESENDS holds those not yet reflected in EVENTS; SETTLED_ATTEMPTS holds the rest.
RESENDS = Table("resends", SCHEMAS["send_attempts"])
SETTLED_ATTEMPTS = Table(
    "settled_tries",
    f"{SCHEMAS['send_attempts']}, month string",
    split_by="month",
    defaults={"month": lambda: utc_month("attempted_at")},
)

# One row per file state change or source file disposal outcome; see operators/disposal.py for the outcomes.
# state_no increases with each commit. An unreadable file has no ledger row, and therefore no file_id.
FILE_STATES = Table(
    "file_states",
    """file_id bigint, source_path string, file_sha256 string, state_no bigint, all_sent boolean, deleted boolean,
    deleted_at timestamp, last_error string, run_id bigint, released_at timestamp, source_action string,
    stored_as string, outcome string, action_error string""",
)

# Pending work: events awaiting delivery, each with the number of the commit that archived it, and files
# awaiting delivery or disposal.
UNSENT_EVENTS = Table(
    "unsent_events",
    "event_id bigint, archive_month string, source_path string, file_sha256 string, archived_no bigint",
)
OPEN_FILES = Table(
    "open_files",
    f"{SCHEMAS['processed_files']}, stored_as string, move_error string, last_outcome string",
)

# Quarantined files with their raw bytes, their name in the error folder and the copy error, if any.
QUARANTINE = Table(
    "quarantine",
    """source_path string, file_sha256 string, reason string, raw_bytes binary, stored_as string,
    quarantined_at timestamp, move_error string, error_dir string""",
    split_by="error_dir",
)

# One row per run. deadline_at is its send deadline, including any grace period.
HEARTBEATS = Table(
    "heartbeats",
    """run_id bigint, host_name string, deadman string, status string, error_text string, started_at timestamp,
    ended_at timestamp, duration_ms bigint, events_new bigint, events_sent_ok bigint, events_sent_err bigint,
    events_replay_ok bigint, events_replay_err bigint, files_ingested bigint, files_deleted bigint,
    max_lag_ms bigint, deadline_at timestamp""",
)


def _read_archive(tables: Transaction) -> DataFrame:
    return delivery.apply_resends(tables.read(EVENTS), tables.read(RESENDS))


def _read_ledger(tables: Transaction) -> DataFrame:
    return ledger.apply_latest_state(
        tables.read(FILES).drop("key_hash", "bucket"), tables.read(FILE_STATES)
    )


def _read_attempts(tables: Transaction) -> DataFrame:
    return tables.read(SETTLED_ATTEMPTS).drop("month").union(tables.read(RESENDS))


def _read_releases(tables: Transaction) -> DataFrame:
    return tables.read(FILE_STATES).filter("outcome is not null")


# All events with their current delivery state.
ARCHIVE: View = _read_archive

# All ingested files with their current state. `deleted` means the source file is no longer in the inbox.
LEDGER: View = _read_ledger

# All event send attempts.
ATTEMPTS: View = _read_attempts

# Disposal outcomes of released source files.
RELEASES: View = _read_releases
