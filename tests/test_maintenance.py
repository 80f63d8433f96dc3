"""Tests that maintenance jobs are idempotent and modify only the intended data."""

import pytest

from alertlake import Settings
from alertlake.plans import maintenance
from alertlake.plans.context import RunContext
from alertlake.sources.catalog import (
    ARCHIVE,
    ATTEMPTS,
    LEDGER,
    OPEN_FILES,
    RESENDS,
    UNSENT_EVENTS,
)
from alertlake.sources.store import Transaction
from alertlake.sources.tables import read_station_codes, read_table
from tests.support import assert_same_rows, discard, collect_tuples, run_sql, utc

DELIVERY_STATE = ["sent_syslog", "send_error", "sent_at", "tried_at"]


@pytest.mark.parametrize(
    ("job", "argument", "table", "changed_columns"),
    [
        (maintenance.merge_send_outcomes, "send_attempts", ARCHIVE, DELIVERY_STATE),
        (
            maintenance.merge_file_actions,
            "file_actions",
            LEDGER,
            ["deleted", "deleted_at", "last_error"],
        ),
        (maintenance.retag_archive, "codes", ARCHIVE, ["cccc"]),
        (maintenance.rehash_archive, "digits", ARCHIVE, ["content_hash"]),
    ],
)
def test_update_changes_only_target_columns_and_is_idempotent(
    spark, tables_dir, store, job, argument, table, changed_columns
):
    settings = {"codes": read_station_codes(spark, tables_dir), "digits": 24}
    job_input = (
        settings[argument]
        if argument in settings
        else read_table(spark, tables_dir, argument)
    )
    maintenance.load_exports(store, tables_dir)
    before_df = store.read(table)
    job(store, job_input)
    after_df = store.read(table)
    job(store, job_input)

    assert set(collect_tuples(before_df)) != set(collect_tuples(after_df))
    assert_same_rows(
        collect_tuples(after_df.drop(*changed_columns)),
        collect_tuples(before_df.drop(*changed_columns)),
    )
    assert_same_rows(collect_tuples(store.read(table)), collect_tuples(after_df))


def test_overlapping_loads_store_each_exported_event_once(spark, tables_dir, store):
    events_df = read_table(spark, tables_dir, "archived_events")
    maintenance.load_events(store, events_df.filter("event_index > 0"))
    maintenance.load_events(store, events_df)
    assert_same_rows(
        collect_tuples(store.read(ARCHIVE).select(*events_df.columns)),
        collect_tuples(events_df),
    )


def test_compaction_keeps_rows_intact_and_records_duplicate_counts(
    spark, tables_dir, store
):
    maintenance.load_exports(store, tables_dir)
    merged_columns = ["copies", "sent_syslog", "send_error", "sent_at"]
    rows_before = collect_tuples(store.read(ARCHIVE).drop(*merged_columns))
    maintenance.compact_archive(store)
    compacted_df = store.read(ARCHIVE)
    maintenance.load_exports(store, tables_dir)
    maintenance.compact_archive(store)

    assert set(collect_tuples(compacted_df.drop(*merged_columns))) < set(rows_before)
    assert sum(
        copies for (copies,) in collect_tuples(compacted_df.select("copies"))
    ) == len(rows_before)
    assert_same_rows(collect_tuples(store.read(ARCHIVE)), collect_tuples(compacted_df))


def test_backfill_is_idempotent_and_marks_events_as_sent(spark, tables_dir, store):
    context = RunContext(spark, Settings(archive=store.root))
    legacy_alerts_df = read_table(spark, tables_dir, "legacy_alerts")
    inserted_count = maintenance.backfill_legacy(context, legacy_alerts_df).count()
    assert maintenance.backfill_legacy(context, legacy_alerts_df).isEmpty()

    archive_df = store.read(ARCHIVE)
    assert (
        archive_df.filter("sent_syslog").count() == archive_df.count() == inserted_count
    )
    dead_letter_payloads = set(
        collect_tuples(archive_df.filter("content_hash = ''").select("raw_content"))
    )
    assert dead_letter_payloads and dead_letter_payloads <= set(
        collect_tuples(legacy_alerts_df.select("raw_content").dropna())
    )


def test_dead_letter_recovery_queues_events_once_under_original_file(
    spark, tables_dir, store
):
    maintenance.load_exports(store, tables_dir)
    before_df = store.read(ARCHIVE)
    context = RunContext(spark, Settings(archive=store.root))
    recovered_df = maintenance.salvage_dead_letters(context)
    assert maintenance.salvage_dead_letters(context).isEmpty()
    assert_same_rows(
        collect_tuples(store.read(ARCHIVE)),
        collect_tuples(before_df) + collect_tuples(recovered_df),
    )
    dead_letters_df = before_df.filter("content_hash = ''").selectExpr(
        "event_id", "source_path", "file_sha256", "false"
    )
    lineage = set(
        collect_tuples(
            recovered_df.select(
                "dead_letter_id", "source_path", "file_sha256", "sent_syslog"
            )
        )
    )
    assert lineage and lineage <= set(collect_tuples(dead_letters_df))


def test_expiry_rewrites_only_expired_partitions_and_is_idempotent(
    spark, tables_dir, store
):
    maintenance.load_events(store, read_table(spark, tables_dir, "archived_events"))
    maintenance.load_exports(store, tables_dir, ["processed_files"])
    file_snapshots = [set(store.read(ARCHIVE).inputFiles())]
    alert_files_df = read_table(spark, tables_dir, "alert_files")
    for _ in range(2):
        maintenance.expire_months(
            store, alert_files_df, utc("2025-03-15"), retained_months=3
        )
        file_snapshots.append(set(store.read(ARCHIVE).inputFiles()))
    retained_files = {
        name
        for name in file_snapshots[0]
        if name.partition("archive_month=")[2] >= "202501"
    }
    assert retained_files <= file_snapshots[1] == file_snapshots[2] != file_snapshots[0]


def test_expired_rows_are_deleted_from_disk_and_failed_commit_loses_no_data(
    spark, tables_dir, store, monkeypatch
):
    def collect_record_ids(read):
        table_specs = (
            ("event", "archive", ARCHIVE, "event_id"),
            ("ledger", "ledger", LEDGER, "file_id"),
        )
        return [
            (record_type, record_id)
            for record_type, *source, column in table_specs
            for (record_id,) in collect_tuples(read(*source).select(column))
        ]

    def read_from_store(_directory, view):
        return store.read(view)

    def read_from_disk(directory, _view):
        return spark.read.parquet(f"{store.root}/{directory}")

    def expire():
        maintenance.expire_months(
            store, read_table(spark, tables_dir, "alert_files"), utc("2025-03-15"), 3
        )

    maintenance.load_exports(store, tables_dir)
    ids_before = collect_record_ids(read_from_store)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "commit", lambda _: 1 / 0)
        expire()
    store.sweep(discard)
    assert_same_rows(collect_record_ids(read_from_disk), ids_before)

    expire()
    store.sweep(discard)
    expected = [row[:2] for row in run_sql("expire_archive_months", tables_dir)[1]]
    assert len(expected) < len(ids_before)
    assert_same_rows(collect_record_ids(read_from_disk), expected)
    assert_same_rows(collect_record_ids(read_from_store), expected)


def test_backlog_tables_stay_consistent_across_jobs_and_compaction_merges_logs(
    spark, tables_dir, store
):
    def assert_backlog_consistent():
        unsent_df = store.read(UNSENT_EVENTS).drop("archived_no")
        assert_same_rows(
            collect_tuples(unsent_df),
            collect_tuples(
                store.read(ARCHIVE).filter("not sent_syslog").select(*unsent_df.columns)
            ),
        )
        open_files_df = store.read(LEDGER).filter("not all_sent or not deleted")
        files_with_events_df = open_files_df.join(
            store.read(ARCHIVE), ["source_path", "file_sha256"], "left_semi"
        )
        assert_same_rows(
            collect_tuples(
                store.read(OPEN_FILES).select(*files_with_events_df.columns)
            ),
            collect_tuples(files_with_events_df),
        )

    for name in reversed(maintenance.EXPORTS):
        maintenance.load_exports(store, tables_dir, [name])
    maintenance.merge_send_outcomes(
        store, read_table(spark, tables_dir, "send_attempts")
    )
    maintenance.merge_file_actions(store, read_table(spark, tables_dir, "file_actions"))
    maintenance.salvage_dead_letters(RunContext(spark, Settings(archive=store.root)))
    assert_backlog_consistent()
    rows_before = [collect_tuples(store.read(view)) for view in (LEDGER, ATTEMPTS)]
    maintenance.compact_archive(store)
    maintenance.compact_ledger(store)
    store.sweep(discard)
    assert_backlog_consistent()
    for view, rows in zip((LEDGER, ATTEMPTS), rows_before):
        assert_same_rows(collect_tuples(store.read(view)), rows)
    assert store.read(RESENDS).isEmpty()
