"""Tests for store commits, overwrites, sweeps and partition pruning, and for the shared checkpoint directory."""

import os
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from alertlake import session
from alertlake.operators.archive import filter_archived_since
from alertlake.operators.skew import with_partition_blocks
from alertlake.plans import backlog, maintenance
from alertlake.sources.catalog import ARCHIVE
from alertlake.sources.store import FIRST_GENERATED_ID, Table
from tests.support import (
    corrupt_files,
    discard,
    make_event,
    make_df,
    collect_tuples,
    list_data_files,
    utc,
)

NOTES = Table("notes", "note_id bigint, text string", id_column="note_id")
OTHERS = Table("others", "note_id bigint, text string", split_by="text")


def make_notes_df(spark, **ids_by_text):
    values = ", ".join(
        f"({note_id}L, '{text}')" for text, note_id in ids_by_text.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS notes(note_id, text)")


def test_multi_table_commit_is_atomic(spark, store):
    with pytest.raises(RuntimeError), store.transaction() as transaction:
        transaction.append(NOTES, make_notes_df(spark, lost=1))
        assert transaction.read(NOTES).count() == 1
        raise RuntimeError("stopped")
    with store.transaction() as transaction:
        transaction.append(NOTES, make_notes_df(spark, a=1))
        transaction.append(OTHERS, make_notes_df(spark, b=2))
        assert store.read(NOTES).isEmpty()
    assert collect_tuples(store.read(NOTES)) + collect_tuples(store.read(OTHERS)) == [
        (1, "a"),
        (2, "b"),
    ]


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, store
):
    with store.transaction() as transaction:
        transaction.append(OTHERS, make_notes_df(spark, a=1, b=2, c=3))
    snapshot_df = store.read(OTHERS)
    for rows, partitions in (({"a": 5, "new": 4}, ["a", "b"]), ({"a": 6}, ["a"])):
        with store.transaction() as transaction:
            transaction.overwrite(OTHERS, make_notes_df(spark, **rows), partitions)
    assert sorted(collect_tuples(store.read(OTHERS))) == [
        (3, "c"),
        (4, "new"),
        (6, "a"),
    ]
    with store.transaction() as transaction:
        transaction.overwrite(OTHERS, transaction.read(OTHERS).filter("note_id < 5"))
    assert sorted(collect_tuples(store.read(OTHERS))) == [(3, "c"), (4, "new")]
    assert sorted(collect_tuples(snapshot_df)) == [(1, "a"), (2, "b"), (3, "c")]


def test_tables_are_readable_as_plain_parquet_after_sweep(spark, store):
    for rows in ({"a": 1, "b": 2}, {"a": 3}):
        with store.transaction() as transaction:
            transaction.overwrite(OTHERS, make_notes_df(spark, **rows), ["a"])
            transaction.overwrite(NOTES, make_notes_df(spark, **rows))
    store.transaction().overwrite(OTHERS, make_notes_df(spark, unfinished=4))
    files_before = list_data_files(store)
    stale_paths = []
    store.sweep(stale_paths.append)
    assert list_data_files(store) == files_before and sorted(
        collect_tuples(store.read(OTHERS))
    ) == [(2, "b"), (3, "a")]

    store.sweep(discard)
    for table, expected in ((OTHERS, [(2, "b"), (3, "a")]), (NOTES, [(3, "a")])):
        parquet_df = spark.read.parquet(f"{store.root}/{table.name}").drop("commit_no")
        assert (
            sorted(collect_tuples(parquet_df))
            == sorted(collect_tuples(store.read(table)))
            == expected
        )
    assert (
        not any(map(os.path.exists, stale_paths))
        and len(os.listdir(f"{store.root}/others")) == 2
    )


def test_interrupted_sweep_loses_no_data(spark, store):
    def discard_then_fail(path):
        discard(path)
        raise RuntimeError("stopped")

    for note_id in range(3):
        with store.transaction() as transaction:
            transaction.overwrite(NOTES, make_notes_df(spark, a=note_id))
    with pytest.raises(RuntimeError):
        store.sweep(discard_then_fail)
    assert collect_tuples(store.read(NOTES)) == [(2, "a")]


def test_generated_ids_are_consecutive_across_writes(spark, store):
    for text in "ab":
        with store.transaction() as transaction:
            blocks_df = session.materialize(
                with_partition_blocks(spark.range(50).select(F.lit(text).alias("text")))
            )
            assert (
                transaction.append(
                    NOTES, backlog.with_new_ids(transaction, NOTES, blocks_df)
                ).row_count
                == 50
            )
    rows = sorted(collect_tuples(store.read(NOTES)))
    assert [note_id - FIRST_GENERATED_ID for note_id, _ in rows] == list(range(100))
    assert "".join(text for _, text in rows) == "a" * 50 + "b" * 50


def test_compacting_small_writes_preserves_rows(spark, store):
    for note_id in range(4):
        with store.transaction() as transaction:
            for table in (NOTES, OTHERS):
                transaction.append(
                    table,
                    make_notes_df(spark, often=note_id, **{f"once{note_id}": note_id}),
                )
    rows_before = sorted(collect_tuples(store.read(NOTES)))
    maintenance.compact_small_writes(store, [NOTES, OTHERS], min_writes=2)
    assert (
        sorted(collect_tuples(store.read(NOTES)))
        == sorted(collect_tuples(store.read(OTHERS)))
        == rows_before
    )
    assert [len(store.transaction().folders(table)) for table in (NOTES, OTHERS)] == [
        1,
        5,
    ]


def test_concurrent_writers_conflict(spark, store):
    first_txn = store.transaction()
    second_txn = store.transaction()
    first_txn.append(NOTES, make_notes_df(spark, a=1))
    with pytest.raises(FileExistsError):
        second_txn.append(NOTES, make_notes_df(spark, b=2))
    with store.transaction() as third_txn:
        third_txn.append(NOTES, make_notes_df(spark, c=3))
    with pytest.raises(FileExistsError):
        first_txn.commit()
    assert collect_tuples(store.read(NOTES)) == [(3, "c")]


def test_replay_prunes_month_partitions_outside_range(spark, store):
    events = [
        make_event(
            month,
            archived_at=utc(f"2025-0{month}-15"),
            store_name=f"alerts_20250{month}.db",
        )
        for month in (1, 2)
    ]
    maintenance.load_events(store, make_df(spark, "archived_events", events))
    corrupt_files(store.root, "archive/*/archive_month=202501/*.parquet")
    replayed_df = filter_archived_since(
        store.read(ARCHIVE), utc("2025-02-01"), utc("2025-03-01")
    )
    assert collect_tuples(replayed_df.select("event_id")) == [(2,)]


def test_update_overwrites_only_affected_month_partitions(spark, store):
    events = [
        make_event(1, archived_at=utc("2025-01-15")),
        make_event(2, content_hash="short"),
        make_event(3),
    ]
    maintenance.load_events(store, make_df(spark, "archived_events", events))
    files_before = set(store.read(ARCHIVE).inputFiles())
    maintenance.rehash_archive(store)

    archive_df = store.read(ARCHIVE)
    assert sorted(
        collect_tuples(archive_df.selectExpr("event_id", "length(content_hash)"))
    ) == [(1, 24), (2, 24), (3, 24)]
    assert files_before & set(archive_df.inputFiles()) == {
        path for path in files_before if "=202501" in path
    }
    assert "Join" not in archive_df._jdf.queryExecution().optimizedPlan().toString()


def test_commit_markers_roll_over_to_new_directory_and_sweep_removes_old_ones(
    spark, store
):
    def add_note(text):
        with store.transaction() as transaction:
            transaction.append(
                NOTES, make_notes_df(spark, **{text: transaction.number})
            )

    add_note("a")
    commits_dir = Path(store.root, "_commits")
    (commits_dir / "0000000/998.json").write_text(
        (commits_dir / "0000000/002.json").read_text()
    )
    (commits_dir / "0000001").mkdir()
    add_note("b")
    store.sweep(discard)
    assert sorted(collect_tuples(store.read(NOTES))) == [(1, "a"), (999, "b")]
    assert sorted(path.name for path in commits_dir.rglob("*")) == [
        "0000001",
        "001.json",
        "002.json",
    ]


def test_session_options_are_restored_when_last_context_exits(spark):
    conf_key = "spark.sql.parquet.outputTimestampType"
    first, second = (
        session.with_options(spark, {conf_key: "TIMESTAMP_MICROS"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "TIMESTAMP_MICROS"
    assert spark.conf.get(conf_key) == "INT96"


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert session.scratch_path(spark, "x").startswith(f"file:{checkpoint_dir}/x-")


def test_job_folder_cleanup_removes_only_its_own_data(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    earlier_df = session.materialize_to_table(spark.range(2), "earlier")
    with session.job_folder(spark):
        assert (
            session.materialize(
                session.materialize_to_table(spark.range(3), "own")
            ).count()
            == 3
        )
        [job_dir] = [
            name for name in os.listdir(checkpoint_dir) if name.startswith("job-")
        ]
        assert len(os.listdir(f"{checkpoint_dir}/{job_dir}")) == 2
    assert session.materialize(earlier_df).count() == 2 and job_dir not in os.listdir(
        checkpoint_dir
    )


def test_reader_is_isolated_from_later_writer(spark, store):
    reader = store.transaction()
    store.transaction().append(NOTES, make_notes_df(spark, a=1))
    assert reader.read(NOTES).isEmpty()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)


def test_concurrent_steps_overlap_inherit_job_tags_and_commit_together(spark, store):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def append_note(table):
        barrier.wait()
        transaction.append(table, make_notes_df(spark, **{table.name: 1}))
        return table.name, "intake" in sc.getJobTags()

    sc.addJobTag("intake")
    try:
        with store.transaction() as transaction:
            results = session.run_concurrently(
                spark, lambda: append_note(NOTES), lambda: append_note(OTHERS)
            )
    finally:
        sc.removeJobTag("intake")
    assert results == [("notes", True), ("others", True)]
    assert [collect_tuples(store.read(table)) for table in (NOTES, OTHERS)] == [
        [(1, "notes")],
        [(1, "others")],
    ]


def test_failed_concurrent_step_waits_for_others_and_aborts_transaction(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        session.run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: transaction.append(NOTES, make_notes_df(spark, lost=1)),
        )
    assert transaction.read(NOTES).count() == 1 and store.read(NOTES).isEmpty()
