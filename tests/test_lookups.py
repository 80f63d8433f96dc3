"""Tests that ledger lookups and short time-range reads of the archive scan only a small fraction of the rows."""

import pytest
from pyspark.sql import functions as F

from alertlake import InputSpec, Settings
from alertlake.functions.times import HOUR
from alertlake.operators.archive import read_archived_between
from alertlake.plans import backlog, ingest, maintenance
from alertlake.plans.context import RunContext
from alertlake.sources import buckets
from alertlake.sources.catalog import EVENTS, FILES, LEDGER, UNSENT_EVENTS
from alertlake.sources.inbox import FolderInbox
from alertlake.sources.store import Store
from tests.support import collect_tuples, count_scanned_rows, utc, write_files

LEDGER_ROWS = 1_200_000
MONTH_ROWS = 28 * 24 * 500


def paths(spark, file_names):
    return spark.range(1).select(
        F.explode(F.lit([f"/in/{name}" for name in file_names])).alias("source_path")
    )


@pytest.fixture(scope="module")
def large_ledger(spark, tmp_path_factory):
    """Build a skewed ledger: file n has path /in/n and content n, but a third of the files share one hot path."""
    store = Store(spark, str(tmp_path_factory.mktemp("ledger")))
    path_expr = "concat('/in/', if(id % 3 = 2, 'hot', string(id))) as source_path"
    entries_df = spark.range(LEDGER_ROWS).selectExpr(
        "id as file_id", path_expr, "sha2(string(id), 256) as file_sha256"
    )
    with store.transaction() as transaction:
        transaction.append(
            FILES, buckets.assign_buckets(FILES, entries_df, 2 * buckets.BUCKET_ROWS)
        )
    return store


def test_lookup_of_ten_new_paths_scans_no_ledger_rows(spark, large_ledger):
    result_df = buckets.look_up(
        large_ledger.transaction(), FILES, paths(spark, range(-10, 0)), 10
    )
    assert count_scanned_rows(result_df) == 0
    assert (
        len({name.split("/")[-2] for name in result_df.inputFiles()})
        <= 10
        < len(large_ledger.read(FILES).inputFiles())
    )


def test_lookup_of_mostly_new_paths_scans_small_fraction_of_ledger(spark, large_ledger):
    result_df = buckets.look_up(
        large_ledger.transaction(), FILES, paths(spark, range(-1000, 2)), 1002
    )
    assert sorted(collect_tuples(result_df.select("file_id"))) == [(0,), (1,)]
    assert count_scanned_rows(result_df) < LEDGER_ROWS / 5


def test_lookup_of_ten_known_paths_scans_one_page_each(spark, large_ledger):
    result_df = buckets.look_up(
        large_ledger.transaction(), FILES, paths(spark, range(0, 30, 3)), 10
    )
    assert result_df.count() == 10 and count_scanned_rows(result_df) < LEDGER_ROWS / 50


@pytest.mark.parametrize(
    ("known", "most_scanned"),
    [(0, 0), (10, LEDGER_ROWS / 50), (3000, LEDGER_ROWS + 3000)],
)
def test_bulk_lookup_reads_full_rows_only_for_known_paths(
    spark, large_ledger, known, most_scanned
):
    keys_df = spark.range(-50_000, known).selectExpr(
        "concat('/in/', id * 3) as source_path"
    )
    result_df = buckets.look_up(
        large_ledger.transaction(), FILES, keys_df, 50_000 + known
    )
    assert sorted(collect_tuples(result_df.select("file_id"))) == [
        (3 * i,) for i in range(known)
    ]
    assert count_scanned_rows(result_df) <= most_scanned


@pytest.mark.parametrize("path_count", [None, 10**5, 10**9])
def test_lookup_falls_back_to_join_for_large_or_unknown_path_count(
    spark, large_ledger, path_count
):
    keys_df = paths(spark, [-1, 3, "hot"])
    result_df = buckets.look_up(large_ledger.transaction(), FILES, keys_df, path_count)
    assert result_df.join(keys_df, "source_path").count() == 1 + LEDGER_ROWS // 3


def test_ingest_skips_files_recorded_in_coarse_or_fine_buckets(
    spark, large_ledger, tmp_path
):
    context = RunContext(
        spark, Settings(large_ledger.root, inputs=[InputSpec(1, "/in/*")])
    )
    inbox = FolderInbox(spark, str(tmp_path))
    write_files(tmp_path, {"/in/303": "303", "/in/304": "1", "/in/new": "303"})
    assert sorted(
        collect_tuples(
            ingest.ingest_new_files(context, inbox).ledger.select("source_path")
        )
    ) == [("/in/304",), ("/in/new",)]
    assert ingest.ingest_new_files(context, inbox).ledger.isEmpty()


def test_unchanged_inbox_files_are_not_looked_up_again(
    spark, store, tmp_path, monkeypatch
):
    context = RunContext(
        spark, Settings(store.root, inputs=[InputSpec(1, f"{tmp_path}/in/*")])
    )
    lookup_sizes = []
    monkeypatch.setattr(
        ingest,
        "look_up",
        lambda *args: lookup_sizes.append(args[-1]) or buckets.look_up(*args),
    )
    for contents in (dict.fromkeys(range(50), "1"), {3: "2", 50: "1"}):
        write_files(
            tmp_path / "in", {str(i): content for i, content in contents.items()}
        )
        assert (
            ingest.ingest_new_files(context, FolderInbox(spark)).ledger.count()
            == lookup_sizes[-1]
            == len(contents)
        )


def test_compaction_moves_small_writes_into_finer_buckets(spark, store, monkeypatch):
    for start in range(0, 60, 20):
        with store.transaction() as transaction:
            transaction.append(
                FILES,
                buckets.assign_buckets(
                    FILES, paths(spark, range(start, start + 20)), 20
                ),
            )
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 30)
    maintenance.compact_small_writes(store, min_writes=3)
    assert {len(bucket) for bucket in FILES.parts_of(store.read(FILES))} == {2}
    assert (
        buckets.look_up(store.transaction(), FILES, paths(spark, range(70)), 70).count()
        == 60
    )
    assert store.read(LEDGER).count() == 60


def test_one_hour_and_unsent_event_reads_avoid_full_month_scan(spark, store):
    # Rows arrive out of timestamp order, and 1% of them are unsent.
    archived_at = F.timestamp_seconds(
        F.lit(utc().timestamp()) + F.col("id") * 7919 % MONTH_ROWS * 7.2
    )
    events_df = spark.range(MONTH_ROWS).selectExpr(
        "id", "id as event_id", "id % 100 > 0 as sent_syslog"
    )
    maintenance.load_events(
        store, events_df.withColumn("archived_at", archived_at).drop("id")
    )

    hour_df = read_archived_between(store.read(EVENTS), utc(days=9), utc(days=9) + HOUR)
    assert hour_df.count() == 500 and count_scanned_rows(hour_df) < MONTH_ROWS / 25
    unsent_df = backlog.events_of(store.transaction(), store.read(UNSENT_EVENTS))
    assert (
        unsent_df.count() == MONTH_ROWS / 100
        and count_scanned_rows(unsent_df) < MONTH_ROWS / 25
    )
