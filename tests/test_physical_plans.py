"""Tests for physical plan properties that cannot be verified from query results."""

import re

import pytest

from alertlake import InputSpec, Settings
from alertlake.plans import ingest, maintenance
from alertlake.plans.context import RunContext
from alertlake.queries import analytics, contents, forwarding, inbox
from alertlake.sources import tables
from alertlake.sources.catalog import ARCHIVE
from alertlake.sources.inbox import FolderInbox
from tests.support import make_event, make_df, write_files


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        inbox.content_hashes,
        inbox.dead_letter_events,
        contents.flatten_events,
        contents.search_flat_fields,
        contents.event_lag_daily,
        forwarding.delivery_payloads,
        forwarding.run_heartbeats,
        analytics.approx_lag_quantiles,
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, tables_dir, plan_of, query):
    plan = plan_of(query(spark, tables_dir))
    parse_counts = map(
        plan.count,
        [
            "from_json(ArrayType",
            "from_json(StructField",
            ") ArrowEvalPython",
            ") MapInArrow",
        ],
    )
    assert max(parse_counts) == 1
    assert "BatchEvalPython" not in plan


def test_path_queries_do_not_read_file_contents(spark, tables_dir, plan_of):
    assert "raw_bytes" not in plan_of(inbox.route_inputs(spark, tables_dir))


def test_top_alerts_applies_partial_limit_before_shuffle(spark, tables_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(analytics.top_alerts_per_station(spark, tables_dir)),
    )


def test_large_table_is_not_repartitioned(spark, tables_dir, plan_of, monkeypatch):
    monkeypatch.setattr(tables.hadoop, "files_and_bytes", lambda *_: (1, 1 << 50))
    assert "Exchange" not in plan_of(contents.flatten_events(spark, tables_dir))


def test_filters_and_projections_are_pushed_down_through_resend_join(
    spark, tables_dir, store, plan_of
):
    maintenance.load_events(
        store,
        make_df(
            spark,
            "archived_events",
            [make_event(1), make_event(2, content_hash="short")],
        ),
    )
    maintenance.rehash_archive(store)
    maintenance.merge_send_outcomes(
        store, tables.read_table(spark, tables_dir, "send_attempts")
    )
    plan = plan_of(
        store.read(ARCHIVE)
        .filter("cccc = 'XAAA' and archive_month = '202502'")
        .select("sent_syslog")
    )
    assert re.search(r"PushedFilters: .*EqualTo\(cccc", plan) and re.search(
        r"PartitionFilters: .*= 202502", plan
    )
    assert "event_json" not in plan and "BroadcastHashJoin" in plan


def test_ledger_anti_join_does_not_shuffle_file_contents(
    spark, tables_dir, store, tmp_path, plan_of
):
    maintenance.load_exports(store, tables_dir)
    write_files(tmp_path, {"in/a.warn": "1"})
    run = RunContext(
        spark, Settings(archive=store.root, inputs=[InputSpec(1, f"{tmp_path}/in/*")])
    )
    plan = plan_of(
        ingest.find_new_files(
            run, store.transaction(), FolderInbox(spark).scan(run.settings.inputs)
        )
    )
    exchange_inputs = re.findall(r"Exchange\nInput .*", plan)
    assert (
        "LeftAnti" in plan
        and exchange_inputs
        and not any("raw_bytes" in columns for columns in exchange_inputs)
    )
