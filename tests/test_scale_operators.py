"""Tests that operators that split hot keys match their non-distributed reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from alertlake.functions.times import MINUTE
from alertlake.operators import graph, skew
from alertlake.operators.throttle import throttle
from alertlake.session import materialize
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_event,
    make_df,
    collect_tuples,
    session_options,
    utc,
)


def test_join_summary_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 > 0, -1, id)")
    )
    skew_join_options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_options(spark, skew_join_options):
        joined_df = skew.join_summary(df, df.groupBy("key").count(), ["key"], "left")
        assert sum(row["count"] == 40_000 for row in joined_df.collect()) == 40_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_ordered_scans_propagate_hot_key_state_across_blocks(spark, many_partitions):
    df = spark.range(400).selectExpr(
        "id", "if(id % 4 > 0, 5, id % 40) as key", "if(id % 150 = 1, id, null) as rare"
    )
    assert (
        skew.with_range_blocks(df, ["key", "id"])
        .filter("key = 5")
        .select("block")
        .distinct()
        .count()
        > 4
    )

    expected, totals, last_values = [], {}, {}
    for row_id, key, sparse_value in sorted(collect_tuples(df)):
        expected.append(
            (row_id, totals.get(key, 0), last_values.get(key), 400 - row_id)
        )
        totals[key], last_values[key] = totals.get(
            key, 0
        ) + row_id, sparse_value or last_values.get(key)
    result_df = skew.with_preceding_sum(df, ["key"], ["id"], F.col("id"), "total")
    result_df = skew.with_last_preceding_value(
        result_df, ["key"], ["id"], F.col("rare"), "last"
    )
    result_df = skew.with_row_number(
        materialize(skew.with_range_blocks(result_df, [F.desc("id")])), "number"
    )
    assert_same_rows(
        collect_tuples(result_df.select("id", "total", "last", "number")), expected
    )


@pytest.mark.parametrize("max_walked", [0, 20, 1000])
def test_throttle_handles_continuously_firing_alert(spark, many_partitions, max_walked):
    rng, rows = random.Random(1), []
    for content_hash, gaps in {
        "hot": [0, 1, 1, 2, 7, 14],
        "bursty": [0, 5, 14, 15, 16],
    }.items():
        minutes = accumulate(rng.choices(gaps, k=150))
        rows += [(content_hash, utc(minutes=minute)) for minute in minutes]
    rows_with_ids = [
        (*row, event_id)
        for row, event_id in zip(rows, rng.sample(range(1000), len(rows)))
    ]
    expected = []
    for content_hash, archived_at, event_id in sorted(rows_with_ids):
        if (
            expected
            and expected[-1][1] == content_hash
            and archived_at - expected[-1][2] < 15 * MINUTE
        ):
            expected[-1][3] += 1
        else:
            expected.append([event_id, content_hash, archived_at, 0])

    events_df = make_df(
        spark,
        "archived_events",
        [make_event(i, content_hash=h, archived_at=ts) for h, ts, i in rows_with_ids],
    )
    assert_same_rows(
        collect_tuples(throttle(events_df, 15 * MINUTE, max_walked)), expected
    )


def test_throttle_handles_empty_input(spark):
    assert throttle(make_df(spark, "archived_events", []), 15 * MINUTE).isEmpty()


def test_find_reachable_nodes_traverses_long_chains(spark):
    rng = random.Random(6)
    successor = {node: node + rng.randrange(1, 9) for node in range(300)}
    expected = {1000}
    for node in (0, 200):
        while node is not None:
            expected.add(node)
            node = successor.get(node)
    start_nodes_df = spark.createDataFrame([(0,), (200,), (1000,)], "node bigint")
    edges_df = spark.createDataFrame(
        list(successor.items()), "node bigint, next bigint"
    )
    assert sorted(
        node
        for (node,) in collect_tuples(
            graph.find_reachable_nodes(start_nodes_df, edges_df)
        )
    ) == sorted(expected)


@pytest.mark.parametrize("edges_per_batch", [1, 40, 10_000])
def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, edges_per_batch
):
    rng = random.Random(2)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((-5, leaf) for leaf in range(200, 300)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    connected_nodes = {node for edge in edges for node in edge if edge[0] != edge[1]}
    components = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )

    with session_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)}
    ):
        result_df = graph.connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
    labels = dict(collect_tuples(result_df))
    assert labels.keys() == connected_nodes and result_df.count() == len(
        connected_nodes
    )
    assert all(
        {labels[member] for member in components[node]}
        == {labels[node]}
        <= components[node]
        for node in connected_nodes
    )


def test_page_rank_matches_reference_when_hub_edges_are_split(spark):
    edges = (
        [(0, leaf, 1 + leaf % 3) for leaf in range(1, 30)]
        + [(leaf, 0, 1) for leaf in range(1, 20)]
        + [(5, 6, 2)]
    )
    adjacency = {
        node: [dst for src, dst, weight in edges if src == node for _ in range(weight)]
        for node in range(32)
    }
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    scores_df = graph.page_rank(
        spark.range(32).toDF("node"), edges_df, edges_per_part=7
    )
    assert_same_rows(
        collect_tuples(scores_df), brute_force.page_rank(adjacency).items()
    )


def test_prefilter_by_keys_applies_only_within_broadcast_limit(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert sorted(collect_tuples(skew.prefilter_by_keys(df, keys_df, 3, ["id"]))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert (
        skew.prefilter_by_keys(df, keys_df, skew.MAX_BROADCAST_KEYS + 1, ["id"]) is df
    )


def test_page_rank_is_uniform_without_edges(spark):
    edges_df = spark.createDataFrame([], "source bigint, target bigint, weight bigint")
    assert_same_rows(
        collect_tuples(graph.page_rank(spark.range(4).toDF("node"), edges_df)),
        [(n, 0.25) for n in range(4)],
    )
