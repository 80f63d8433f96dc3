"""Connected components, reachability and PageRank over DataFrames of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from alertlake.operators.skew import join_summary
from alertlake.session import (
    materialize,
    materialize_and_count,
    shuffle_partitions,
    materialize_to_table,
    materialize_to_table_and_count,
)

# Split each node's outgoing edges into parts of about this size, so high-degree nodes don't cause task skew.
EDGES_PER_PART = 20_000


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Remove self-loops and duplicate edges, and return the remaining edges with their count."""
    ordered = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_to_table_and_count(ordered.distinct(), "edges")


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label, leaving unlabelled nodes unchanged."""
    replacements = labels.select(
        F.col("node").alias(column), F.col("component").alias("replacement")
    )
    joined = df.join(replacements, column, "left")
    return joined.withColumn(column, F.coalesce("replacement", column)).drop(
        "replacement"
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node connected to it within the same batch of edges."""
    for edges in batches:
        node_ids, ranks = (
            np.concatenate([edges[f"{prefix}{end}"] for end in "ab"])
            for prefix in ("", "rank_")
        )
        ranks, first_indices, endpoints = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        (a, b), root, nodes = (
            endpoints.reshape(2, -1),
            np.arange(len(ranks)),
            node_ids[first_indices],
        )
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "component": nodes[root], "rank": ranks[root]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a neighbour with a representative of its `component`, given BIGINT edges (a, b).

    Uses randomized contraction (Boegeholz, Brand and Todor, ICDE 2020), repeated until no edges remain:
    every node merges into the node with the lowest random rank among those known to be connected to
    it, namely its neighbours and any node reachable through edges in the same batch. The graph
    shrinks by a constant factor per iteration regardless of path length, and a high-degree node's
    edges are aggregated rather than collected in one task.
    """
    edges, edge_count = _simplify_edges(edges)
    merges = []
    while edge_count:
        # xxhash64 permutes the BIGINT values, so no two nodes share a rank.
        ranked = edges.withColumns(
            {f"rank_{end}": F.xxhash64(F.lit(len(merges)), end) for end in "ab"}
        )
        candidates = ranked.mapInArrow(
            _find_local_components, "node bigint, component bigint, rank bigint"
        )
        merge = materialize_to_table(
            candidates.groupBy("node").agg(
                F.min_by("component", "rank").alias("component")
            ),
            "merges",
        )
        merges.append(merge)
        edges, edge_count = _simplify_edges(
            relabel_nodes(relabel_nodes(edges, "a", merge), "b", merge)
        )
    labels = merges.pop() if merges else edges.toDF("node", "component")
    for merge in reversed(merges):
        labels = relabel_nodes(merge, "component", labels)
    return (
        materialize_to_table(labels.select("node", "component"), "components")
        if merges
        else labels
    )


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, given at most one outgoing BIGINT edge (node, next) per node.

    Uses pointer doubling: each iteration doubles both the hops per edge and the visited prefix of each path.
    Edges and visited nodes share one table, where a visited node is a row with a null `next`. An unvisited node
    with no incoming edge is unreachable, so its edge is pruned and the table shrinks wherever paths converge.
    """
    null_next = F.lit(None).cast("bigint").alias("next")
    state = start_nodes.select("node", null_next).distinct().unionByName(edges)
    visited_count = -1
    while True:
        metrics = Observation()
        state = materialize(
            state.observe(
                metrics, F.count("*").alias("rows"), F.count("next").alias("links")
            )
        )
        visited = state.filter("next is null").select("node")
        edges = state.filter("next is not null")
        previous_count = visited_count
        visited_count = metrics.get["rows"] - metrics.get["links"]
        if not metrics.get["links"] or visited_count == previous_count:
            return visited
        visited = visited.union(edges.join(visited, "node").select("next")).distinct()
        candidates = state.select(F.coalesce("next", "node").alias("node")).distinct()
        active_edges = edges.join(candidates, "node", "left_semi")
        doubled_edges = active_edges.join(
            edges.toDF("next", "after_next"), "next"
        ).select("node", "after_next")
        state = visited.select("node", null_next).union(doubled_edges).hint("rebalance")


def _normalize_edge_weights(edges: DataFrame, edges_per_part: int) -> DataFrame:
    """Return each edge with its `share` of the source's total weight, its salt (`part`) and its target's part count."""
    sources = edges.groupBy("source").agg(
        F.sum("weight").alias("out_weight"),
        F.ceil(F.count("*") / edges_per_part).alias("parts"),
    )
    targets = sources.select(
        F.col("source").alias("target"), F.col("parts").alias("target_parts")
    )
    return join_summary(
        join_summary(edges, sources, ["source"]), targets, ["target"], "left"
    ).select(
        F.col("source").alias("node"),
        F.pmod(F.xxhash64("target"), "parts").alias("part"),
        "target",
        F.coalesce("target_parts", F.lit(1)).alias("target_parts"),
        (F.col("weight") / F.col("out_weight")).alias("share"),
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_part: int = EDGES_PER_PART,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, given one (source, target, weight) row per edge.

    Dangling nodes distribute their score evenly across all nodes, so the scores sum to 1. That mass
    and the teleport term form a `base` score common to every node, so only the inflow along edges is
    stored in a table. The edges are partitioned once and are not reshuffled between iterations.
    """
    nodes, node_count = materialize_and_count(nodes)
    edges, edge_count = materialize_and_count(edges)
    if not edge_count or not iterations:
        return nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
    partitions = min(
        shuffle_partitions(nodes.sparkSession), 1 + edge_count // edges_per_part
    )
    transitions = (
        materialize(_normalize_edge_weights(edges, edges_per_part))
        .repartition(partitions, "node", "part")
        .persist()
    )
    inflow = F.zeroifnull("inflow")
    part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    scored = transitions.withColumn("inflow", F.lit(0.0))
    base = 1 / node_count
    try:
        for _ in range(iterations):
            contribution_sum = F.sum((inflow + base) * damping * F.col("share"))
            inflows, metrics = (
                scored.groupBy("target", "target_parts").agg(contribution_sum),
                Observation(),
            )
            inflows = materialize(
                inflows.toDF("node", "parts", "inflow").observe(
                    metrics, F.sum("inflow").alias("sum")
                )
            )
            base = (1 - metrics.get["sum"]) / node_count
            replicated_inflows = inflows.select("node", "inflow", part_ids).hint(
                "shuffle_hash"
            )
            scored = transitions.join(replicated_inflows, ["node", "part"], "left")
    finally:
        transitions.unpersist()
    return nodes.join(inflows, "node", "left").select(
        "node", (inflow + base).alias("score")
    )
