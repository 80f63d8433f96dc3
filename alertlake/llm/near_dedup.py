"""Near-duplicate detection by weighted MinHash over TF-IDF word shingles.

Two texts match if the weighted Jaccard similarity of their shingles meets the threshold, and a duplicate
class is a connected component of the match graph. Rows with identical shingles collapse into one *node*.
Nodes whose sketches agree in a band share an LSH bucket. To avoid generating all pairs in a bucket:

1. Each member is compared with its bucket's most central member (the pivot), which connects most of a class.
2. Buckets whose non-pivot members still span multiple components are unresolved. For their nodes, an exact
   prefix filter finds the cross-component pairs that could meet the threshold.
3. That filter would pair nearly all texts in a *hot group*, such as pages from one template, whose rarest shingles
   are still common. These are compared by matrix multiplication in bounded-size tiles, also without false negatives.

Every match is verified on the full texts. Shingles and nodes are identified by 64-bit hashes.

Null text is treated as empty. Other columns are ignored regardless of name, and empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm import arrays, corpus, weighted_minhash
from alertlake.llm.bloom import split_by_ids
from alertlake.llm.vectors import sum_over_partitions
from alertlake.operators.graph import connected_components, relabel_nodes
from alertlake.operators.skew import join_summary
from alertlake.session import materialize_to_table, materialize_to_table_and_count

Shingler = Callable[[pa.Array], weighted_minhash.ShingleBags]

FREQUENCY_CELLS = 1 << 20

# A shingle is a hot key if more than this many nodes would probe it for candidates.
MAX_PROBES = 64

# Approximate text and byte limits for each side of a tile, and the number of shingles per matrix multiplication.
TILE_TEXTS = 1024
_TILE_BYTES = 4 << 20
_TILE_SHINGLES = 1024

_PAIRS_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})

# Weight bounds are widened by this factor so that rounding errors never exclude a pair.
_TOLERANCE_FACTOR = 1 + 1e-9


def compute_idf(texts: DataFrame, width: int, smoothing: float) -> np.ndarray:
    """Compute the smoothed IDF of each shingle hash bucket over all texts: 1 + ln((n + m) / (frequency + m)).

    For n texts, m = 20 + `smoothing` * n. This down-weights boilerplate while letting frequently copied
    passages retain weight; otherwise the largest duplicate classes would be missed.
    It also makes the effect of hash collisions on the counts negligible at any corpus size.
    """

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(FREQUENCY_CELLS + 1, np.int64)
        for chunk in arrays.iter_chunks(batches):
            shingles = weighted_minhash.count_shingles(chunk["text"], width).shingles
            np.add.at(
                counts,
                weighted_minhash.get_frequency_buckets(shingles, FREQUENCY_CELLS),
                1,
            )
            counts[-1] += len(chunk)
        return counts

    counts = sum_over_partitions(
        texts, count_frequencies, FREQUENCY_CELLS + 1, np.int32
    )
    text_count = counts[-1]
    pseudocount = 20 + smoothing * counts[-1]
    return (
        1
        + np.log(
            (text_count + pseudocount)
            / (np.minimum(counts[:-1], text_count) + pseudocount)
        )
    ).astype(np.float32)


def _compute_sketches(
    texts: DataFrame, shingler: Shingler, bands: int, band_size: int
) -> DataFrame:
    """Return the doc_id, node hash and LSH buckets of each row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = weighted_minhash.ConsistentSampler(bands * band_size)
        for chunk in arrays.iter_chunks(batches):
            bags = shingler(chunk["text"])
            hashes = weighted_minhash.hash_bands(sampler.samples(bags), bands)
            buckets = arrays.to_list_array(
                hashes.ravel(), bands * np.arange(len(chunk) + 1)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "node": bags.digests(), "buckets": buckets}
            )

    return materialize_to_table(
        texts.mapInArrow(
            sketch_batches, "doc_id bigint, node bigint, buckets array<bigint>"
        ),
        "sketches",
    )


def _deduplicate_node_texts(texts: DataFrame, shingler: Shingler) -> DataFrame:
    """Return one (node, text) row per distinct node."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            yield pa.record_batch(
                {"node": shingler(chunk["text"]).digests(), "text": chunk["text"]}
            )

    return materialize_to_table(
        texts.mapInArrow(hash_texts, "node bigint, text string").dropDuplicates(
            ["node"]
        ),
        "candidate-texts",
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, shingler: Shingler, threshold: float
) -> DataFrame:
    """Return the node pairs (a, b) whose weighted Jaccard similarity meets the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_chunks(batches):
            for chunk in (
                batch[chunk_slice]
                for chunk_slice in arrays.iter_chunk_slices(batch["other"])
            ):
                similarity = weighted_minhash.weighted_jaccard(
                    shingler(chunk["text"]), shingler(chunk["other"])
                )
                yield chunk.select(["a", "b"]).filter(similarity >= threshold)

    # Pivot `a` can be a hot key. Join it last so AQE can split skewed partitions by the actual size of the pairs.
    pairs_with_texts = (
        pairs.distinct()
        .join(node_texts.toDF("b", "other"), "b")
        .join(node_texts.toDF("a", "text"), "a")
    )
    return materialize_to_table(
        pairs_with_texts.mapInArrow(verify, "a bigint, b bigint"), "links"
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per member of each multi-node bucket, with a representative doc_id and its `centrality`.

    Centrality is the total size of a node's shared buckets. It is highest for the original in a set of near duplicates.
    """
    nodes = sketches.groupBy("node", "buckets").agg(F.min("doc_id").alias("doc_id"))
    members = nodes.select("node", "doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = join_summary(
        members, members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return materialize_to_table(
        shared_buckets.select("bucket", "node", "doc_id", centrality), "shared-buckets"
    )


def _with_pivots(shared_buckets: DataFrame) -> DataFrame:
    """Return (bucket, node, pivot) for each non-pivot member. The pivot is the bucket's most central node."""
    pivots = shared_buckets.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("pivot")
    )
    members = join_summary(shared_buckets.select("bucket", "node"), pivots, ["bucket"])
    return materialize_to_table(members.filter("node != pivot"), "bucket-members")


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in multiple components, and add the key's `frequency`."""
    spans_components = F.min("component") != F.max("component")
    key_stats = df.groupBy(key).agg(
        spans_components.alias("mixed"), F.count("*").alias("frequency")
    )
    return join_summary(df, key_stats.filter("mixed").drop("mixed"), [key])


def _explode_shingles(node_texts: DataFrame, shingler: Shingler) -> DataFrame:
    """Return one row per (node, shingle), with the shingle's weight and the node's component and total weight."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            shingles, weights, bounds = shingler(chunk["text"])
            nodes = chunk.select(["node", "component"]).append_column(
                "total", arrays.sum_by_group(weights, bounds)
            )
            entries = nodes.take(arrays.bounds_to_group_ids(bounds))
            yield entries.append_column(
                "shingle", shingles.view(np.int64)
            ).append_column("weight", weights)

    return node_texts.mapInArrow(
        explode_batches,
        "node bigint, component bigint, total bigint, shingle bigint, weight bigint",
    )


def _build_prefix_index(node_shingles: DataFrame, threshold: float) -> DataFrame:
    """Build a prefix index where similar nodes in different components always share a shingle `key` (Xiao et al., 2008).

    With shingles ordered rarest first, the overlap of two nodes is bounded by the remaining weight (`left`)
    of either, starting at their first common shingle. This gives the maximum total weight (`reach`) of a
    candidate first matched on each shingle, and allows most of a node's shingles to be pruned.
    """
    suffix_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle")
    shared_shingles = _filter_cross_component_keys(node_shingles, "shingle").withColumn(
        "left", F.sum("weight").over(suffix_window) * _TOLERANCE_FACTOR
    )
    max_candidate_weight = (F.col("left") * (1 + 1 / threshold) - F.col("total")).alias(
        "reach"
    )
    prefixes = shared_shingles.filter(F.col("left") >= threshold * F.col("total"))
    return materialize_to_table(
        prefixes.select(
            F.col("shingle").alias("key"),
            "node",
            "component",
            "total",
            max_candidate_weight,
        ),
        "prefixes",
    )


def _select_probes(prefixes: DataFrame) -> DataFrame:
    """Select the probe rows for each key. Its `largest` component is skipped because the other probes cover it."""
    component_stats = prefixes.groupBy("key", "component").agg(
        F.count("*").alias("size"), F.min("total").alias("least")
    )
    key_stats = component_stats.groupBy("key").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.min("least").alias("least"),
    )
    return join_summary(prefixes, key_stats, ["key"]).filter(
        "component != largest and reach >= least"
    )


def _join_candidate_pairs(prefixes: DataFrame, probes: DataFrame) -> DataFrame:
    """Return cross-component pairs (a, b) that share a key and satisfy each other's weight bound (`reach`)."""
    joined = prefixes.alias("a").join(probes.alias("b"), "key")
    candidates = joined.filter(
        "a.component != b.component and a.total <= b.reach and b.total <= a.reach"
    )
    return candidates.filter("a.component = largest or a.node < b.node").selectExpr(
        "a.node as a", "b.node as b"
    )


def _overlap_upper_bounds(
    left_bags: weighted_minhash.ShingleBags, right_bags: weighted_minhash.ShingleBags
) -> np.ndarray:
    """Compute an upper bound on the overlap of every left/right pair of bags, using min(v, w) <= sqrt(v * w)."""
    common_shingles = np.intersect1d(left_bags.shingles, right_bags.shingles)

    def iter_sqrt_weight_blocks(
        bags: weighted_minhash.ShingleBags,
    ) -> Iterator[np.ndarray]:
        order = np.argsort(bags.shingles)
        order = order[np.isin(bags.shingles[order], common_shingles)]
        rows = arrays.bounds_to_group_ids(bags.bounds)[order]
        columns = np.searchsorted(common_shingles, bags.shingles[order])
        for start in range(0, len(common_shingles), _TILE_SHINGLES):
            block = slice(*np.searchsorted(columns, [start, start + _TILE_SHINGLES]))
            matrix = np.zeros((len(bags.bounds) - 1, _TILE_SHINGLES))
            matrix[rows[block], columns[block] - start] = np.sqrt(
                bags.weights[order[block]], dtype=np.float64
            )
            yield matrix

    upper_bounds = np.zeros((len(left_bags.bounds) - 1, len(right_bags.bounds) - 1))
    for left, right in zip(
        iter_sqrt_weight_blocks(left_bags), iter_sqrt_weight_blocks(right_bags)
    ):
        upper_bounds += left @ right.T
    return upper_bounds * _TOLERANCE_FACTOR


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each hot group's members across tiles, pairing every probe block with every member block."""

    def count_blocks(condition: Column) -> Column:
        total_bytes = F.sum(F.when(condition, F.octet_length("text")))
        return F.ceil(
            F.greatest(F.count_if(condition) / TILE_TEXTS, total_bytes / _TILE_BYTES)
        )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    grid_sizes = members.groupBy("crowd").agg(
        count_blocks(F.col("seeks")).alias("height"),
        count_blocks(F.lit(True)).alias("width"),
    )
    members_with_grid = join_summary(members, grid_sizes, ["crowd"])
    member_cols = ["crowd", "node", "component", "text"]
    probes = members_with_grid.filter("seeks").select(
        *member_cols,
        "seeks",
        hash_to_block("height").alias("row"),
        explode_blocks("width").alias("column"),
    )
    return probes.union(
        members_with_grid.select(
            *member_cols,
            F.lit(False),
            explode_blocks("height").alias("row"),
            hash_to_block("width"),
        )
    )


def _find_hot_group_pairs(
    members: DataFrame, shingler: Shingler, threshold: float
) -> DataFrame:
    """Find cross-component pairs (a, b) in each hot group that could meet the threshold, with no false negatives."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["seeks"].to_numpy()
        sides = tile.filter(is_probe), tile.filter(~is_probe)
        if not all(map(len, sides)):
            return _PAIRS_SCHEMA.empty_table()
        bags = [shingler(side["text"].combine_chunks()) for side in sides]
        totals = np.add.outer(
            *(
                np.asarray(arrays.sum_by_group(side_bags.weights, side_bags.bounds))
                for side_bags in bags
            )
        )
        is_cross_component = np.not_equal.outer(
            *(side["component"].to_numpy() for side in sides)
        )
        pair_indices = np.nonzero(
            is_cross_component
            & (_overlap_upper_bounds(*bags) * (1 + threshold) >= threshold * totals)
        )
        nodes = [
            side["node"].to_numpy()[indices]
            for side, indices in zip(sides, pair_indices)
        ]
        return pa.table([np.minimum(*nodes), np.maximum(*nodes)], schema=_PAIRS_SCHEMA)

    return (
        _assign_tiles(members)
        .groupBy("crowd", "row", "column")
        .applyInArrow(compare_tile, "a bigint, b bigint")
    )


def _find_hot_group_members(
    node_texts: DataFrame, prefixes: DataFrame, probes: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Return nodes with a hot key, flagging those that probe one (`seeks`). Keys sharing a node form one group (`crowd`)."""
    key_nodes = prefixes.join(hot_keys, "key").select("key", "node")
    representatives = key_nodes.groupBy("key").agg(F.min("node").alias("leader"))
    edges = (
        join_summary(key_nodes, representatives, ["key"])
        .filter("node != leader")
        .selectExpr("leader a", "node b")
    )
    probe_nodes = (
        probes.join(hot_keys, "key")
        .select("node")
        .distinct()
        .withColumn("seeks", F.lit(True))
    )
    members = (
        node_texts.join(key_nodes, "node", "left_semi")
        .join(probe_nodes, "node", "left")
        .fillna({"seeks": False})
    )
    grouped_members = relabel_nodes(
        members.withColumn("crowd", F.col("node")),
        "crowd",
        connected_components(edges.distinct()),
    )
    return materialize_to_table(grouped_members, "crowded")


def _find_cross_component_pairs(
    node_texts: DataFrame, shingler: Shingler, threshold: float, exact: bool
) -> DataFrame:
    """Return candidate pairs (a, b) covering every cross-component match, both inside and outside hot groups."""
    prefixes = _build_prefix_index(_explode_shingles(node_texts, shingler), threshold)
    probes = materialize_to_table(_select_probes(prefixes), "seekers")
    if exact:
        return _join_candidate_pairs(prefixes, probes)
    hot_key_counts = probes.groupBy("key").count().filter(F.col("count") > MAX_PROBES)
    hot_keys, key_count = materialize_to_table_and_count(
        hot_key_counts.select("key"), "crowds"
    )
    if not key_count:
        return _join_candidate_pairs(prefixes, probes)
    cold_key_pairs = _join_candidate_pairs(
        prefixes, probes.join(hot_keys, "key", "left_anti")
    )
    return cold_key_pairs.union(
        _find_hot_group_pairs(
            _find_hot_group_members(node_texts, prefixes, probes, hot_keys),
            shingler,
            threshold,
        )
    )


def _with_components(
    texts: DataFrame,
    sketches: DataFrame,
    shingler: Shingler,
    threshold: float,
    exact: bool,
) -> DataFrame:
    """Return each row's doc_id and the connected `component` of its node."""
    shared_buckets = _find_shared_buckets(sketches)
    members = _with_pivots(shared_buckets)
    node_texts = _deduplicate_node_texts(
        split_by_ids(texts, shared_buckets)[0], shingler
    )
    pivot_components = connected_components(
        _verify_pairs(
            members.selectExpr("pivot a", "node b"), node_texts, shingler, threshold
        )
    )

    def with_pivot_component(df: DataFrame) -> DataFrame:
        return relabel_nodes(
            df.withColumn("component", F.col("node")), "component", pivot_components
        )

    unresolved_nodes = _filter_cross_component_keys(
        with_pivot_component(members), "bucket"
    ).select("node", "component")
    unresolved_texts = materialize_to_table(
        node_texts.join(unresolved_nodes.distinct(), "node"), "unsettled-texts"
    )
    candidate_pairs = _find_cross_component_pairs(
        unresolved_texts, shingler, threshold, exact
    )
    verified_pairs = _verify_pairs(
        candidate_pairs, unresolved_texts.select("node", "text"), shingler, threshold
    )
    merged_components = connected_components(
        relabel_nodes(
            relabel_nodes(verified_pairs, "a", pivot_components), "b", pivot_components
        )
    )
    return relabel_nodes(
        with_pivot_component(sketches), "component", merged_components
    ).select("doc_id", "component")


def find_near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    bands: int = 20,
    band_size: int = 5,
    smoothing: float = 0.05,
    exact: bool = False,
) -> DataFrame:
    """Return each row's doc_id, class_id (the smallest doc_id in its class), class_size and `kept` flag.

    With the default bands, LSH misses a pair at the threshold with probability 0.04%, and a pair at 0.9 with
    probability 0.000002%. Matches that share a bucket are never lost, regardless of hot group size. `exact` applies
    the prefix filter to hot groups too, which gives the same classes but shuffles every pair in each group.

    Texts with fewer than `width` words, including empty text, only match texts with the same words.
    Rows whose doc_id equals the class_id are kept; a null doc_id sorts last.
    """
    texts = corpus.select_id_and_text(docs)
    idf = docs.sparkSession.sparkContext.broadcast(compute_idf(texts, width, smoothing))

    def shingle_texts(batch: pa.Array) -> weighted_minhash.ShingleBags:
        return weighted_minhash.compute_tfidf_shingles(batch, width, idf.value)

    doc_components = _with_components(
        texts,
        _compute_sketches(texts, shingle_texts, bands, band_size),
        shingle_texts,
        threshold,
        exact,
    )
    classes = doc_components.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    return join_summary(doc_components, classes, ["component"]).select(
        "doc_id", "class_id", "class_size", is_kept
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the input rows that `find_near_duplicate_classes` keeps with these options, unchanged.

    Rows are dropped by doc_id: null IDs are always retained, and rows sharing an ID are dropped only if none is kept.
    """
    kept_flags = (
        find_near_duplicate_classes(docs, **options)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    duplicate_ids = materialize_to_table(
        kept_flags.filter("not kept and doc_id is not null").select("doc_id"),
        "near-duplicates",
    )
    candidate_docs, unmatched_docs = split_by_ids(docs, duplicate_ids)
    false_positives = corpus.wrap_rows_in_struct(
        candidate_docs, doc_id=F.col("doc_id")
    ).join(duplicate_ids, "doc_id", "left_anti")
    return unmatched_docs.union(false_positives.select("row.*"))
