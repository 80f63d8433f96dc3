"""Find the highest-priority code in each text when there are too many codes to fit in one task.

Each code has an *anchor*: the hash of one of its substring windows, whose width is the largest power of two that fits.
The anchor determines the code's shard. Any text containing the code also contains that window, so a shard only needs
the passages around its own anchors. A Bloom filter locates them, and false positives only add extra passages. Each
shard then searches its passages with an Aho-Corasick automaton, so hashing affects partitioning but never the results.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertlake.operators.skew import broadcast_if_small
from alertlake.session import materialize, materialize_to_table

# Approximate bytes of codes and of passages per search. Larger shards are split into multiple searches.
SEARCH_CODE_BYTES = 1 << 20
SEARCH_PASSAGE_BYTES = 8 << 20

_CHUNK_BYTES = 1 << 19

# An anchor's low bits select a Bloom filter word, capping the filter at 32 MB. The next bits select bits in that word.
_WORD_BITS = 22
_BIT_SHIFTS = range(_WORD_BITS, _WORD_BITS + 24, 6)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_automaton(ranked_codes: Sequence[str]):
    """Build an Aho-Corasick automaton for `best_ranks` from one or more distinct codes."""
    # Imported lazily because only installations with many codes need this package.
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for rank, code in enumerate(ranked_codes):
        automaton.add_word(code, rank)
    automaton.make_automaton()
    return automaton


def best_ranks(automaton, texts: pa.Array) -> pa.Array:
    """Return the lowest rank among the codes found in each text, or null if none match."""
    matches = (automaton.iter(text or "") for text in texts.to_pylist())
    return pa.array(
        [
            min((rank for _, rank in text_matches), default=None)
            for text_matches in matches
        ],
        pa.int64(),
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts = np.unique(
            pc.binary_length(batch[column]).to_numpy().cumsum() // _CHUNK_BYTES,
            return_index=True,
        )
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def _hash63(values: np.ndarray) -> np.ndarray:
    """Hash values to 63 bits, so the results are the same as signed or unsigned integers."""
    values = (values ^ values >> 31) * _MULTIPLIER
    return (values ^ values >> 29) >> 1


def _iter_window_hashes(
    texts: Sequence[str], max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each power-of-two width up to `max_width`, with the sliding window hashes of the concatenated texts."""
    hashes = _hash63(
        np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64) + 1
    )
    width = 1
    while width <= max_width:
        yield width, hashes.view(np.int64)
        hashes = _hash63(hashes[:-width] * _MULTIPLIER + hashes[width:])
        width = 2 * width


def _select_anchors(codes: Sequence[str]) -> np.ndarray:
    """Anchor each code on its rarest window within `codes`, so codes sharing a template spread across shards."""
    lengths = np.array([len(code) for code in codes])
    anchors = np.zeros(len(codes), np.int64)
    starts = lengths.cumsum() - lengths
    for width, hashes in _iter_window_hashes(codes, lengths.max()):
        if len(indices := np.flatnonzero(lengths // width == 1)):
            counts = lengths[indices] - width + 1
            offsets = counts.cumsum() - counts
            windows = hashes[
                np.arange(counts.sum()) + np.repeat(starts[indices] - offsets, counts)
            ]
            values, ids, frequencies = np.unique(
                windows, return_inverse=True, return_counts=True
            )
            anchors[indices] = values[
                np.minimum.reduceat(frequencies[ids] * len(values) + ids, offsets)
                % len(values)
            ]
    return anchors


def _with_shards(codes: DataFrame, shard_count: int) -> DataFrame:
    def add_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, "code"):
            yield chunk.append_column(
                "anchor", _select_anchors(chunk["code"].to_pylist())
            )

    anchored = codes.mapInArrow(
        add_anchors, StructType([*codes.schema]).add("anchor", "long")
    )
    return materialize_to_table(
        anchored.withColumn("shard", F.col("anchor") % shard_count), "anchored-codes"
    )


def _build_anchor_bloom_filter(codes: DataFrame, code_count: int) -> np.ndarray:
    bloom = np.zeros(1 << min(code_count.bit_length() + 1, _WORD_BITS), np.int64)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(anchor, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    words = (
        codes.groupBy((F.col("anchor") % len(bloom)).alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom


def _find_candidate_spans(
    texts: Sequence[str], widths: Collection[int], bloom: np.ndarray, shard_count: int
) -> list[np.ndarray]:
    """Return the shard, text index, start and end of each passage, merging overlapping passages within a shard."""
    bounds = np.cumsum([0, *map(len, texts)])
    # Offset positions in the concatenated texts by shard * stride, so each shard occupies a disjoint range.
    stride = bounds[-1] + 1
    spans = [np.zeros((2, 0), np.int64)]
    for width, hashes in _iter_window_hashes(
        texts, min(max(widths), np.diff(bounds).max())
    ):
        if width in widths:
            masks = reduce(
                np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS)
            )
            hits = np.flatnonzero(bloom[hashes & len(bloom) - 1] & masks == masks)
            upper = np.searchsorted(bounds, hits, "right")
            context = [
                np.maximum(hits - width + 1, bounds[upper - 1]),
                np.minimum(hits + 2 * width - 1, bounds[upper]),
            ]
            spans.append(
                (np.stack(context) + hashes[hits] % shard_count * stride)[
                    :, hits + width <= bounds[upper]
                ]
            )
    starts, ends = np.sort(np.concatenate(spans, axis=1))
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    (shards, starts), ends = (
        np.divmod(starts[is_boundary[:-1]], stride),
        ends[is_boundary[1:]] % stride,
    )
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    return [
        shards,
        text_indices,
        starts - bounds[text_indices],
        ends - bounds[text_indices],
    ]


def _extract_passages(
    texts: DataFrame, widths: Collection[int], bloom: np.ndarray, shard_count: int
) -> DataFrame:
    bloom_bc = texts.sparkSession.sparkContext.broadcast(bloom)

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, "text"):
            shards, indices, starts, ends = _find_candidate_spans(
                chunk_texts := chunk["text"].to_pylist(),
                widths,
                bloom_bc.value,
                shard_count,
            )
            passages = pa.array(
                [
                    chunk_texts[i][start:end]
                    for i, start, end in zip(indices, starts, ends)
                ],
                pa.string(),
            )
            yield pa.record_batch(
                {
                    "text_key": chunk["text_key"].take(indices),
                    "shard": shards,
                    "passage": passages,
                }
            )

    return materialize_to_table(
        texts.mapInArrow(slice_texts, "text_key binary, shard bigint, passage string"),
        "passages",
    )


def _search_passages(codes: pa.Table, passages: pa.Table) -> pa.Table:
    ranked = codes.select(["code_no", "code"]).sort_by(
        [("code_no", "ascending"), ("code", "ascending")]
    )
    ranks = pa.nulls(len(passages), pa.int64())
    if len(ranked) and len(passages):
        ranks = best_ranks(
            build_automaton(ranked["code"].to_pylist()), passages["passage"]
        )
    return ranked.take(ranks.drop_null()).append_column(
        "text_key", passages["text_key"].filter(ranks.is_valid())
    )


def _count_shard_splits(
    rows: DataFrame, size: Column, split_bytes: int, output_column: str
) -> DataFrame:
    return rows.groupBy("shard").agg(
        F.ceil(F.sum(size) / split_bytes).alias(output_column)
    )


def find_best_codes(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the text_key and best `code` of each text with a match, ranked by ascending code_no, then code.

    Args:
        texts: Rows with a BINARY text_key and a non-null `text`.
        codes: One or more materialized rows with a code_no and a distinct, non-empty `code`.
    """
    code_size = F.octet_length("code")
    passage_size = F.octet_length("passage") + F.octet_length("text_key")
    code_count, code_bytes, lengths = codes.agg(
        F.count("*"), F.sum(code_size), F.collect_set(F.length("code"))
    ).first()
    shard_count = 2 * code_bytes // SEARCH_CODE_BYTES + 1
    widths = {1 << length.bit_length() - 1 for length in lengths}
    codes = _with_shards(codes.select("code_no", "code"), shard_count)
    passages = _extract_passages(
        texts, widths, _build_anchor_bloom_filter(codes, code_count), shard_count
    )

    # Within a shard, pair every code split ("part") with every passage split ("lane").
    code_splits = _count_shard_splits(codes, code_size, SEARCH_CODE_BYTES, "parts")
    passage_splits = _count_shard_splits(
        passages, passage_size, SEARCH_PASSAGE_BYTES, "lanes"
    )
    splits = broadcast_if_small(
        materialize(code_splits.join(passage_splits, "shard")), shard_count
    )

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str):
        salted = rows.join(splits, "shard").withColumn(
            salt_col, F.pmod(F.xxhash64(*rows.columns), f"{salt_col}s")
        )
        replica_ids = F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        return salted.withColumn(replica_col, replica_ids).groupBy(
            "shard", "part", "lane"
        )

    cogrouped = salt_and_group(codes, "part", "lane").cogroup(
        salt_and_group(passages, "lane", "part")
    )
    matches = cogrouped.applyInArrow(
        _search_passages,
        StructType([*codes.select("code_no", "code").schema]).add("text_key", "binary"),
    )
    return matches.groupBy("text_key").agg(
        F.min(F.struct("code_no", "code"))["code"].alias("code")
    )
