"""Remove boilerplate lines repeated across documents, such as menus, footers and licence notices.

Texts are split on line feeds. A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased.
Two Bloom filters (see `repeat_filter`) identify candidate duplicate keys. Only those lines are shuffled,
as SHA-256 digests, to compute exact document counts and choose the document that keeps each line.
Counts are pre-aggregated, so hot keys are safe. Only texts that may contain a line to drop are shuffled
for the join with the dropped line numbers.

A null or empty text is one empty line, and long texts are not truncated. Rows that share a doc_id count as
one document, but each gets its own output row. The same applies to null ids, which never take priority over
a non-null id. Other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm import arrays, corpus
from alertlake.llm.bloom import split_by_ids
from alertlake.llm.repeat_filter import (
    MAX_FILTER_BYTES,
    might_contain,
    build_duplicate_filter,
)
from alertlake.operators.skew import join_summary
from alertlake.session import materialize_to_table

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_CANDIDATES_SCHEMA = "doc_id bigint, text_hash bigint, line_no int, line_key string"
_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


class _Lines(NamedTuple):
    """The text index, line number, key and key hash of each line whose key meets the minimum length."""

    texts: np.ndarray
    numbers: np.ndarray
    keys: pa.Array
    hashes: np.ndarray


def _extract_long_lines(texts: pa.Array, min_chars: int) -> _Lines:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim(lines.flatten(), _ASCII_WHITESPACE)
    bounds = lines.offsets.to_numpy()
    line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    keys = keys.take(line_indices)
    text_indices = np.searchsorted(bounds, line_indices, "right") - 1
    data, offsets = arrays.to_byte_buffer(keys)
    hashes = arrays.mix64(arrays.hash_spans(data, offsets[:-1], np.diff(offsets)))
    return _Lines(
        text_indices,
        (line_indices - bounds[text_indices]).astype(np.int32),
        keys,
        hashes,
    )


def _line_count() -> Column:
    return (
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    ).cast("bigint")


def find_candidate_lines(
    docs: DataFrame, min_chars: int, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return doc_id, text_hash, line_no and line_key for every line with a duplicate key, plus some false positives."""
    texts = corpus.select_id_and_text(docs)

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _extract_long_lines(chunk["text"], min_chars).hashes
            for chunk in arrays.iter_chunks(batches)
        )

    (line_count,) = texts.agg(F.zeroifnull(F.sum(_line_count()))).first()
    filter_broadcast = docs.sparkSession.sparkContext.broadcast(
        build_duplicate_filter(
            texts.select("text"), hash_lines, line_count, max_filter_bytes
        )
    )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            lines = _extract_long_lines(chunk["text"], min_chars)
            hits = np.flatnonzero(might_contain(filter_broadcast.value, lines.hashes))
            doc_keys = chunk.select(["doc_id", "text_hash"]).take(lines.texts[hits])
            yield doc_keys.append_column(
                "line_no", pa.array(lines.numbers[hits])
            ).append_column("line_key", lines.keys.take(hits))

    return texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        probe_filter, _CANDIDATES_SCHEMA
    )


def _drop_marked_lines(texts: DataFrame) -> DataFrame:
    lines = texts.withColumn("lines", F.split("text", "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return lines.select(
        "doc_id",
        cleaned_text.alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        "dropped",
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return doc_id, the cleaned `text`, the original n_lines and the 0-based `dropped` line numbers per row.

    A line whose key has at least `min_chars` code points and occurs in at least `min_documents` documents is
    removed from all but the first or last of them by doc_id. A text becomes empty if all its lines are removed.
    `max_filter_bytes` limits the size of the broadcast filter and does not affect the result.
    """
    if min_documents < 2 or keep not in _KEEP_AGGREGATES:
        raise ValueError(
            "a repeated line is in two or more documents, and stays in the 'first' or the 'last'"
        )
    candidate_lines = find_candidate_lines(docs, min_chars, max_filter_bytes)
    candidate_lines = materialize_to_table(
        candidate_lines.withColumn("line_key", F.unhex(F.sha2("line_key", 256))),
        "suspected-lines",
    )
    repeated_keys = (
        candidate_lines.select("line_key", "doc_id")
        .distinct()
        .groupBy("line_key")
        .agg(
            F.count("*").alias("documents"),
            _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    duplicate_lines = join_summary(candidate_lines, repeated_keys, ["line_key"]).filter(
        "not doc_id <=> keeper"
    )
    dropped = F.sort_array(F.collect_set("line_no")).alias("dropped")
    lines_to_drop = materialize_to_table(
        duplicate_lines.groupBy("doc_id", "text_hash").agg(dropped), "dropped-lines"
    )

    empty_array = F.array().cast("array<int>")
    candidate_docs, unchanged_docs = split_by_ids(
        corpus.select_id_and_text(docs), lines_to_drop
    )
    # Force a sort-merge join: line number arrays compress so well that on-disk size understates the broadcast cost.
    candidate_docs = candidate_docs.withColumn("text_hash", F.xxhash64("text"))
    lines_to_drop = lines_to_drop.hint("merge")
    marked_docs = join_summary(
        candidate_docs, lines_to_drop, ["doc_id", "text_hash"], "left"
    )
    cleaned_docs = _drop_marked_lines(
        marked_docs.withColumn("dropped", F.coalesce("dropped", empty_array))
    )
    return cleaned_docs.unionByName(
        unchanged_docs.withColumns({"n_lines": _line_count(), "dropped": empty_array})
    )
