"""Align the output of two tokenizers, A and B, on the same text, e.g. for cross-vocabulary distillation.

Each tokenization is a sparse token-by-byte incidence matrix. The product `A @ B.T` has an entry for every pair of
overlapping tokens. Pairs that also end at the same byte split the text into *groups*, and the product of the two
token-by-group incidence matrices links all tokens in the same group. No text is shuffled.

A space is prepended to each text before tokenization. A text that is null or empty, or that does not round-trip
byte for byte through both tokenizers, has no tokens, groups or links. Every input row produces one output row,
regardless of its doc_id and including duplicates. Long texts are split into passages at word boundaries and aligned
passage by passage, so only their results are held in full. Other columns are ignored, and empty input yields no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm import arrays, corpus
from alertlake.llm.sparse import CsrMatrix
from alertlake.llm.spellers import (
    SubwordTokenizer,
    default_sentencepiece_file,
    load_tokenizer,
)
from alertlake.llm.tokens import default_tokenizer_file
from alertlake.session import materialize_to_table, materialize_to_table_and_count

LinkKind = Literal["overlap", "same_end", "same_group"]

# Optional output columns of `align_tokens`, in addition to doc_id, n_a, n_b, n_groups and n_links.
OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int, shared_bytes: int>>",
    "id_pairs": "binary",
    "groups": "string",
}

# Counts for this many id pairs take 68 MB. When two tokens end at the same byte, one is a suffix of the other, so
# typical vocabulary sizes allow fewer than a million such pairs, regardless of corpus size.
MAX_BROADCAST_PAIRS = 4_000_000

LONG_TEXT_BYTES = 1 << 20

_COUNTS_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
)
_PRODUCT_BLOCK_ROWS = 1 << 14

# Words are deduplicated and encoded together within text chunks of this size.
_ENCODING_CHUNK_BYTES = 4 << 20

# Matches a character known to be non-whitespace, followed by a non-final space. No token spans this boundary.
_WORD_END = re.compile(rb"(?:[!-~]|[\xc3-\xdf].|[\xe4-\xef]..)(?= .)", re.DOTALL)

# Separators after an id in the `groups` string: within a side, between sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


class _Tokens(NamedTuple):
    """Concatenated tokens of multiple texts: token ids, per-text bounds and token byte offsets (`edges`)."""

    ids: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray


def _concat_parts(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    data, offsets = arrays.to_byte_buffer(parts)
    return arrays.to_binary_array(data, offsets[bounds])


def _filter_lossless_tokens(
    texts: pa.Array, tokenizations: Sequence[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> Iterator[_Tokens]:
    """For each (vocab, ids, bounds), yield the tokens of non-empty texts that round-trip through both tokenizers."""
    is_valid = pc.binary_length(texts).to_numpy() > 1
    for vocab, ids, bounds in tokenizations:
        is_valid &= pc.equal(_concat_parts(vocab.take(ids), bounds), texts).to_numpy(
            zero_copy_only=False
        )
    for vocab, ids, bounds in tokenizations:
        ids = ids[np.repeat(is_valid, np.diff(bounds))].view(np.int32)
        token_lengths = pc.binary_length(vocab).to_numpy()[ids]
        yield _Tokens(
            ids,
            arrays.sizes_to_bounds(np.diff(bounds) * is_valid),
            arrays.sizes_to_bounds(token_lengths),
        )


def _iter_overlap_blocks(a: _Tokens, b: _Tokens) -> Iterator[np.ndarray]:
    """Yield the entries of `A @ B.T` in row blocks, as A token index, B token index and shared byte count."""
    for a_start in range(0, len(a.ids), _PRODUCT_BLOCK_ROWS):
        a_offsets = a.edges[a_start : a_start + _PRODUCT_BLOCK_ROWS + 1]
        b_start, b_end = np.searchsorted(
            b.edges, a_offsets[0], "right"
        ) - 1, np.searchsorted(b.edges, a_offsets[-1])
        base_offset, width = b.edges[b_start], b.edges[b_end] - b.edges[b_start]
        left, right = (
            CsrMatrix.of_ranges(offsets - base_offset, width)
            for offsets in (a_offsets, b.edges[b_start : b_end + 1])
        )
        product = left @ right.transposed()
        yield np.array(
            [product.rows() + a_start, product.columns + b_start, product.values],
            np.int32,
        )


@dataclass(frozen=True)
class _Alignment:
    """Two tokenizations of the same texts. Links are (A index, B index, shared bytes) columns, in text order."""

    a: _Tokens
    b: _Tokens

    @cached_property
    def overlap(self) -> np.ndarray:
        return np.hstack(
            [np.zeros((3, 0), np.int32), *_iter_overlap_blocks(self.a, self.b)]
        )

    @cached_property
    def same_end(self) -> np.ndarray:
        """One link per group, between its last A token and its last B token."""
        a_indices, b_indices, _ = self.overlap
        return self.overlap.compress(
            self.a.edges[1:][a_indices] == self.b.edges[1:][b_indices], axis=1
        )

    @cached_property
    def same_group(self) -> np.ndarray:
        left, right = (
            CsrMatrix.of_members(arrays.bounds_to_group_ids(bounds), len(bounds) - 1)
            for bounds in self._group_bounds()
        )
        product = left @ right.transposed()
        a_indices = product.rows()
        b_indices = product.columns
        start = np.maximum(self.a.edges[a_indices], self.b.edges[b_indices])
        end = np.minimum(self.a.edges[a_indices + 1], self.b.edges[b_indices + 1])
        return np.array([a_indices, b_indices, np.maximum(end - start, 0)], np.int32)

    def _group_bounds(self) -> list[np.ndarray]:
        return [np.append(0, last_indices + 1) for last_indices in self.same_end[:2]]

    def spelled_groups(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups as `a1,a2|b1;a3|b2,b3`. `id_strings` holds every id/separator combination."""
        a_groups, b_groups = self._group_bounds()
        codes = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        is_a = np.repeat(
            np.tile([True, False], len(a_groups) - 1),
            np.diff([a_groups, b_groups]).T.ravel(),
        )
        codes[is_a], codes[~is_a] = self.a.ids * len(_SEPARATORS), self.b.ids * len(
            _SEPARATORS
        )
        codes[a_groups[1:] + b_groups[:-1] - 1] += _SEPARATORS.index("|")
        codes[a_groups[1:] + b_groups[1:] - 1] += _SEPARATORS.index(";")
        bounds = self.a.bounds + self.b.bounds
        codes[bounds[1:][np.diff(bounds) > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        return _concat_parts(id_strings.take(codes), bounds).view(pa.string())

    def columns(
        self, kind: LinkKind, outputs: Sequence[str], id_strings: pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        a, b, (a_indices, b_indices, shared_bytes) = self.a, self.b, getattr(self, kind)
        link_bounds = np.searchsorted(a_indices, a.bounds)

        def build_links() -> pa.Array:
            doc_indices = arrays.bounds_to_group_ids(link_bounds)
            link_fields = [
                (a_indices - a.bounds[doc_indices]).astype(np.int32),
                (b_indices - b.bounds[doc_indices]).astype(np.int32),
                shared_bytes,
            ]
            return arrays.to_list_array(
                pa.StructArray.from_arrays(link_fields, ["a", "b", "shared_bytes"]),
                link_bounds,
            )

        builders = {
            "a_ids": lambda: arrays.to_list_array(a.ids, a.bounds),
            "b_ids": lambda: arrays.to_list_array(b.ids, b.bounds),
            "links": build_links,
            "id_pairs": lambda: arrays.to_binary_array(
                np.column_stack([a.ids[a_indices], b.ids[b_indices]]), 2 * link_bounds
            ),
            "groups": lambda: self.spelled_groups(id_strings),
        }
        return {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": np.diff(np.searchsorted(self.same_end[0], a.bounds)),
            "n_links": np.diff(link_bounds),
            **{name: builders[name]() for name in outputs},
        }


def _split_passages(text: bytes) -> pa.Array:
    split_offsets = [0]
    while word_end := _WORD_END.search(text, split_offsets[-1] + LONG_TEXT_BYTES // 4):
        split_offsets.append(word_end.end())
    return arrays.to_binary_array(
        np.frombuffer(text, np.uint8), np.array([*split_offsets, len(text)])
    )


def _merge_passage_results(passages: pa.Table) -> pa.RecordBatch:
    """Merge a text's per-passage results into one row. If any passage has no tokens, the whole text has none."""
    if (empty_passages := passages.filter(pc.field("n_a") == 0)).num_rows:
        return empty_passages.combine_chunks().to_batches()[0][:1]

    def merge_column(name: str, values: pa.ChunkedArray) -> pa.Array:
        if name == "links":
            links, link_counts = (
                pc.list_flatten(values).combine_chunks(),
                passages["n_links"].to_numpy(),
            )
            token_offsets = (
                np.repeat(
                    arrays.sizes_to_bounds(passages[count_column].to_numpy())[:-1],
                    link_counts,
                )
                for count_column in ("n_a", "n_b")
            )
            token_indices = [
                pc.add(indices, offsets.astype(np.int32))
                for indices, offsets in zip(links.flatten(), token_offsets)
            ]
            links = pa.StructArray.from_arrays(
                [*token_indices, links.field("shared_bytes")], fields=links.type
            )
            return arrays.to_list_array(links, [0, len(links)])
        if name in ("a_ids", "b_ids"):
            return arrays.to_list_array(
                ids := pc.list_flatten(values).combine_chunks(), [0, len(ids)]
            )
        if name in ("groups", "id_pairs"):
            separator = pa.scalar(";" if name == "groups" else "").cast(values.type)
            return pc.binary_join(
                arrays.to_list_array(values.combine_chunks(), [0, len(values)]),
                separator,
            )
        return pa.array([pc.sum(values)])

    return pa.record_batch(
        {name: merge_column(name, passages[name]) for name in passages.column_names}
    )


def _make_aligner(
    tokenizers: Sequence[SubwordTokenizer],
    vocabs: Sequence[pa.Array],
    id_strings: pa.Array,
    kind: str,
    outputs: Sequence[str],
) -> Callable[[pa.Array], Iterator[pa.RecordBatch]]:
    """Return a function that aligns space-prefixed texts and yields the results in input order."""
    encoders = [tokenizer.encoder() for tokenizer in tokenizers]

    def align_short_texts(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for chunk in (
            texts[chunk_slice]
            for chunk_slice in arrays.iter_chunk_slices(texts, _ENCODING_CHUNK_BYTES)
        ):
            for (text_slice, *a_encoded), (_, *b_encoded) in zip(
                *(encode(chunk) for encode in encoders)
            ):
                tokenizations = _filter_lossless_tokens(
                    chunk[text_slice],
                    [(vocabs[0], *a_encoded), (vocabs[1], *b_encoded)],
                )
                yield pa.record_batch(
                    _Alignment(*tokenizations).columns(kind, outputs, id_strings)
                )

    def align(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        is_long = pc.binary_length(texts).to_numpy() > LONG_TEXT_BYTES
        for start, end in pairwise(arrays.find_run_bounds(is_long)):
            if not is_long[start]:
                yield from align_short_texts(texts[start:end])
                continue
            for text in texts[start:end]:
                yield _merge_passage_results(
                    pa.Table.from_batches(
                        align_short_texts(_split_passages(text.as_py()))
                    )
                )

    return align


def align_tokens(
    docs: DataFrame,
    kind: LinkKind = "overlap",
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align each row's tokens and return doc_id, the counts n_a, n_b, n_groups and n_links, and the `outputs` columns.

    Args:
        kind: Which tokens to link: those that overlap, end at the same byte, or belong to the same group.
            `same_group` emits the Cartesian product of the A and B tokens in each group.
        outputs: Any of `a_ids` and `b_ids`; `links`, index pairs into those lists with their shared byte count;
            `id_pairs`, each link's two ids as little-endian 32-bit integers; and `groups`, as `a1,a2|b1;a3|b2,b3`.
        a_file, b_file: Vocabulary files (see `spellers`). Default to the byte-level and SentencePiece vocabularies.
    """
    if kind not in LinkKind.__args__:
        raise ValueError(f"unknown kind of link: {kind}")
    schema = ", ".join(
        [_COUNTS_SCHEMA, *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    tokenizers = [
        load_tokenizer(a_file or default_tokenizer_file()),
        load_tokenizer(b_file or default_sentencepiece_file()),
    ]
    vocabs = [tokenizer.spellings() for tokenizer in tokenizers]
    id_strings = pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(max(map(len, vocabs)))
            for separator in _SEPARATORS
        ]
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align_texts = None
        for batch in batches:
            align_texts = align_texts or _make_aligner(
                tokenizers, vocabs, id_strings, kind, outputs
            )
            doc_ids = batch["doc_id"]
            for results in align_texts(
                pc.binary_join_element_wise(b"", batch["text"].cast(pa.binary()), b" ")
            ):
                yield results.add_column(0, "doc_id", doc_ids[: len(results)])
                doc_ids = doc_ids[len(results) :]

    return corpus.select_id_and_text(docs).mapInArrow(align_batches, schema)


def _unpack_id_pairs(id_pairs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair as one int64, with the B id in the high 32 bits, and the per-row link bounds."""
    data, offsets = arrays.to_byte_buffer(id_pairs)
    return data[: offsets[-1]].view("<i8"), offsets // 8


def count_id_pairs(alignments: DataFrame) -> DataFrame:
    """Count the `links` for each (a_id, b_id) pair in the id_pairs column.

    A pair `is_best` if no other pair with the same B id has more links. These pairs map B ids to A ids.
    """

    def count_pairs_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_codes, unique_pairs = pd.factorize(
                _unpack_id_pairs(batch["id_pairs"])[0]
            )
            a_ids, b_ids = unique_pairs.view("<i4").reshape(-1, 2).T
            yield pa.record_batch(
                {"a_id": a_ids, "b_id": b_ids, "links": np.bincount(pair_codes)}
            )

    partial_counts = alignments.select("id_pairs").mapInArrow(
        count_pairs_per_batch, "a_id int, b_id int, links bigint"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))
    # Each window partition is bounded by the size of A's vocabulary.
    return counts.withColumn(
        "is_best", F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def _add_support_by_broadcast(alignments: DataFrame, counts: DataFrame) -> DataFrame:
    broadcast_counts = alignments.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in counts.toArrow().columns]
    )

    def look_up_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_keys, link_counts, is_best = broadcast_counts.value
        pair_index = pd.Index(pair_keys)
        for batch in batches:
            pairs, bounds = _unpack_id_pairs(batch["id_pairs"])
            batch = batch.drop_columns("id_pairs")
            positions = pair_index.get_indexer(pairs)
            for name, values in (("n_best", is_best), ("count_sum", link_counts)):
                batch = batch.append_column(
                    name, pa.array(arrays.sum_by_group(values[positions], bounds))
                )
            yield batch

    passthrough_schema = alignments.drop("id_pairs").schema.toDDL()
    return alignments.mapInArrow(
        look_up_support, f"{passthrough_schema}, n_best bigint, count_sum bigint"
    )


def _add_support_by_join(alignments: DataFrame, counts: DataFrame) -> DataFrame:
    def count_pairs_per_row(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, bounds = _unpack_id_pairs(batch["id_pairs"])
            links = pa.table(
                {
                    "row_no": batch["row_no"].take(arrays.bounds_to_group_ids(bounds)),
                    "pair": pairs,
                }
            )
            grouped = links.group_by(["row_no", "pair"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from grouped.rename_columns({"count_all": "uses"}).to_batches()

    row_pair_counts = alignments.select("row_no", "id_pairs").mapInArrow(
        count_pairs_per_row, "row_no bigint, pair bigint, uses bigint"
    )
    row_support = (
        row_pair_counts.join(counts, "pair")
        .groupBy("row_no")
        .agg(
            F.sum(F.when(F.col("is_best"), F.col("uses"))).alias("n_best"),
            F.sum(F.col("uses") * F.col("links")).alias("count_sum"),
        )
    )
    return alignments.join(row_support, "row_no", "left").fillna(
        {"n_best": 0, "count_sum": 0}
    )


def with_link_support(
    alignments: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace id_pairs with metrics of how frequent each row's links are across all rows.

    n_best counts the links whose pair `count_id_pairs` marks as best, including ties. count_sum sums the global pair
    count over the row's links. Counts are broadcast for up to `max_broadcast_pairs` pairs and joined otherwise.
    """
    alignments = materialize_to_table(
        alignments.withColumn("row_no", F.monotonically_increasing_id()), "alignments"
    )
    pair_key = (F.shiftleft(F.col("b_id").cast("bigint"), 32) + F.col("a_id")).alias(
        "pair"
    )
    counts, pair_count = materialize_to_table_and_count(
        count_id_pairs(alignments).select(pair_key, "links", "is_best"), "pair-counts"
    )
    add_support = (
        _add_support_by_broadcast
        if pair_count <= max_broadcast_pairs
        else _add_support_by_join
    )
    return add_support(alignments, counts).drop("row_no", "id_pairs")
