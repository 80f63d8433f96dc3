"""Tests that token IDs match the tokenizer and that sequence packing is valid and as dense as reference algorithms."""

import json
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from alertlake.llm import bin_plan, packing, queries, tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_column_by_doc_id,
)

SIZES = st.lists(st.integers(1, 20), max_size=9)


@cache
def encoder():
    return tokens.WordCachingEncoder(
        *tokens.read_tokenizer(tokens.default_tokenizer_file())
    )


@cache
def plain_tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer_file())


def plain_ids(text):
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def min_bin_count(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    size, *remaining = sizes
    feasible_bins = [i for i, load in enumerate(loads) if load + size <= capacity]
    candidates = {
        tuple(sorted((*loads[:i], loads[i] + size, *loads[i + 1 :])))
        for i in feasible_bins
    }
    return min(
        min_bin_count(remaining, capacity, candidate)
        for candidate in {*candidates, (*loads, size)}
    )


def validate_and_count_sequences(rows, capacity):
    """Assert that pieces fill each sequence from offset 0 without gaps or overflow, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [
                    *" \n\t\r\x1c\x85\xa0 　\0aé中1.'",
                    "'s",
                    "  ",
                    " the",
                    "<|endoftext|>",
                ]
            )
            | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ((_, ids, offsets),) = encoder().encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_fast_encoder_matches_tokenizer_on_supported_characters_and_tokens():
    characters = [
        char for char in map(chr, range(0x2100)) if not encoder().needs_tokenizer(char)
    ]
    texts = [
        f"a{char}b 1{char}2 .{char}. {char}{char}  {char}'s" for char in characters
    ]
    words = [
        word
        for token_id in range(50_256)
        if not encoder().needs_tokenizer(word := plain_tokenizer().decode([token_id]))
    ]
    texts += ["".join(words[start::997]) for start in range(997)]
    assert [encoder().quick.encode_ordinary(text) for text in texts] == list(
        map(plain_ids, texts)
    )


@settings(deadline=None, max_examples=300)
@given(SIZES)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining = bin_plan.reduce_by_dominance(Counter(sizes), 20)
    assert sum(
        (Counter(pattern * bin_count) for pattern, bin_count in fixed_patterns),
        remaining,
    ) == Counter(sizes)
    assert sum(bin_count for _, bin_count in fixed_patterns) + min_bin_count(
        list(remaining.elements()), 20
    ) == min_bin_count(sizes, 20)


def test_dominance_reduction_packs_single_items_pairs_and_triples():
    fixed_patterns, remaining = bin_plan.reduce_by_dominance(
        {99: 2, 70: 10**12, 30: 10**12, 50: 1, 26: 1, 20: 2}, 100
    )
    assert (
        fixed_patterns[:3] == [((99,), 2), ((70, 30), 10**12), ((50, 26, 20), 1)]
        and not remaining
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max((load for load in loads if load + size <= 20), default=0)
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + size,
        ]
    patterns = bin_plan.best_fit_decreasing(Counter(sizes), 20)
    assert sorted(
        sum(pattern) for pattern, bin_count in patterns for _ in range(bin_count)
    ) == sorted(loads)
    assert sorted(
        size for pattern, bin_count in patterns for size in pattern * bin_count
    ) == sorted(sizes)


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 3000),
        " a" * 15,
        " a" * 16,
        *[generate_text(1, 3)] * 60,
        "no id",
    ]
    ids = [*range(len(texts) - 61), *[77] * 60, None]
    packed = packing.pack_pieces(
        tokens.tokenize_into_pieces(
            make_documents_df(spark, texts, ids), 16, 2
        ).selectExpr("*", "1 as offset"),
        16,
    )
    rows = packed.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed).collect()
    }
    assert validate_and_count_sequences(rows, 16) == len(sequences)
    actual = Counter(
        (row.doc_id, row.start + i, sequences[row.sequence_id][row.offset + i])
        for row in rows
        for i in range(row.length)
    )
    expected = Counter(
        (doc_id, *indexed_token)
        for doc_id, text in zip(ids, texts)
        for indexed_token in enumerate([*plain_ids(text), 2])
    )
    assert actual == expected and all(row.length == 16 for row in rows if row.piece)


def test_empty_table(spark):
    assert queries.build_packing_layout(make_documents_df(spark, [])).count() == 0


def test_rejects_invalid_piece_lengths_and_unsupported_tokenizers(spark, tmp_path):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "other.json").write_text(
        json.dumps({**tokenizer_config, "model": None})
    )
    with pytest.raises(ValueError, match="byte-level"):
        tokens.tokenize_into_pieces(
            make_documents_df(spark, []), 8, 2, str(tmp_path / "other.json")
        )


def test_query_on_sample_corpus(spark, data_dir):
    texts = read_column_by_doc_id(data_dir / "sf0.001", "documents", "text")
    token_ids = {
        doc_id: np.array([*plain_ids(text), 2], "<u4") for doc_id, text in texts.items()
    }
    rows = queries.packed_pieces(spark, str(data_dir / "sf0.001")).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert validate_and_count_sequences(rows, 1024) <= 1.02 * total_tokens / 1024 + 1
