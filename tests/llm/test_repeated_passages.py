"""Tests that passage deduplication matches a brute-force sliding-window scan."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alertlake.llm import arrays, queries, repeated_passages, suffix_sort
from alertlake.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_column_by_doc_id,
)


def reference_passage_dedup(texts, window_size):
    """Return the removed spans and kept bytes for each doc_id."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if (window := content[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[doc_id] = ([(run[0], run[-1] + 1) for run in runs], kept_bytes)
    return results


def removed_spans_and_kept_bytes(row):
    return [tuple(span) for span in row.removed], bytes(row.kept)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=5), st.integers(1, 20)
)
def test_suffix_groups_match_sorted_duplicate_windows(texts, window_size):
    data, offsets = arrays.to_byte_buffer(pa.array(texts))
    starts = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    expected = defaultdict(list)
    for i, start in enumerate(starts):
        expected[data[start : start + window_size].tobytes()].append(i)
    members, group_offsets = suffix_sort.group_suffixes_by_prefix(
        data, starts, window_size
    )
    actual = [
        members[start:end].tolist()
        for start, end in zip(group_offsets, group_offsets[1:])
    ]
    assert actual == [
        indices for _, indices in sorted(expected.items()) if len(indices) > 1
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=80), min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_identical_windows_share_minimizer_regardless_of_context(
    texts, minimizer_length, extra_length
):
    window_size, (data, offsets), minimizers = (
        minimizer_length + extra_length,
        arrays.to_byte_buffer(pa.array(texts)),
        {},
    )
    runs = suffix_sort.find_minimizer_runs(data, offsets, window_size, minimizer_length)
    for run_start, run_length, minimizer in zip(*runs):
        for start in range(run_start, run_start + run_length):
            assert (
                minimizers.setdefault(
                    data[start : start + window_size].tobytes(), minimizer
                )
                == minimizer
            )
    assert runs[1].sum() == sum(max(len(text) - window_size + 1, 0) for text in texts)


@pytest.mark.parametrize(
    ("depth", "bucket_bytes"), [(100, 1 << 22), (100, 300), (7, 50)]
)
def test_matches_reference_with_edge_cases_overlaps_and_skew(
    spark, many_partitions, depth, bucket_bytes
):
    rng = random.Random(1)
    passage = generate_text("passage", 60)
    line = generate_text("line", 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100,
        "a" * 101,
        "ab" * 400,
        "é中" * 90,
        passage,
        passage * 3,
        generate_text("long", 30_000),
    ]
    texts += [
        passage[:60],
        passage[60:],
        passage[:99],
        passage[5:105],
        passage[:100] + passage[200:300],
    ]
    texts += [
        f"{generate_text(n, rng.randrange(30))} {rng.choice([passage, line])} {generate_text(-n, n % 25)}"
        for n in range(90)
    ]
    ids = rng.sample(range(-(1 << 62), 1 << 61), len(texts))
    result = collect_by_doc_id(
        remove_repeated_passages(
            make_documents_df(spark, texts, ids), depth, bucket_bytes
        )
    )
    assert {
        doc_id: removed_spans_and_kept_bytes(row) for doc_id, row in result.items()
    } == reference_passage_dedup(dict(zip(ids, texts)), depth)


def test_matches_reference_with_many_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_SHARD_BYTES", 1000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 40)} {generate_text(f'shared{n % 7}', 30)} {generate_text(-n, 20)}"
            for n in range(60)
        ),
    ]
    result = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert {
        doc_id: removed_spans_and_kept_bytes(row) for doc_id, row in result.items()
    } == reference_passage_dedup(dict(enumerate(texts)), 100)


def test_preserves_null_id_rows_and_treats_duplicate_rows_as_one_document(spark):
    text = generate_text(1, 40)
    result = remove_repeated_passages(
        make_documents_df(spark, [text] * 5, [None, 1, 1, 2, 2])
    ).collect()
    kept_lengths = sorted((row.doc_id or 0, len(row.kept)) for row in result)
    assert kept_lengths == [
        (0, len(text)),
        (1, len(text)),
        (1, len(text)),
        (2, 0),
        (2, 0),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_query_on_sample_corpus(spark, data_dir):
    texts = read_column_by_doc_id(data_dir / "sf0.001", "documents", "text")
    result = collect_by_doc_id(
        queries.repeated_passages(spark, str(data_dir / "sf0.001"))
    )
    for doc_id, (spans, kept_bytes) in reference_passage_dedup(texts, 100).items():
        size = len(texts[doc_id].encode())
        assert result[doc_id][1:] == (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
