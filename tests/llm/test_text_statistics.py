"""Tests that text statistics match a reference implementation for any chunk size and keep peak memory low."""

import math
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alertlake.llm.text_statistics import compute_text_statistics
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

LOWER = string.ascii_lowercase.encode() + bytes(range(128, 256))
UPPER = string.ascii_uppercase.encode()
CHARACTER_CLASSES = [
    LOWER,
    UPPER,
    string.digits.encode(),
    b" \t\x0b\x0c\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
]
SYMBOLS = bytes(set(range(256)).difference(*CHARACTER_CLASSES))


def plain_statistics(text):
    words = text.encode().split()
    padded = text.encode() + b"\n" + b"plain " * 4
    trigrams = list(zip(words, words[1:], words[2:]))
    word_count = len(words) + 4
    feature_counts = [
        sum(len(word) <= 3 for word in words),
        sum(
            word[0] not in LOWER + UPPER and word[-1] not in LOWER + UPPER
            for word in words
        ),
        sum(word[-1] in SYMBOLS + b"!?" for word in words),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        len(words) - len(set(words)),
        len(trigrams) - len(set(trigrams)),
    ]
    return [
        *(
            math.sqrt(sum(byte in char_class for byte in padded) / len(padded))
            for char_class in [SYMBOLS, *CHARACTER_CLASSES]
        ),
        *(count / word_count for count in feature_counts),
        math.log(len(padded) / word_count) / 2,
        math.log(word_count) / 16,
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 100, 1 << 18])
def test_matches_reference_on_edge_case_and_long_texts(chunk_bytes):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(1, 800),
        "x" * 500,
        " " * 500,
        "a b c\n" * 90,
        "WOW!! $$ 12.",
    ]
    np.testing.assert_allclose(
        compute_text_statistics(pa.array(texts), chunk_bytes),
        list(map(plain_statistics, texts)),
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aB1é.!#  \n\t", max_size=40), min_size=1, max_size=5),
    st.integers(1, 60),
)
def test_matches_reference_for_any_chunk_size(texts, chunk_bytes):
    np.testing.assert_allclose(
        compute_text_statistics(pa.array(texts), chunk_bytes),
        list(map(plain_statistics, texts)),
    )


def test_peak_memory_is_bounded_for_very_long_text():
    texts = pa.array([generate_text(2, 20_000) * 200])
    tracemalloc.start()
    try:
        assert np.isfinite(compute_text_statistics(texts)).all()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * texts.nbytes
