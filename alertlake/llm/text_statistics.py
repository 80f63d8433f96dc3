"""Language-agnostic text statistics for distinguishing prose from low-quality text.

Long texts are split into passages at whitespace, which does not change the result. Only two hashes per
word are held in memory for the full text, about three times the text size for prose.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from alertlake.llm import arrays

# Bytes outside these classes count as symbols.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\x0b\x0c\r",
    "line_ends": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
}

STATISTIC_NAMES = (
    "symbols",
    *_BYTE_CLASSES,
    "short_words",
    "words_without_letters",
    "words_ending_in_symbols",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "word_length",
    "word_count",
)

_BYTE_TO_CLASS = sum(
    class_id * arrays.build_byte_mask(members)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
)

# Smooth the ratios with a pseudocount of this many plain words, so very short texts never get extreme values.
_PLAIN_WORDS = 4

_WHITE_SPACE = re.compile(rb"\s")


def _count_repeats(
    doc_indices: np.ndarray, hashes: np.ndarray, doc_count: int
) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    shift = doc_count.bit_length()
    keys = np.sort(doc_indices.astype(np.uint64) << (64 - shift) | hashes >> shift)
    return np.bincount(doc_indices[1:][keys[1:] == keys[:-1]], minlength=doc_count)


def _hash_trigrams(hashes: np.ndarray) -> np.ndarray:
    return arrays.mix64(
        (hashes[:-2] * arrays.GOLDEN_RATIO_64 + hashes[1:-1]) * arrays.GOLDEN_RATIO_64
        + hashes[2:]
    )


def _compute_additive_counts(words: arrays.WordSpans) -> np.ndarray:
    """Return the per-text counts that can be summed across passages: words, bytes by class and words by shape."""
    text_count = len(words.bounds) - 1
    class_count = len(_BYTE_CLASSES) + 1
    byte_classes = _BYTE_TO_CLASS.take(words.data[: words.text_starts[-1]])
    bin_indices = byte_classes + np.repeat(
        np.arange(text_count) * class_count, np.diff(words.text_starts)
    )
    first_class = byte_classes[words.starts]
    last_class = byte_classes[words.starts + words.lengths - 1]
    is_letter = np.isin(STATISTIC_NAMES, ["lower_case", "upper_case"])
    is_symbol = np.isin(STATISTIC_NAMES, ["symbols", "exclamations"])
    word_masks = [
        words.lengths <= 3,
        ~is_letter[first_class] & ~is_letter[last_class],
        is_symbol[last_class],
    ]
    byte_counts = np.bincount(bin_indices, minlength=text_count * class_count).reshape(
        text_count, class_count
    )
    # Exclude the newline that word splitting appends to each text.
    byte_counts[:, STATISTIC_NAMES.index("line_ends")] -= 1
    word_shape_counts = (arrays.sum_by_group(mask, words.bounds) for mask in word_masks)
    return np.column_stack([np.diff(words.bounds), byte_counts, *word_shape_counts])


def _compute_chunk_counts(texts: pa.Array) -> np.ndarray:
    """Return each text's additive counts, then its counts of doubled words, repeated words and repeated trigrams."""
    words = arrays.split_words(texts)
    text_count = len(texts)
    doc_indices = arrays.bounds_to_group_ids(words.bounds)
    hashes = words.hashes()
    in_same_doc = doc_indices[2:] == doc_indices[:-2]
    doubled_counts = np.bincount(
        doc_indices[1:][
            (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
        ],
        minlength=text_count,
    )
    repeat_counts = [
        _count_repeats(doc_indices, hashes, text_count),
        _count_repeats(
            doc_indices[2:][in_same_doc],
            _hash_trigrams(hashes)[in_same_doc],
            text_count,
        ),
    ]
    return np.column_stack(
        [_compute_additive_counts(words), doubled_counts, *repeat_counts]
    )


def _iter_passages(text: memoryview, passage_bytes: int) -> Iterator[arrays.WordSpans]:
    start = 0
    while start < len(text):
        whitespace_match = _WHITE_SPACE.search(text, start + passage_bytes)
        end = whitespace_match.end() if whitespace_match else len(text)
        yield arrays.split_words(
            pa.array([text[start:end].tobytes()], pa.large_binary())
        )
        start = end


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])


def _compute_long_text_counts(text: memoryview, passage_bytes: int) -> np.ndarray:
    """Compute the same counts as `_compute_chunk_counts` for a single long text, one passage at a time."""
    passage_counts, hashes = zip(
        *(
            (_compute_additive_counts(words), words.hashes())
            for words in _iter_passages(text, passage_bytes)
        )
    )
    hashes = np.concatenate(hashes)
    doubled_count = _count_adjacent_duplicates(hashes)
    trigrams = np.empty_like(hashes[2:])
    for start in range(0, len(trigrams), passage_bytes):
        trigrams[start : start + passage_bytes] = _hash_trigrams(
            hashes[start : start + passage_bytes + 2]
        )
    hashes.sort()
    trigrams.sort()
    return np.hstack(
        [
            sum(passage_counts),
            [
                [
                    doubled_count,
                    _count_adjacent_duplicates(hashes),
                    _count_adjacent_duplicates(trigrams),
                ]
            ],
        ]
    )


def _iter_counts(texts: pa.Array, chunk_bytes: int) -> Iterator[np.ndarray]:
    for chunk_slice in arrays.iter_chunk_slices(texts, chunk_bytes):
        # Only the last text in a chunk can exceed the chunk size.
        chunk = texts[chunk_slice]
        last_text = memoryview(texts[chunk_slice.stop - 1].as_buffer())
        if len(last_text) <= chunk_bytes:
            yield _compute_chunk_counts(chunk)
            continue
        if len(chunk) > 1:
            yield _compute_chunk_counts(chunk[:-1])
        yield _compute_long_text_counts(last_text, chunk_bytes)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    word_count, byte_counts, word_feature_counts = np.hsplit(
        counts, [1, len(_BYTE_CLASSES) + 2]
    )
    smoothed_columns = [
        STATISTIC_NAMES.index(name) for name in ("lower_case", "spaces", "line_ends")
    ]
    byte_counts[:, smoothed_columns] += [5 * _PLAIN_WORDS, _PLAIN_WORDS, 1]
    total_bytes = byte_counts.sum(axis=1, keepdims=True)
    word_count = word_count + _PLAIN_WORDS
    ratios = [np.sqrt(byte_counts / total_bytes), word_feature_counts / word_count]
    return np.hstack(
        [*ratios, np.log(total_bytes / word_count) / 2, np.log(word_count) / 16]
    )


def compute_text_statistics(
    texts: pa.Array, chunk_bytes: int = arrays.CHUNK_BYTES
) -> np.ndarray:
    """Return one row per text with the statistics in STATISTIC_NAMES, each scaled to roughly [0, 1]."""
    return np.vstack(
        [
            np.zeros((0, len(STATISTIC_NAMES))),
            *map(_normalize_counts, _iter_counts(texts, chunk_bytes)),
        ]
    )
