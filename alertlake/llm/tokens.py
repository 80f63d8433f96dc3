"""Tokenize documents with a byte-level BPE tokenizer and split the token ids into pieces.

Null text is treated as empty. Every row is tokenized, regardless of its doc_id or text length.
Other columns are ignored, and empty input yields no rows.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from alertlake.llm import arrays, corpus

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Approximate input size of each tokenizer call.
_BYTES_PER_CALL = 1 << 12

# The byte-level pre-tokenization pattern, and the bytes that byte-level vocabularies store without remapping.
_PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Libraries may use different Unicode versions and so disagree outside Latin, Greek, Cyrillic and punctuation.
_UNSAFE_CHAR_PATTERN = r"[^\x00-\u052f\u2000-\u206f]"


def default_tokenizer_file() -> str:
    """Return the path to the 50k byte-level vocabulary under $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str) -> tuple[str, dict[bytes, int], dict[str, int]]:
    """Return a tokenizer's JSON definition, its regular token ids keyed by bytes, and its added token ids.

    Raises ValueError unless it is a plain byte-level BPE whose ids follow the merge order
    and whose tokens never span a word and the space after it.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"] or {}
    added_tokens = config["added_tokens"]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or config["truncation"]
        or config["padding"]
    )
    has_unsupported_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or not re.fullmatch("[!-~]+", token["content"])
        for token in added_tokens
    )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")]
        for pair in model.get("merges", [])
        if uses_byte_level_regex
    ]
    if (
        not merged_ids
        or merged_ids != sorted(set(merged_ids))
        or alters_text
        or has_unsupported_tokens
    ):
        raise ValueError(f"{path} is no plain byte-level tokenizer")
    codepoint_to_byte = dict(
        enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 256)
    )
    regular_ids = {
        *merged_ids,
        *(token_id for token, token_id in model["vocab"].items() if len(token) == 1),
    }
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id in regular_ids
    }
    return definition, ranks, {token["content"]: token["id"] for token in added_tokens}


def _is_word_end(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    """Return whether the character before each offset is guaranteed not to be Unicode whitespace."""
    last, second_last, third_last = (
        data[end_offsets - lookback] for lookback in (1, 2, 3)
    )
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    maybe_space = (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    return (last > 0x20) & ((last < 0x80) | ~maybe_space)


def _split_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts between each word and its trailing whitespace. Return the segments and their per-text bounds."""
    data, text_bounds = arrays.to_byte_buffer(texts)
    whitespace_offsets = np.flatnonzero(~arrays.NON_WHITESPACE_MASK.take(data))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[whitespace_offsets[_is_word_end(data, whitespace_offsets)]] = (
        is_boundary[text_bounds]
    ) = True
    split_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, split_offsets), np.searchsorted(
        split_offsets, text_bounds
    )


class WordCachingEncoder:
    """Encoder that produces the same ids as running `tokenizers` on full texts, several times faster.

    Each distinct word is encoded only once, using tiktoken wherever it is guaranteed to produce the same ids.
    """

    def __init__(
        self, definition: str, ranks: dict[bytes, int], added_tokens: dict[str, int]
    ):
        self.definition, self.tokenizer = definition, None
        self.quick = tiktoken.Encoding(
            "words", pat_str=_PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.needs_tokenizer = re.compile(
            "|".join([_UNSAFE_CHAR_PATTERN, *map(re.escape, added_tokens)])
        ).search
        vocabulary = {**ranks, **added_tokens}
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode_text(self, text: str) -> np.ndarray:
        # tiktoken's runtime can be quadratic in word length.
        if len(text) < 2 * _BYTES_PER_CALL and not self.needs_tokenizer(text):
            return self.quick.encode_to_numpy(text, disallowed_special=())
        self.tokenizer = self.tokenizer or Tokenizer.from_str(self.definition)
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word bounds. Words are batched wherever the pre-tokenizer would split them again."""
        data, bounds = arrays.to_byte_buffer(words)
        is_batch_boundary = (
            ~_is_word_end(data, bounds) | arrays.NON_WHITESPACE_MASK[data[bounds]]
        )
        is_batch_boundary |= np.diff(bounds // _BYTES_PER_CALL, prepend=-1) > 0
        batch_bounds = bounds[is_batch_boundary].tolist()
        content = data.tobytes()
        encoded_batches = (
            self._encode_text(content[start:end].decode())
            for start, end in zip(batch_bounds, batch_bounds[1:])
        )
        ids = np.concatenate([np.zeros(0, "<u4"), *encoded_batches])
        return ids, np.searchsorted(
            arrays.sizes_to_bounds(self.token_bytes[ids]), bounds
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (slice of `texts`, concatenated token ids, per-text bounds) for each chunk."""
        chunks = [
            (chunk_slice, *_split_at_word_ends(texts[chunk_slice]))
            for chunk_slice in arrays.iter_chunk_slices(texts)
        ]
        words = pa.concat_arrays([words for _, words, _ in chunks]).dictionary_encode()
        ids, id_bounds = self._encode_words(words.dictionary)
        word_codes = words.indices.to_numpy()
        id_counts = np.diff(id_bounds)
        for chunk_slice, _, word_bounds in chunks:
            chunk_codes, word_codes = np.split(word_codes, word_bounds[-1:])
            counts = id_counts[chunk_codes]
            yield chunk_slice, ids[
                arrays.concat_ranges(id_bounds[chunk_codes], counts)
            ], arrays.sizes_to_bounds(counts)[word_bounds]


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_length)
    doc_indices = arrays.bounds_to_group_ids(arrays.sizes_to_bounds(piece_counts))
    piece_indices = arrays.concat_ranges(0, piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
    ]
    packed_ids = arrays.to_binary_array(token_ids, arrays.sizes_to_bounds(lengths))
    return pa.record_batch(
        [*columns, packed_ids], names=["doc_id", "piece", "start", "length", "ids"]
    )


def tokenize_into_pieces(
    docs: DataFrame, max_length: int, eos_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each row, append `eos_id` and split into pieces of `max_length`; only the first may be shorter.

    Returns doc_id, the zero-based `piece` index, the `start` token offset in the document, `length` and `ids` as
    little-endian unsigned 32-bit integers. Empty text yields a single piece containing `eos_id`. The
    tokenizer file is read on the driver and broadcast to the executors.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file or default_tokenizer_file())
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordCachingEncoder(*broadcast_tokenizer.value)
            for chunk_slice, ids, bounds in encoder.encode(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][chunk_slice],
                    np.insert(ids, bounds[1:], eos_id),
                    np.diff(bounds) + 1,
                    max_length,
                )

    return corpus.select_id_and_text(docs).mapInArrow(tokenize, _PIECES_SCHEMA)
