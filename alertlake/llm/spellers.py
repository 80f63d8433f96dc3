"""Tokenizers that expose the bytes of each token, so tokens can be aligned with the source text.

Both tokenizers expect texts with a leading space, add no special tokens, and treat special token strings
as plain text. They are loaded from file once on the driver and serialized to the executors.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from alertlake.llm import arrays, tokens

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# Yields (slice of texts, concatenated token ids, per-text bounds) for each chunk from `arrays.iter_chunk_slices`.
Encoder = Callable[[pa.Array], Iterator[tuple[slice, np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the `tokenizers` library format."""

    definition: str
    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> ByteLevelTokenizer:
        definition, ranks, _ = tokens.read_tokenizer(path)
        return cls(json.dumps({**json.loads(definition), "added_tokens": []}), ranks)

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        bytes_by_id = {
            token_id: token_bytes for token_bytes, token_id in self.ranks.items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.binary(),
        )

    def encoder(self) -> Encoder:
        return tokens.WordCachingEncoder(self.definition, self.ranks, {}).encode


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces. Return the words and each text's bounds in that array."""
    data, text_bounds = arrays.to_byte_buffer(texts)
    is_boundary = data == ord(" ")
    is_boundary[1:] &= ~is_boundary[:-1]
    is_boundary[text_bounds] = True
    split_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, split_offsets), np.searchsorted(
        split_offsets, text_bounds
    )


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A SentencePiece model that prepends a space to each text and whose pieces never cross word boundaries."""

    model: bytes

    @classmethod
    def from_file(cls, path: str) -> SentencePieceTokenizer:
        tokenizer = cls(Path(path).read_bytes())
        vocab = tokenizer.spellings().to_pylist()
        adds_prefix_space = vocab[tokenizer._processor().encode("a")[0]].startswith(
            b" "
        )
        if not adds_prefix_space or any(
            re.search(b"[^ ] ", token_bytes) for token_bytes in vocab
        ):
            raise ValueError(f"{path} does not begin a new piece with every word")
        return tokenizer

    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        processor = self._processor()

        def get_token_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace(_SPACE_MARK, " ").encode()

        return pa.array(
            map(get_token_bytes, range(processor.get_piece_size())), pa.binary()
        )

    def encoder(self) -> Encoder:
        """Return an encoder that tokenizes each distinct word once, stripping the leading space the model adds back."""
        processor = self._processor()
        trailing_space_ids = processor.encode("a ")[len(processor.encode("a")) :]

        def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            stripped_words = [word[1:] for word in words.cast(pa.string()).to_pylist()]
            encoded = [
                ids or trailing_space_ids
                for ids in processor.encode(stripped_words, num_threads=1)
            ]
            return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
                map(len, encoded), np.int64
            )

        def encode(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
            chunks = [
                (chunk_slice, *_split_before_spaces(texts[chunk_slice]))
                for chunk_slice in arrays.iter_chunk_slices(texts)
            ]
            words = pa.concat_arrays(
                [words for _, words, _ in chunks]
            ).dictionary_encode()
            encoded = (
                encode_words(words.dictionary[chunk_slice])
                for chunk_slice in arrays.iter_chunk_slices(words.dictionary)
            )
            ids, id_counts = map(np.concatenate, zip(*encoded))
            word_indices = words.indices.to_numpy()
            id_bounds = arrays.sizes_to_bounds(id_counts)
            for chunk_slice, _, word_bounds in chunks:
                chunk_indices, word_indices = np.split(word_indices, word_bounds[-1:])
                counts = id_counts[chunk_indices]
                yield chunk_slice, ids[
                    arrays.concat_ranges(id_bounds[chunk_indices], counts)
                ], arrays.sizes_to_bounds(counts)[word_bounds]

        return encode


SubwordTokenizer = ByteLevelTokenizer | SentencePieceTokenizer


def default_sentencepiece_file() -> str:
    """Return the path of the 32k SentencePiece model in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_tokenizer(path: str) -> SubwordTokenizer:
    """Load a byte-level tokenizer from a .json file, or a SentencePiece model from any other file."""
    return (
        ByteLevelTokenizer if path.endswith(".json") else SentencePieceTokenizer
    ).from_file(path)
