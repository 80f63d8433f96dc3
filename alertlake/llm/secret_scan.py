"""Detect credentials in text, using regexes for known formats and randomness tests for unknown ones.

Every long run of key characters is scored by the statistical tests in `randomness`. The reporting threshold
is calibrated on the whole corpus for each encoding and length bin, so that false positives such as long
words, names and paths stay within a target false discovery rate.

Null and empty texts have no spans, and long texts are not truncated. Every row gets a result regardless of
its doc_id. Other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions.literals import constant_array
from alertlake.llm import arrays, corpus
from alertlake.llm.randomness import ALPHABETS, infer_encodings, structure_scores
from alertlake.session import materialize_to_table

# Known secret formats: a regex and the minimum length of its last group, or of the whole match if it has no groups.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)

# Lower edge of each length bin; shorter runs are indistinguishable from words.
LENGTH_BIN_EDGES = np.array([16, 20, 24, 32, 48, 64, 128])

# A candidate's `grade` is its score bin: the index of the first edge at or above its structure score.
SCORE_BIN_EDGES = np.linspace(0, 3.5, 36)

_KEY_BYTES = arrays.build_byte_mask("".join(ALPHABETS.values()).encode())
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SCAN_SCHEMA = """
    doc_id bigint,
    known array<struct<kind: string, start: bigint, end: bigint>>,
    candidates array<struct<start: bigint, end: bigint, stratum: bigint, grade: bigint>>"""


def _find_pattern_matches(texts: pa.Array) -> pa.Array:
    """Return the pattern matches in each text. A linear-time prefilter skips texts with no match."""
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans[row] += [
                (kind, *match.span())
                for match in matches
                if len(match[match.re.groups]) >= min_length
            ]
    return pa.array(spans, pa.list_(_SPAN))


def _find_random_candidates(texts: pa.Array) -> pa.Array:
    """Return each text's long runs of key characters, excluding those that score as clearly non-random."""
    words = arrays.split_words(texts, _KEY_BYTES)
    starts, lengths = (
        values[words.lengths >= LENGTH_BIN_EDGES[0]]
        for values in (words.starts, words.lengths)
    )
    encodings = infer_encodings(
        words.data[arrays.concat_ranges(starts, lengths)],
        arrays.sizes_to_bounds(lengths),
    )
    scores = np.zeros(len(starts))
    for encoding_id, alphabet in enumerate(ALPHABETS.values()):
        if (mask := encodings == encoding_id).any():
            symbols = words.data[arrays.concat_ranges(starts[mask], lengths[mask])]
            scores[mask] = structure_scores(
                symbols, arrays.sizes_to_bounds(lengths[mask]), alphabet
            )
    strata = (
        encodings * len(LENGTH_BIN_EDGES)
        + np.searchsorted(LENGTH_BIN_EDGES, lengths, "right")
        - 1
    )
    starts, lengths, strata, scores = (
        values[scores <= SCORE_BIN_EDGES[-1]]
        for values in (starts, lengths, strata, scores)
    )

    bounds = np.searchsorted(starts, words.text_starts)
    continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
    byte_offsets = np.array(
        [starts, words.text_starts[arrays.bounds_to_group_ids(bounds)]]
    )
    char_starts = np.subtract(
        *byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    )
    fields = {
        "start": char_starts,
        "end": char_starts + lengths,
        "stratum": strata,
        "grade": np.searchsorted(SCORE_BIN_EDGES, scores),
    }
    return arrays.to_list_array(pa.record_batch(fields).to_struct_array(), bounds)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, 4 * arrays.CHUNK_BYTES):
        doc_ids, texts = chunk.columns
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "known": _find_pattern_matches(texts),
                "candidates": _find_random_candidates(texts),
            }
        )


def compute_fdr_cutoff(
    counts: np.ndarray, length: int, false_discovery_rate: float
) -> int:
    """Return the highest score bin at which the estimated false discovery rate is within the target.

    The power of the tests grows with the square root of the length, as does the score below which
    nearly all strings are random. The count in that range estimates the number of random strings
    at every score (Storey, 2002), and any excess in `counts` is treated as false discoveries.
    """
    baseline_bin = min(
        int(np.searchsorted(SCORE_BIN_EDGES, 0.9 * np.sqrt(length) - 2.3)),
        len(SCORE_BIN_EDGES) - 1,
    )
    observed = np.cumsum(counts)
    random_cdf = np.array([NormalDist().cdf(score) for score in SCORE_BIN_EDGES])
    expected = observed[baseline_bin] / random_cdf[baseline_bin] * random_cdf
    return int(
        np.flatnonzero(observed - expected <= false_discovery_rate * observed).max(
            initial=baseline_bin
        )
    )


def _compute_stratum_cutoffs(scanned: DataFrame, false_discovery_rate: float) -> Column:
    """Compute the highest accepted `grade` per stratum from a fixed-size histogram of all candidates."""
    counts = np.zeros((len(ALPHABETS) * len(LENGTH_BIN_EDGES), len(SCORE_BIN_EDGES)))
    for stratum, grade, count in (
        scanned.select(F.inline("candidates"))
        .groupBy("stratum", "grade")
        .count()
        .collect()
    ):
        counts[stratum, grade] = count
    lengths = np.tile(LENGTH_BIN_EDGES, len(ALPHABETS))
    return constant_array(
        (
            compute_fdr_cutoff(*stratum_args, false_discovery_rate)
            for stratum_args in zip(counts, lengths)
        ),
        "int",
    )


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each row's doc_id and `spans`, a possibly empty list of (kind, start, end) in code points.

    Spans are ordered by start, then by kind in KINDS order; ends are exclusive. Spans of the same kind do not
    overlap. A random span inside a pattern match confirms that the value is not a placeholder.
    """
    scanned = materialize_to_table(
        corpus.select_id_and_text(docs).mapInArrow(_scan, _SCAN_SCHEMA),
        "secret-candidates",
    )
    cutoffs = _compute_stratum_cutoffs(scanned, false_discovery_rate)

    def is_random(candidate: Column) -> Column:
        return candidate["grade"] <= cutoffs[candidate["stratum"]]

    def to_span(candidate: Column) -> Column:
        return F.struct(
            F.lit(RANDOM_KIND).alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
        )

    def sort_key(span: Column) -> Column:
        return span["start"] * len(KINDS) + F.array_position(
            constant_array(KINDS), span["kind"]
        )

    spans = F.concat("known", F.transform(F.filter("candidates", is_random), to_span))
    sorted_spans = F.array_sort(
        spans, lambda left, right: F.sign(sort_key(left) - sort_key(right)).cast("int")
    )
    return scanned.select("doc_id", sorted_spans.alias("spans"))
