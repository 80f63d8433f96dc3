"""Alert text functions: whitespace handling, normalization, content hashing and station tagging."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertlake.functions.literals import constant_array

HASH_DIGITS = 24
NO_STATION = "none"

# The characters with the Unicode property White_Space.
_WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_IRREGULAR_WHITESPACE = r"(?! \P{IsWhite_Space})\p{IsWhite_Space}+"

# Timestamp patterns removed in sequence before hashing. Stored hashes depend on this order,
# including the fractional seconds and zone offsets that earlier patterns leave behind.
TIMESTAMP_PATTERNS = (
    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
    r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}",
    r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}",
    r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3,6}",
    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3,6}",
    r"\d{4}\.\d{2}\.\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3,6})?",
    r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}",
    r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}",
)


def strip(value: str | None) -> str:
    """Strip Unicode whitespace from a config value, like `trim` for columns. Return '' for None."""
    return (value or "").strip(_WHITESPACE_CHARS)


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's default trim only removes spaces."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def has_text(text: Column) -> Column:
    """Return true unless the text is null, empty or only whitespace."""
    return F.isnotnull(null_if_blank(text))


def null_if_blank(text: Column) -> Column:
    """Return the text unchanged, or null if it is blank."""
    # Trim only the left side; trimming the right would scan the whole string.
    return F.when(F.ltrim(text, F.lit(_WHITESPACE_CHARS)) != "", text)


def normalize(text: Column) -> Column:
    """Remove timestamps and collapse whitespace so that duplicate alerts have identical text."""
    after_all_patterns = after_first_pattern = F.regexp_replace(
        text, TIMESTAMP_PATTERNS[0], ""
    )
    for pattern in TIMESTAMP_PATTERNS[1:]:
        after_all_patterns = F.regexp_replace(after_all_patterns, pattern, "")
    # Fast path: every pattern requires a colon, and most texts have none left after the first pattern.
    without_timestamps = F.when(
        after_first_pattern.contains(":"), after_all_patterns
    ).otherwise(after_first_pattern)
    return F.trim(F.regexp_replace(without_timestamps, _IRREGULAR_WHITESPACE, " "))


def content_hash(normalized: Column, digits: int = HASH_DIGITS) -> Column:
    """Return the first `digits` hex digits of the text's SHA-256, or all 64 if `digits` is not positive."""
    digest = F.sha2(normalized, 256)
    return F.substring(digest, 1, digits) if digits > 0 else digest


def normalize_station_codes(codes: Iterable[str | None]) -> list[str]:
    """Trim, uppercase and deduplicate the codes, dropping blanks and preserving order."""
    return list(dict.fromkeys(strip(code).upper() for code in codes if strip(code)))


def extract_station_tag(text: Column, codes: Iterable[str | None]) -> Column:
    """Return the first of `codes` that the text contains (case-insensitive), or 'none' if none match.

    A single scan finds the highest-priority code starting at each position, which avoids scanning
    the text once per code.
    """
    if not (normalized_codes := normalize_station_codes(codes)):
        return F.lit(NO_STATION)
    first_chars = "".join(sorted({re.escape(code[0]) for code in normalized_codes}))
    lookahead_pattern = (
        f"(?=[{first_chars}])(?=({'|'.join(map(re.escape, normalized_codes))}))"
    )
    matches = F.regexp_extract_all(F.upper(text), F.lit(lookahead_pattern), 1)
    codes_by_priority = constant_array(normalized_codes)
    best_rank = F.array_min(
        F.transform(matches, lambda code: F.array_position(codes_by_priority, code))
    )
    return F.coalesce(
        F.try_element_at(codes_by_priority, best_rank.cast("int")), F.lit(NO_STATION)
    )


def is_station(tag: Column) -> Column:
    """Return true if a stored tag identifies a station."""
    return tag.isNotNull() & ~tag.isin("", NO_STATION)
