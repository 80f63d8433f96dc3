"""Mine message templates such as 'cabinet <*> lost power at <*>' from alert texts.

Words containing digits are masked with a placeholder first, giving each text's shape (its masked tokens).
Positions that vary between otherwise identical texts are then masked, as are words that often occur in
such positions. This detects station codes without a lookup list. Mining runs on distinct texts, so
duplicate alerts do not add to its cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions.text import content_hash, normalize
from alertlake.operators.events import exclude_dead_letters, with_key_text
from alertlake.operators.skew import join_summary
from alertlake.session import materialize

PLACEHOLDER = "<*>"

# A word is masked everywhere if more than this fraction of its occurrences are in variable positions.
_SLOT_VALUE_RATIO = 0.25

# Timestamp fragments left after normalization: fractions, seconds, zones, empty brackets and day-first dates.
_TIME_RESIDUE = (
    r"\d\d/\d\d/\d{4} \d\d:\d\d|(?<![\p{L}\d])(?:[.:]\d+|[+-]\d\d:\d\d|Z\b)++|\[\]"
)
_WORD_WITH_DIGIT = r"(?<![\w./-])(?:[a-zA-Z_][a-zA-Z_./-]*+:?)?\d(?:[\w.:/-]*\w)?"
_WORD_OR_SEPARATOR = r"<\*>|\p{L}+|[^\p{L}<]+|<"
# A placeholder that repeats, alone or with the preceding word, as in stack trace frames.
_REPEATED_PLACEHOLDER = r"(?<!\S)((?:\S++ )??<\*>)(?: \1)++"


def _tokenize_and_mask(normalized: Column) -> Column:
    """Tokenize a text into words and separators, replacing words that contain a digit with a placeholder."""
    masked = F.regexp_replace(
        F.regexp_replace(normalized, _TIME_RESIDUE, ""), _WORD_WITH_DIGIT, PLACEHOLDER
    )
    collapsed = F.regexp_replace(
        F.trim(F.regexp_replace(masked, "  +", " ")), _REPEATED_PLACEHOLDER, "$1"
    )
    return F.regexp_extract_all(collapsed, F.lit(_WORD_OR_SEPARATOR), 0)


def _explode_word_contexts(shapes: DataFrame) -> DataFrame:
    """Return one row per word of each shape, with a hash of all the other tokens as its `context`."""
    token_hashes = F.transform(
        "words", lambda word, position: F.xxhash64(position, word)
    )
    shape_hash = F.aggregate(
        token_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    unmasked_length = F.length(F.array_join(F.array_remove("words", PLACEHOLDER), ""))
    tokens = shapes.withColumns(
        {"whole": shape_hash, "fixed_letters": unmasked_length}
    ).select(
        "shape_id",
        "whole",
        "fixed_letters",
        F.posexplode("words").alias("position", "word"),
    )
    context = F.col("whole").bitwiseXOR(F.xxhash64("position", "word"))
    # A word that makes up most of its text is the message itself, so that occurrence is not evidence of a variable.
    is_evidence = 2 * F.length("word") < F.col("fixed_letters")
    word_tokens = tokens.filter(F.col("word").rlike(r"\p{L}"))
    return word_tokens.select(
        "shape_id", "word", context.alias("context"), is_evidence.alias("is_evidence")
    )


def _find_variable_words(shapes: DataFrame, min_distinct_values: int) -> DataFrame:
    """Return the variable words of each shape as `slots`, omitting shapes that have none."""
    occurrences = _explode_word_contexts(shapes)
    variable_contexts = (
        occurrences.filter("is_evidence")
        .groupBy("context")
        .count()
        .filter(F.col("count") >= min_distinct_values)
    )
    is_variable_position = F.col("is_evidence") & F.col("count").isNotNull()
    flagged = materialize(
        join_summary(occurrences, variable_contexts, ["context"], "left").withColumn(
            "varies", is_variable_position
        )
    )
    is_slot_value = F.count_if("varies") > _SLOT_VALUE_RATIO * F.count_if("is_evidence")
    vocabulary = flagged.groupBy("word").agg(is_slot_value.alias("is_filler"))
    slots = join_summary(
        flagged, vocabulary.filter("is_filler"), ["word"], "left"
    ).filter("varies or is_filler")
    return slots.groupBy("shape_id").agg(F.collect_set("word").alias("slots"))


def assign_templates(texts: DataFrame, min_distinct_values: int = 3) -> DataFrame:
    """Add a `template` for each `normalized` text, masking positions with at least `min_distinct_values` values."""
    tokenized = texts.withColumn("words", _tokenize_and_mask(F.col("normalized")))
    tokenized = materialize(
        tokenized.withColumn("shape_id", content_hash(F.array_join("words", "")))
    )
    shapes = materialize(tokenized.select("shape_id", "words").distinct())
    slots = _find_variable_words(shapes, min_distinct_values)
    masked = F.transform(
        "words",
        lambda word: F.when(F.array_contains("slots", word), PLACEHOLDER).otherwise(
            word
        ),
    )
    template = F.regexp_replace(F.array_join(masked, ""), _REPEATED_PLACEHOLDER, "$1")
    templates = shapes.join(slots, "shape_id", "left").select(
        "shape_id", template.alias("template")
    )
    return join_summary(tokenized, templates, ["shape_id"]).drop("words", "shape_id")


def mine_templates(events: DataFrame) -> DataFrame:
    """Return one row per template with its slot, event and hash counts, an example text and its time range."""
    texts = (
        with_key_text(exclude_dead_letters(events))
        .groupBy("content_hash", normalize(F.col("key_text")).alias("normalized"))
        .agg(
            F.count("*").alias("events"),
            F.min("archived_at").alias("first"),
            F.max("archived_at").alias("last"),
        )
    )
    return (
        assign_templates(texts)
        .groupBy("template")
        .agg(
            F.regexp_count("template", F.lit(r"<\*>")).alias("slot_count"),
            F.sum("events").alias("event_count"),
            F.count_distinct("content_hash").alias("hash_count"),
            F.max_by("normalized", F.struct("events", "normalized")).alias(
                "example_text"
            ),
            F.min("first").alias("first_archived_at"),
            F.max("last").alias("last_archived_at"),
        )
    )
