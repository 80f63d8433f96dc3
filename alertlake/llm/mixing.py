"""Mix sources to target weights by hash-threshold sampling, implemented with DataFrame functions only.

Each source is repeated for as many full epochs as fit in its target. The remaining budget goes to the
documents whose hash is below a threshold. Word count histograms by source and hash bucket locate the
bucket where the budget runs out, and only that bucket is refined, until it holds one document. Documents
are never sorted, and a smaller target always selects a subset of what a larger one does.

A null source is treated as a separate source. Rows with the same doc_id and text are sampled together.
Null and empty texts have size 0, and sources with no words are excluded. Documents are never truncated.
Other columns do not affect sampling, whatever their names, and empty input produces no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.literals import constant_array
from alertlake.llm import corpus
from alertlake.operators.skew import (
    broadcast_if_small,
    with_range_blocks,
    with_row_number,
)
from alertlake.session import (
    materialize,
    materialize_to_table,
    materialize_to_table_and_count,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 60
_BITS_PER_LEVEL = 10


def cyclic_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, ordered by name with nulls last."""
    return F.get(
        constant_array(weights, "double"),
        ((F.col("source_number") - 1) % len(weights)).cast("int"),
    )


def _sampling_columns(seed: int) -> dict[str, Column]:
    """Return a non-null `source_key` that sorts the null source last, and `draw`, the seeded sampling hash."""
    return {
        "source_key": F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-")),
        "draw": F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", corpus.text()), 64 - _DRAW_BITS
        ),
    }


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count(corpus.text(), F.lit(_WORD_PATTERN)).cast("bigint")
    keyed_docs = docs.select("doc_id", "source", "text").withColumns(
        {"size": word_count, **_sampling_columns(seed)}
    )
    return materialize_to_table(keyed_docs.drop("text"), "sizes")


def _allocate_source_targets(
    doc_sizes: DataFrame, weight: Column, fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    totals = materialize_to_table(
        doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        ),
        "sources",
    )
    sources = with_row_number(
        materialize(with_range_blocks(totals, ["source_key"])), "source_number"
    )
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = weight * words_per_weight > cap
        capped_count, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.select(
                "source_key",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = (
            total_words * fraction - (capped_words or 0)
        ) / uncapped_weight
        prev_capped_count = capped_count


def _find_sampling_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash `threshold` for each source that brings its sampled word count closest to its `budget`."""
    candidates = doc_sizes.filter("size > 0").select("source_key", "draw", "size")
    resolved_thresholds = []
    preceding_buckets = (
        Window.partitionBy("source_key")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in reversed(range(0, _DRAW_BITS, _BITS_PER_LEVEL)):
        candidates = candidates.withColumn("bucket", F.shiftright("draw", shift))
        histogram = candidates.groupBy("source_key", "bucket").agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remaining_budget = F.col("budget") - F.zeroifnull(
            F.sum("words").over(preceding_buckets)
        )
        bucket_budgets = histogram.join(budgets, "source_key").withColumn(
            "budget", remaining_budget
        )
        boundary_buckets = materialize_to_table(
            bucket_budgets.filter("budget >= 0 and budget < words"), "boundaries"
        )
        threshold = F.col("low") + (2 * F.col("budget") >= F.col("words")).cast(
            "bigint"
        )
        resolved_thresholds.append(
            boundary_buckets.filter("low = high").select(
                "source_key", threshold.alias("threshold")
            )
        )
        unresolved_buckets = boundary_buckets.filter("low < high")
        if not (unresolved_count := unresolved_buckets.count()):
            break
        boundary_docs = candidates.join(
            broadcast_if_small(unresolved_buckets, unresolved_count),
            ["source_key", "bucket"],
            "left_semi",
        )
        candidates = materialize_to_table(boundary_docs, "boundary-documents")
        budgets = unresolved_buckets.select("source_key", "budget")
    return reduce(DataFrame.unionByName, resolved_thresholds)


def _with_copy_counts(
    keyed_docs: DataFrame,
    doc_sizes: DataFrame,
    weight: Column,
    fraction: float,
    max_epochs: int,
) -> DataFrame:
    """Add the source size, source target and number of `copies` to rows that have source_key and draw columns."""
    targets = _allocate_source_targets(
        doc_sizes, weight, fraction, max_epochs
    ).withColumn("words", F.round("target").cast("bigint"))
    budgets = targets.select(
        "source_key", F.try_mod("words", "source_size").alias("budget")
    )
    plan_and_count = materialize_to_table_and_count(
        targets.join(
            _find_sampling_thresholds(doc_sizes, budgets), "source_key", "left"
        ),
        "mix-plan",
    )
    full_epochs = F.expr("words div greatest(source_size, 1)")
    extra_copy = (F.col("draw") < F.zeroifnull("threshold")).cast("bigint")
    copies = F.least(full_epochs + extra_copy, F.lit(max_epochs)).cast("int")
    return keyed_docs.join(
        broadcast_if_small(*plan_and_count), "source_key"
    ).withColumn("copies", copies)


def compute_mix_counts(
    docs: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return doc_id, `size` in words, source_size, the source's `target`, words `taken` and `copies` per row.

    The budget is `fraction` of the total word count. It is split across sources by `weight`, an expression over
    source, source_size and source_number (the 1-based rank by name). No document is sampled more than
    `max_epochs` times. Each source's sampled word count is within half a document of its target.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    docs_with_copies = _with_copy_counts(
        doc_sizes, doc_sizes, weight, fraction, max_epochs
    )
    return docs_with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def mix(
    docs: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, once per copy assigned by `compute_mix_counts`."""
    docs_with_copies = _with_copy_counts(
        corpus.wrap_rows_in_struct(docs, **_sampling_columns(seed)),
        _compute_doc_sizes(docs, seed),
        weight,
        fraction,
        max_epochs,
    )
    return docs_with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    ).select("row.*")
