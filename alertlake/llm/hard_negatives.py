"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Vectors are quantised to integers, so scores are exact and independent of summation order. Both positives
and negatives are found with the exact search in `segment_search`.

A row is dropped if its vec_id, label or vector is null, if a component is null or not finite, or if the
vector's norm is so large that its scores could overflow 63 bits. Vectors may differ in dimension; missing
components count as 0. Rows are deduplicated by vec_id, keeping the greatest (label, vector). Score ties go to
the smaller vec_id. Other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm.segment_search import BLOCK_ROWS, build_index, search

_SCORE_LIMIT = 1 << 62


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        scaled.alias("scaled"),
        is_anchor.alias("anchor"),
    )
    # Null, NaN and infinite components all fail this comparison.
    norm_in_range = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, value: acc + value * value
    ) < float(_SCORE_LIMIT // 2)
    row = F.struct(
        "label",
        F.transform("scaled", lambda value: F.floor(value)).alias("vector"),
        "anchor",
    )
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & norm_in_range
    )
    return (
        valid_rows.groupBy("vec_id")
        .agg(F.max(row).alias("row"))
        .select("vec_id", "row.*")
    )


def _build_band(band_id: Column, low: Column, high: Column) -> Column:
    return F.struct(band_id, low, high).cast(
        "struct<band_id: bigint, low: bigint, high: bigint>"
    )


def _percent_of_score(percent: int) -> Column:
    scaled_score = F.col("score").cast("decimal(19, 0)") * percent / 100
    return F.least(F.greatest(scaled_score, F.lit(-_SCORE_LIMIT)), F.lit(_SCORE_LIMIT))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 5,
    band_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return training triplets: anchor_id, positive_id, 1-based `rank`, negative_id, positive_score and negative_score.

    Args:
        embeddings: Rows with a vec_id, an integer label and an `embedding`.
        is_anchor: Predicate that selects the anchor rows. Each anchor is compared with all rows.
        num_positives: Number of positives per anchor, taken from the top-scoring other rows with the same label.
        num_negatives: Number of negatives per positive, taken from the top-scoring rows with a different label
            within its score band. Positives without negatives and anchors without positives produce no rows.
        band_percent: Minimum and maximum score of a negative, as a percentage of the positive's score.
            The band is empty if the positive's score is below zero.
        scale: Quantisation factor. A component x becomes floor(scale * x).
        block_rows: Approximate number of rows, and of anchors, per task. Does not affect the result.
    """
    index = build_index(_quantise_embeddings(embeddings, is_anchor, scale))
    anchors = index.rows.filter("anchor")
    full_score_range = F.array(
        _build_band(F.lit(0), F.lit(-_SCORE_LIMIT), F.lit(_SCORE_LIMIT))
    )
    positives = search(
        index,
        anchors.withColumn("bands", full_score_range),
        True,
        num_positives,
        block_rows,
    )

    min_score, max_score = map(_percent_of_score, band_percent)
    bands_agg = F.collect_list(
        _build_band(F.col("vec_id"), F.ceil(min_score), F.floor(max_score))
    ).alias("bands")
    bands = (
        positives.groupBy("query_id")
        .agg(bands_agg)
        .withColumnRenamed("query_id", "vec_id")
    )
    negatives = search(
        index, anchors.join(bands, "vec_id"), False, num_negatives, block_rows
    )
    return negatives.toDF(
        "anchor_id", "positive_id", "negative_id", "negative_score", "rank"
    ).join(
        positives.selectExpr(
            "query_id as anchor_id", "vec_id as positive_id", "score as positive_score"
        ),
        ["anchor_id", "positive_id"],
    )[
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]
