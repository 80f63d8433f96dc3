"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir), where sf_dir is the corpus directory, and processes the full output
of the previous stage. All stages except the last return rows of the documents table.

Null text is treated as empty, and a null source as a separate source. Exact deduplication also removes duplicate
rows; rows upsampled by mixing keep their doc_id and are packed individually. Extra columns pass through
unchanged until packing, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.llm import exact_dedup, mixing, near_dedup, quality, queries
from alertlake.llm.corpus import read_documents
from alertlake.session import materialize_to_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents rejected by a quality classifier trained on the corpus labels."""
    return quality.filter_by_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.MIN_SCORE
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the first."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the word count."""
    return mixing.mix(docs, mixing.cyclic_weights(*queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including upsampled copies, and assign each chunk of token IDs a position in a sequence."""
    return queries.tokenize_and_pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output under spark.checkpoint.dir."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_table(stage(spark, docs, sf_dir), name)
    return docs
