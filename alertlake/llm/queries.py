"""The corpus operators with their production settings. Each query takes (spark, corpus_dir).

The directory contains documents.parquet (doc_id, text, source), labels.parquet (doc_id, quality, toxic) for the
classifiers, and embeddings.parquet (vec_id, embedding, label) for mining. Queries report on every document,
with digests in place of large outputs.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm import (
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    secret_scan,
    token_alignment,
    tokens,
    toxicity,
)
from alertlake.llm.corpus import in_fold, read_documents, read_labels
from alertlake.llm.hard_negatives import mine_hard_negatives
from alertlake.llm.repeated_passages import remove_repeated_passages

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIN_SCORE = 0.7

# The fold held out from training to evaluate each model, as (fold, number of folds).
QUALITY_TEST_FOLD = (2, 4)
LANGUAGE_TEST_FOLD = (2, 7)
TOXICITY_TEST_FOLD = (1, 3)

# Equivalent DuckDB SQL for the queries with the same names.
EXACT_DUPLICATES_SQL, REPEATED_LINES_SQL, HARD_NEGATIVES_SQL = (
    resources.files(__package__)
    .joinpath("sql", f"{name}.sql")
    .read_text(encoding="utf-8")
    for name in ("exact_duplicates", "repeated_lines", "hard_negatives")
)


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return secret_scan.find_secrets(read_documents(spark, corpus_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(_format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    return tokens.tokenize_into_pieces(
        docs, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).withColumn("ids_crc32", F.crc32("ids"))


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Return each document piece with its token `ids`, their checksum and its position in a training sequence."""
    return packing.pack_pieces(_tokenize_with_checksums(docs), SEQUENCE_TOKENS)


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token IDs."""
    return packing.pack_pieces(
        _tokenize_with_checksums(docs).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run `build_packing_layout` on the whole corpus."""
    return build_packing_layout(read_documents(spark, corpus_dir))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return mixing.compute_mix_counts(
        read_documents(spark, corpus_dir), mixing.cyclic_weights(*SOURCE_WEIGHTS)
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    return exact_dedup.find_duplicate_groups(read_documents(spark, corpus_dir))


def _predict_test_fold(
    docs: DataFrame, score: Column, test_fold: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*test_fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def train_quality_model(docs: DataFrame, corpus_dir: str) -> quality.QualityModel:
    """Train the quality model on the labelled documents in `docs`, excluding the test fold."""
    labels = read_labels(docs.sparkSession, corpus_dir, "quality")
    return quality.fit_quality_model(docs, labels.filter(~in_fold(*QUALITY_TEST_FOLD)))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether it was held out from training."""
    docs = read_documents(spark, corpus_dir)
    return _predict_test_fold(
        docs, train_quality_model(docs, corpus_dir).score(), QUALITY_TEST_FOLD
    )


def language_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus-trained language model and its unigram baseline."""
    docs = read_documents(spark, corpus_dir)
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    model = language_model.fit_language_model(docs.filter(~held_out))
    train_tokens = (
        F.lit(model.vocabulary.token_count).cast("bigint").alias("train_tokens")
    )
    scores = language_model.score_texts(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. Negative labels are only used to estimate the class prior."""
    docs = read_documents(spark, corpus_dir)
    labels = read_labels(spark, corpus_dir, "toxic").filter(
        ~in_fold(*TOXICITY_TEST_FOLD)
    )
    (prior,) = labels.agg(F.zeroifnull(F.avg("label"))).first()
    model = toxicity.fit_toxicity(docs, labels.filter("label = 1"), prior)
    return _predict_test_fold(docs, model.score(), TOXICITY_TEST_FOLD)


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, using five-word shingles and a weighted Jaccard threshold of 0.8."""
    return near_dedup.find_near_duplicate_classes(read_documents(spark, corpus_dir))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate passages of 100+ bytes and report the amount removed per document and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, corpus_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def aligned_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the alignment of each document's byte-level and SentencePiece tokens, matched on end offsets."""
    aligned = token_alignment.align_tokens(
        read_documents(spark, corpus_dir), "same_end", ["groups", "id_pairs"]
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned_with_support = token_alignment.with_link_support(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return aligned_with_support.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report lines dropped per document. Long lines found in three or more documents are kept only in the last."""
    return line_dedup.remove_repeated_lines(
        read_documents(spark, corpus_dir), keep="last"
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def hard_negatives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mine hard negatives for every 100th embedding, with label noise: every 7th row gets (label + 1) % 10."""
    label = F.col("label").cast("bigint")
    noisy_label = F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label)
    embeddings = spark.read.parquet(f"{corpus_dir}/embeddings.parquet").withColumn(
        "label", noisy_label
    )
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)
