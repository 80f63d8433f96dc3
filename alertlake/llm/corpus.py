"""Corpus readers and document conventions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.sources.tables import repartition_if_small


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents in a corpus directory: doc_id, text, source and any extra columns."""
    path = f"{corpus_dir}/documents.parquet"
    return repartition_if_small(spark.read.parquet(path), path)


def read_labels(spark: SparkSession, corpus_dir: str, label_col: str) -> DataFrame:
    """Read the doc_id and 0/1 `label` of documents with a non-null value in `label_col`."""
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    return labels.select("doc_id", F.col(label_col).alias("label")).filter(
        "label is not null"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of the doc_id string modulo `num_folds` equals `fold`; false for a null doc_id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select doc_id and a non-null `text` column."""
    return docs.select(F.col("doc_id").cast("bigint"), text().alias("text"))


def wrap_rows_in_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """Wrap each row in a `row` struct and add helper columns alongside it, avoiding column name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )
