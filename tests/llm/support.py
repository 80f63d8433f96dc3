"""Small synthetic corpora and helpers for testing the corpus operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Temporary column names used by the operators, which may collide with columns in the caller's DataFrame.
CONFLICTING_COLUMNS = (
    "row",
    "hashed",
    "word",
    "bits",
    "size",
    "draw",
    "copies",
    "node",
    "start",
    "count",
    "score",
    "keep_id",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00",
    "é ü 　中文  😀\U0001d11e",
    "same",
    "same",
]


def generate_text(seed, word_count, vocabulary=400):
    """Generate synthetic sentences with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    syllables = ["an", "ber", "co", "di", "el", "fu", "gor", "hi", "is", "ju"]
    ranks = rng.choices(
        range(vocabulary), [1 / (rank + 3) for rank in range(vocabulary)], k=word_count
    )
    words = ("".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks)
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", "", ",", "."]) for word in words
    )


def make_documents_df(spark, texts, doc_ids=None, sources=None, partitions=3):
    """Build a documents DataFrame from the texts, adding CONFLICTING_COLUMNS to expose name collisions."""
    columns = {
        "doc_id": pa.array(doc_ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
        **{
            name: pa.array(["extra"] * len(texts), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def read_column_by_doc_id(tables_dir, table_name, column):
    """Read one column of a Parquet table into a dict keyed by doc_id."""
    table = pq.read_table(tables_dir / f"{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def collect_by_doc_id(df):
    """Collect rows into a dict keyed by doc_id, asserting that doc_id is unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
