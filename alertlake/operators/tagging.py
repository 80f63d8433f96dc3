"""Tag each text with the highest-priority code it contains, from a list or a table of any size.

A short list is compiled to one regular expression. A longer one uses a broadcast Aho-Corasick automaton, which scans
each text once regardless of the number of codes. Code sets too large to broadcast are sharded, and each shard receives
only the passages that may contain one of its codes; see `code_search.py`. All three strategies produce the same tags.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.text import (
    NO_STATION,
    normalize_station_codes,
    extract_station_tag,
    trim,
)
from alertlake.operators import code_search
from alertlake.operators.skew import join_summary
from alertlake.session import materialize

# A list with the highest-priority code first, or a table of code_no and code_text where a lower code_no takes priority.
Codes = Sequence[str | None] | DataFrame

MAX_PATTERN_CODES = 1000

# An automaton built from codes totaling this many bytes uses up to about 200 MB.
MAX_AUTOMATON_BYTES = 4_000_000


def _tag_by_automaton(
    spark: SparkSession, text: Column, ranked: Sequence[str]
) -> Column:
    broadcast_matcher = spark.sparkContext.broadcast(
        (code_search.build_automaton(ranked), pa.array(ranked))
    )
    # Referencing the module inside the UDF would pickle the whole module, including an unpicklable lock.
    best_ranks = code_search.best_ranks

    @F.arrow_udf("string")
    def match_best_codes(texts: pa.Array) -> pa.Array:
        automaton, tags = broadcast_matcher.value
        return tags.take(best_ranks(automaton, texts)).fill_null(NO_STATION)

    return match_best_codes(F.upper(text))


def _with_tag_by_shards(
    rows: DataFrame, text: str, codes: DataFrame, output_col: str
) -> DataFrame:
    """Tag rows using a sharded search, deduplicating texts so that each is searched once."""
    content = F.coalesce(text, F.lit(""))
    rows = materialize(rows.withColumn("text_key", F.unhex(F.sha2(content, 256))))
    distinct_texts = rows.select("text_key", F.upper(content).alias("text")).distinct()
    best_matches = code_search.find_best_codes(distinct_texts, codes).withColumnRenamed(
        "code", output_col
    )
    return (
        join_summary(rows, best_matches, ["text_key"], "left")
        .fillna({output_col: NO_STATION})
        .drop("text_key")
    )


def with_station_tag(
    rows: DataFrame, text: str, codes: Codes, output_col: str
) -> DataFrame:
    """Add `output_col` with the highest-priority code found in column `text` (case-insensitive), or 'none'."""
    if isinstance(codes, DataFrame):
        valid_codes = codes.withColumn(
            "code", F.upper(trim(F.col("code_text")))
        ).filter("code != ''")
        codes_df = materialize(
            valid_codes.groupBy("code").agg(F.min("code_no").alias("code_no"))
        )
        if (
            codes_df.agg(F.zeroifnull(F.sum(F.octet_length("code")))).first()[0]
            > MAX_AUTOMATON_BYTES
        ):
            return _with_tag_by_shards(rows, text, codes_df, output_col)
        ranked_codes = (
            codes_df.toArrow()
            .sort_by([("code_no", "ascending"), ("code", "ascending")])["code"]
            .to_pylist()
        )
    else:
        ranked_codes = normalize_station_codes(codes)
        if sum(len(code.encode()) for code in ranked_codes) > MAX_AUTOMATON_BYTES:
            codes_df = rows.sparkSession.createDataFrame(
                pa.table(
                    {"code_no": range(len(ranked_codes)), "code_text": ranked_codes}
                )
            )
            return with_station_tag(rows, text, codes_df, output_col)
    if len(ranked_codes) <= MAX_PATTERN_CODES:
        return rows.withColumn(
            output_col, extract_station_tag(F.col(text), ranked_codes)
        )
    return rows.withColumn(
        output_col, _tag_by_automaton(rows.sparkSession, F.col(text), ranked_codes)
    )
