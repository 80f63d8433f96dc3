"""Tests that regex, automaton and sharded tagging match a linear search over the codes."""

import random

import pyarrow as pa
import pytest

from alertlake.operators import code_search, tagging
from alertlake.queries import inbox
from tests.brute_force import trim_whitespace
from tests.support import (
    assert_same_rows,
    collect_tuples,
    session_options,
    make_sighting,
    write_tables,
)

EDGE_CASE_CODES = [
    None,
    " ",
    " zbbb\t",
    "ZGGG",
    "GGZ",
    "ZG",
    "ZBBB",
    "a.c",
    "站台",
    "é😀",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "hello ZGGGZHHH",
    "zggg then ZbBB",
    "ZGGZ",
    "zg",
    "abc",
    "A.C",
    "在站台上",
    "É😀",
]
EDGE_CASE_TEXTS += ["x" * 50_000 + "ggz"]


def reference_tags(texts, codes):
    normalized_codes = [
        trim_whitespace(code).upper() for code in codes if trim_whitespace(code)
    ]
    return [
        (
            text,
            next(filter((text or "").upper().__contains__, normalized_codes), "none"),
        )
        for text in texts
    ]


@pytest.fixture(scope="module")
def many():
    """Return 200,000 synthetic codes, and texts that contain zero, one or several of them."""
    rng = random.Random(7)
    codes = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(5, 8)))
        for _ in range(200_000)
    ]
    return codes, [
        "-".join([*rng.sample(codes, i % 4), "ponmlk"[: i % 7]]) for i in range(200)
    ]


@pytest.mark.parametrize("limit", [None, "MAX_PATTERN_CODES", "MAX_AUTOMATON_BYTES"])
@pytest.mark.parametrize("as_table", [False, True])
def test_edge_case_codes_and_texts_match_reference(spark, monkeypatch, limit, as_table):
    if limit:
        monkeypatch.setattr(tagging, limit, 0)
    texts = [*EDGE_CASE_TEXTS, *["hot zg"] * 20]
    codes_df = spark.createDataFrame(
        pa.table({"code_no": range(len(EDGE_CASE_CODES)), "code_text": EDGE_CASE_CODES})
    )
    texts_df = spark.createDataFrame(pa.table({"text": texts}))
    tagged_df = tagging.with_station_tag(
        texts_df, "text", codes_df if as_table else EDGE_CASE_CODES, "tag"
    )
    assert_same_rows(collect_tuples(tagged_df), reference_tags(texts, EDGE_CASE_CODES))


@pytest.mark.parametrize("max_automaton_bytes", [tagging.MAX_AUTOMATON_BYTES, 1000])
def test_tag_stations_handles_table_of_200_000_codes(
    spark, tmp_path, monkeypatch, many, max_automaton_bytes
):
    codes, texts = many
    monkeypatch.setattr(tagging, "MAX_AUTOMATON_BYTES", max_automaton_bytes)
    files = [make_sighting(text, f'{{"detail": "{text}"}}') for text in set(texts)]
    code_rows = [{"code_no": i, "code_text": code} for i, code in enumerate(codes)]
    tagged_df = inbox.tag_stations(
        spark,
        write_tables(tmp_path, {"alert_files": files, "tag_codes": code_rows[::-1]}),
    )
    assert_same_rows(
        collect_tuples(tagged_df.select("source_path", "cccc")),
        reference_tags(set(texts), codes),
    )


def tag_in_shards(spark, monkeypatch, texts, codes):
    monkeypatch.setattr(tagging, "MAX_AUTOMATON_BYTES", 0)
    return tagging.with_station_tag(
        spark.createDataFrame(pa.table({"text": texts})), "text", codes, "tag"
    )


def total_shuffle_bytes(plan):
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        total_shuffle_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_shuffle_size_stays_bounded_with_many_code_lengths(spark, monkeypatch):
    rng = random.Random(3)
    codes = [
        "".join(rng.choices("abcdefghijklmnop", k=length))
        for length in range(300, 20, -1)
    ]
    texts = [
        f"{rng.choice(codes)[1:]} {code} {rng.choice(codes)[:-1]}"
        for code in codes[::14]
    ]
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        tagged_df = tag_in_shards(spark, monkeypatch, texts, codes)
        assert_same_rows(tagged_df.collect(), reference_tags(texts, codes))
    assert (
        0
        < total_shuffle_bytes(tagged_df._jdf.queryExecution().executedPlan())
        < 10 * len("".join(texts + codes))
    )


def test_splitting_shards_into_many_searches_preserves_matches(spark, monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aé😀", k=rng.randrange(150))) for _ in range(150)] + [
        "a" * 500
    ]
    codes = [text[rng.randrange(40) :][: rng.randrange(1, 100)] for text in texts[::2]]
    codes = sorted(
        codes + ["a" * length for length in range(64, 90)], key=len, reverse=True
    )
    monkeypatch.setattr(code_search, "SEARCH_CODE_BYTES", 600)
    monkeypatch.setattr(code_search, "SEARCH_PASSAGE_BYTES", 3000)
    assert_same_rows(
        collect_tuples(tag_in_shards(spark, monkeypatch, texts, codes)),
        reference_tags(texts, codes),
    )
