"""Tests for exact deduplication and its heavy-hitter handling."""

import hashlib
import re
from itertools import product

import pytest

from settlebook.llm import queries
from settlebook.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    find_heavy_hitters,
    text_digest,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    make_documents,
    get_physical_plan,
)
from tests.support.crosscheck import data_folder
from tests.support.rows import collect_sorted_tuples


def digest(text):
    return hashlib.sha256(
        re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()
    ).hexdigest()


def test_normalises_only_ascii_whitespace(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *map("".join, product(" \t\x0b\r\x1c\x85\xa0a", repeat=3)),
    ]
    digests = make_documents(spark, texts).select("doc_id", text_digest("text"))
    assert collect_sorted_tuples(digests) == list(enumerate(map(digest, texts)))


@pytest.mark.parametrize("counters", [2, 2000])
def test_deduplicates_hot_and_regular_keys_consistently(spark, as_if_large, counters):
    texts = [["hot  text", f"pair {n // 6}", f"single {n}"][n % 3] for n in range(600)]
    texts += [None, "", "hot\ntext", "Hot text", "hot text "]
    digests = list(map(digest, texts))
    docs = make_documents(spark, texts).repartition(5)
    assert collect_sorted_tuples(group_exact_duplicates(docs, counters=counters)) == [
        (
            n,
            digests.index(doc_digest),
            digests.count(doc_digest),
            digests.index(doc_digest) == n,
            doc_digest,
        )
        for n, doc_digest in enumerate(digests)
    ]
    assert collect_sorted_tuples(drop_exact_duplicates(docs, counters=counters)) == [
        (n, text) for n, text in enumerate(texts) if digests.index(digests[n]) == n
    ]


def test_finds_heavy_hitters_within_counter_limit(spark):
    digests = spark.range(0, 9000, 1, 7).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 = 1 THEN 'hot' ELSE string(id DIV 3) END AS text_sha256",
    )
    heavy_hitters = collect_sorted_tuples(find_heavy_hitters(digests, counters=4))
    assert ("hot", 1, 3000) in heavy_hitters and len(heavy_hitters) <= 4


def test_keeps_one_duplicate_row_and_preserves_conflicting_column_names(spark):
    extra_columns = {"keep_id": list("ppqrs"), "row": [1, 1, 2, 3, 4]}
    docs = make_documents(
        spark, ["a", "a", "a", "b", "a"], [5, 5, None, None, 6], **extra_columns
    )
    assert collect_sorted_tuples(drop_exact_duplicates(docs)) == [
        (5, "a", "p", 1),
        (None, "b", "r", 3),
    ]
    assert collect_sorted_tuples(group_exact_duplicates(docs), "doc_id", "kept") == [
        *[(5, True), (5, True), (6, False)],
        *[(None, False), (None, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        group_exact_duplicates(docs).isEmpty() and drop_exact_duplicates(docs).isEmpty()
    )


def test_report_matches_reference_sql_and_uses_no_python_udfs(spark, capsys):
    report = queries.exact_duplicates(spark, data_folder("sf0.01"))
    assert_agrees_with_sql(report, queries.EXACT_DUPLICATES_SQL, data_folder("sf0.01"))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report, capsys))
