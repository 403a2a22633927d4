"""Tests for winnowing and benchmark overlap, using a brute-force sliding-window reference."""

import re
from random import Random

import numpy as np
import pytest

from settlebook.llm import decontamination, queries
from settlebook.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    winnow,
)
from settlebook.llm.hashing import mix64
from settlebook.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    make_documents,
    words,
)
from tests.support.crosscheck import data_folder
from tests.support.rows import collect_sorted_tuples

BENCHMARK_ITEM = words(Random(0), 30)


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(texts, items):
    for doc_id, tokens in enumerate(map(split, texts)):
        hit_positions, matched_ids = set(), set()
        for item_id, item in enumerate(map(split, items)):
            size = min(len(item), 10)
            windows = [item[i : i + size] for i in range(len(item) - size + 1) if item]
            for start in (
                i for i in range(len(tokens)) if tokens[i : i + size] in windows
            ):
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
        yield doc_id, len(tokens), len(hit_positions), sorted(matched_ids)


def compute_overlap(spark, texts, items, **options):
    overlap_df = compute_benchmark_overlap(
        make_documents(spark, texts), make_benchmark(spark, items), **options
    )
    return collect_sorted_tuples(overlap_df, "doc_id", "n_words", "n_hit", "item_ids")


def test_winnowing_covers_every_window_at_expected_density():
    hashes = Ragged(mix64(np.arange(10_000, dtype=np.uint64)), np.array([0, 10_000]))
    _, starts, ends = winnow(hashes, window=10, gram=5)
    assert np.diff(starts).max() <= 6 and len(starts) == pytest.approx(
        10_000 * 2 / 7, rel=0.05
    )
    assert Ragged.of_ranges(starts, ends - starts - 9).values.tolist() == list(
        range(9_991)
    )


def test_match_requires_ten_consecutive_words(spark):
    texts = [
        " ".join(["x", *BENCHMARK_ITEM[3:12], "y"]),
        "x " + ", ".join(BENCHMARK_ITEM[3:13]).upper() + "!y",
        " ".join(
            [*BENCHMARK_ITEM[:12], "gap", *BENCHMARK_ITEM[20:], *BENCHMARK_ITEM[:10]]
        ),
    ]
    overlap_df = compute_benchmark_overlap(
        make_documents(spark, texts), make_benchmark(spark, [" ".join(BENCHMARK_ITEM)])
    )
    assert collect_sorted_tuples(overlap_df, "doc_id", "n_hit", "spans") == [
        (0, 0, []),
        (1, 10, [(1, 11)]),
        (2, 32, [(0, 12), (13, 33)]),
    ]


@pytest.mark.parametrize("gram", [1, 7, 12])
def test_matches_brute_force_for_repetitive_texts_and_varied_item_lengths(
    spark, as_if_large, gram
):
    rng = Random(gram)
    items = [" ".join(rng.choices("ab", k=n)) for n in (0, 5, 7, 8, 9, 10, 11, 25)]
    items += ["c", "d a", "a " * 40, None]
    letters = "ab" * 20 + "cd"
    texts = [" ".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(200)]
    texts += ["a " * 30, *items]
    assert compute_overlap(spark, texts, items, gram=gram) == list(
        brute_force_overlap(texts, items)
    )


def test_saturated_bitmap_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BITMAP_CELLS", 1)
    texts = [*EDGE_CASE_TEXTS, " ".join(BENCHMARK_ITEM[5:])]
    items = [" ".join(BENCHMARK_ITEM), "😀 İß", "long " * 10]
    assert compute_overlap(spark, texts, items) == list(
        brute_force_overlap(texts, items)
    )


def test_shared_phrase_is_matched_once_and_reports_all_item_ids(spark, monkeypatch):
    match_counts = []
    original_quoted = decontamination._quoted

    def record_match_count(*args):
        match_counts.append(original_quoted(*args).count())
        return original_quoted(*args)

    monkeypatch.setattr(decontamination, "_quoted", record_match_count)
    items = [" ".join([*BENCHMARK_ITEM[:12], f"answer{n}"]) for n in range(500)]
    texts = [
        " ".join([*BENCHMARK_ITEM[: 9 if n % 2 else 12], f"other{n}"])
        for n in range(200)
    ]
    assert compute_overlap(spark, texts, items) == [
        (n, 10, 0, []) if n % 2 else (n, 13, 12, list(range(500))) for n in range(200)
    ]
    assert match_counts == [100 * 3]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    leaked_text = " ".join(BENCHMARK_ITEM)
    docs = make_documents(
        spark,
        [leaked_text, leaked_text, "clean", leaked_text, None],
        [1, 1, 1, None, None],
        key=[0] * 5,
    )
    items = make_benchmark(spark, [leaked_text] * 3, [4, 4, None])
    assert collect_sorted_tuples(
        compute_benchmark_overlap(docs, items), "doc_id", "n_hit", "item_ids"
    ) == [
        *[(1, 0, []), (1, 30, [4]), (1, 30, [4])],
        *[(None, 0, []), (None, 30, [4])],
    ]
    assert collect_sorted_tuples(drop_contaminated(docs, items)) == [
        (1, "clean", 0),
        (None, None, 0),
    ]


def test_empty_tables(spark):
    assert compute_overlap(spark, ["some words"], []) == [(0, 2, 0, [])]
    assert compute_overlap(spark, [], ["some words"]) == []


def test_report_matches_reference_sql(spark):
    report = queries.contamination(spark, data_folder("sf0.01"))
    assert_agrees_with_sql(report, queries.CONTAMINATION_SQL, data_folder("sf0.01"))
