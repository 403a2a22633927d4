"""Tests for maximal segments against brute force, and toxic passage detection on held-out texts."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from settlebook.llm import queries
from settlebook.llm.ragged import Ragged, lengths_to_offsets
from settlebook.llm.segments import ExtremeValues, find_maximal_segments
from settlebook.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, labels, words
from tests.support.crosscheck import data_folder
from tests.support.rows import collect_sorted_tuples

VOCABULARY = words(Random(0), 300)
# Synthetic placeholders for real insults.
INSULTS = ["zorku", "zorkish", "zorkling", "yuxx"]


def reference_maximal_segments(scores, low, high):
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    spans = combinations(range(low, high + 1), 2)
    score, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if score <= 0:
        return []
    return [
        *reference_maximal_segments(scores, low, start),
        [start, end, score],
        *reference_maximal_segments(scores, end, high),
    ]


def test_maximal_segments_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(rng.integers(0, 25, 600))
    scores = rng.integers(-5, 5, offsets[-1])
    actual = [
        row.tolist() for row in find_maximal_segments(Ragged(scores, offsets)).rows()
    ]
    assert actual == [
        reference_maximal_segments(scores.tolist(), *span)
        for span in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("length", [200, 2000])
def test_segment_p_values_are_calibrated_on_noise(length):
    rng = np.random.default_rng(length)

    def simulate_segment_scores(num_rows, row_length):
        scores = np.round(rng.normal(-500, 1000, num_rows * row_length)).astype(int)
        segments = find_maximal_segments(
            Ragged(scores, row_length * np.arange(num_rows + 1))
        )
        return segments.with_values(segments.values[:, 2] / 1000)

    distribution = ExtremeValues.fit(
        simulate_segment_scores(400, 500).values, 400 * 500, floor=2.5
    )
    max_scores = simulate_segment_scores(500, length).reduce(np.maximum)
    assert (
        0.05 < np.mean(np.exp(-distribution.surprise(max_scores, length)) < 0.1) < 0.16
    )


def random_clean_text(rng, num_words):
    return " ".join(rng.choices(VOCABULARY, k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(2)
    toxic_labels = [int(n % 5 == 0) for n in range(400)]
    texts = [
        " ".join(
            [
                random_clean_text(rng, 40),
                *rng.choices(INSULTS, k=3 * label),
                random_clean_text(rng, 40),
            ]
        )
        for label in toxic_labels
    ]
    # A heavily duplicated toxic text must not cause its benign words to be scored as toxic.
    duplicates = [f"harmless rarity {INSULTS[0]} {INSULTS[1]}"] * 50
    docs_df = make_documents(spark, [*texts, *duplicates, None], fold=["clash"] * 451)
    return fit_toxicity_model(
        docs_df, labels(spark, "toxic", [*toxic_labels, *[1] * 50, None])
    )


def predict_toxicity(spark, model, texts):
    scored_df = make_documents(spark, texts).select(
        "doc_id", score_toxicity(model).alias("found")
    )
    return [row.found for row in scored_df.orderBy("doc_id").collect()]


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = Random(3)
    passages = ["Zorkesque, YUXX zorku", "yuxx yuxx zorkish"]
    text = "é😀 " + " ".join(
        f"{random_clean_text(rng, 30_000)} {passage}" for passage in passages
    )
    toxic, benign = predict_toxicity(
        spark, model, [text, f"harmless rarity {random_clean_text(rng, 60_000)}"]
    )
    assert [text[span.start : span.end] for span in toxic.passages] == passages
    assert toxic.score > 0.5 and benign.score < 0.05 and benign.passages == []


def test_edge_case_texts_are_not_toxic(spark, model):
    assert all(
        0 <= prediction.score < 0.05
        for prediction in predict_toxicity(spark, model, EDGE_CASE_TEXTS)
    )
    assert predict_toxicity(spark, model, []) == []


def test_returns_neutral_score_without_labels(spark):
    untrained_model = fit_toxicity_model(
        make_documents(spark, ["a b"]), labels(spark, "toxic", [])
    )
    assert [
        prediction.score
        for prediction in predict_toxicity(spark, untrained_model, ["a b", None])
    ] == [0.5, 0.5]


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = data_folder("sf0.01")
    report_df = queries.toxicity_scores(spark, data_dir)
    held_out_df = report_df.where("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pairs = collect_sorted_tuples(held_out_df, "predicted", "toxic")
    assert np.mean([predicted for predicted, toxic in pairs if toxic]) > 0.85
    assert np.mean([predicted for predicted, toxic in pairs if not toxic]) < 0.05
