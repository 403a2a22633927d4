"""Tests for boosted trees and the quality classifier, evaluated on held-out rows."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from settlebook.llm import queries
from settlebook.llm.boosting import fit_trees, sigmoid
from settlebook.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    quality_score,
)
from settlebook.llm.sampling import sample_labelled_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, labels, random_text
from tests.support.crosscheck import data_folder
from tests.support.rows import collect_sorted_tuples


def test_trees_learn_interaction_and_predictions_match_tree_traversal():
    samples = np.random.default_rng(1).normal(size=(3000, 3))
    targets = (samples[:, 0] > 0) != (samples[:, 1] > 0.5)
    model = fit_trees(samples[:2000], targets[:2000].astype(int), feature_share=1)
    assert np.mean((model.predict(samples[2000:]) > 0.5) == targets[2000:]) > 0.98

    def traverse_trees(sample):
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            yield leaves[node - len(features)]

    expected = [
        sigmoid(model.base + sum(traverse_trees(sample))) for sample in samples[:20]
    ]
    assert model.predict(samples[:20]) == pytest.approx(expected)


def test_document_statistics_match_hand_computed_values():
    statistics = compute_document_statistics(
        pa.array(["go go go NOW!!\ngo go go NOW!!", ""])
    )
    names = ("stuttered_words", "longest_stutter", "commonest_word", "shouted_words")
    assert [statistics[name][0] for name in names] == [4 / 8, 3, 6 / 8, 2 / 8]
    assert (statistics["repeated_lines"][0], statistics["exclamations"][0]) == (
        1 / 2,
        4 / 29,
    )
    assert not any(values[1] for values in statistics.values())


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = make_documents(spark, ["text"] * 400)
    labels_df = labels(spark, "quality", [1, 0, None, 7] * 100)
    sample = collect_sorted_tuples(
        sample_labelled_documents(docs_df, labels_df.union(labels_df), "quality", 50),
        "doc_id",
        "label",
    )
    assert len(set(sample)) == len(sample) == 50
    assert all(label == 1 - doc_id % 4 for doc_id, label in sample)


def test_detects_trailing_noise_and_scores_edge_case_texts(spark):
    rng = Random(2)

    def make_text(is_good):
        return random_text(rng, 300) + (
            "" if is_good else " $$$" * rng.randint(200, 400)
        )

    quality_labels = [n % 3 != 0 for n in range(90)]
    docs_df = make_documents(
        spark,
        [*map(make_text, quality_labels), *EDGE_CASE_TEXTS],
        label=["x"] * (90 + len(EDGE_CASE_TEXTS)),
    )
    model = fit_quality_model(
        docs_df, labels(spark, "quality", list(map(int, quality_labels[:60])))
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            docs_df.select("doc_id", quality_score(model))
        )
    ]
    assert [score > 0.5 for score in scores[60:90]] == quality_labels[60:]
    assert all(0 <= score <= 1 for score in scores) and scores[90] == scores[91]


@pytest.mark.parametrize(("marks", "low", "high"), [([], 0.5, 0.5), ([1, 1], 0.75, 1)])
def test_handles_no_labels_or_single_class(spark, marks, low, high):
    docs_df = make_documents(spark, ["a", "b", None])
    model = fit_quality_model(docs_df, labels(spark, "quality", marks))
    assert all(
        low <= score <= high
        for (score,) in docs_df.select(quality_score(model)).collect()
    )
    assert make_documents(spark, []).select(quality_score(model)).isEmpty()


def test_accuracy_on_held_out_documents(spark):
    data_dir = data_folder("sf0.01")
    report_df = queries.quality_scores(spark, data_dir)
    held_out_df = report_df.where("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pairs = collect_sorted_tuples(held_out_df, "predicted", "quality")
    assert (
        len(pairs) > 50
        and np.mean([predicted == label for predicted, label in pairs]) > 0.97
    )
