"""Tests for CRF inference against brute-force enumeration, and language detection on held-out texts."""

import tracemalloc
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from settlebook.llm import crf, queries
from settlebook.llm.crf import forward_backward, label_sequences
from settlebook.llm.language import fit_language_model, detect_language
from settlebook.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.corpus import make_documents, random_text, words
from tests.support.crosscheck import data_folder
from tests.support.rows import collect_sorted_tuples

# Three synthetic languages, the first two of which share some letters.
ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "абвгдеж"}


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(np.array([2, 0, 5, 1, 4, 5, 0]))
    scores = Ragged(3 * rng.normal(size=(offsets[-1], 3)), offsets)
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((offsets[-1], 3))
    expected_counts = np.zeros((3, 3))
    for start, row in zip(offsets, scores.rows()):
        paths = [np.array(path, int) for path in product(range(3), repeat=len(row))]
        steps = np.arange(len(row))
        weights = np.exp(
            [row[steps, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[start + steps, path] += probability
            np.add.at(expected_counts, (path[:-1], path[1:]), probability)
    posteriors, transition_counts = forward_backward(scores, transitions)
    assert posteriors == pytest.approx(
        marginals
    ) and transition_counts == pytest.approx(expected_counts)


@pytest.mark.parametrize("block", [1, 7, 1000])
@pytest.mark.parametrize("stickiness", [0, 25], ids=["forgetful", "never forgets"])
@pytest.mark.parametrize("per_pass", [60, 10_000])
def test_block_size_does_not_affect_labels_or_mean_posteriors(
    monkeypatch, block, stickiness, per_pass
):
    monkeypatch.setattr(crf, "POSTERIORS_PER_PASS", per_pass)
    rng = np.random.default_rng(block)
    offsets = lengths_to_offsets(np.array([0, 150, 1, 7, 8, 0, 64]))
    scores = Ragged(rng.normal(size=(offsets[-1], 3)), offsets)
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    expected, _ = forward_backward(scores, transitions)
    symbols = scores.with_values(np.arange(offsets[-1]))
    predicted_labels, mean_posteriors = label_sequences(
        symbols, scores.values, transitions, block
    )
    assert predicted_labels.tolist() == expected.argmax(axis=1).tolist()
    for mean_posterior, row in zip(
        mean_posteriors, scores.with_values(expected).rows(), strict=True
    ):
        assert mean_posterior == pytest.approx(
            row.sum(axis=0) / max(len(row), 1), abs=1e-9
        )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(2)
    langs = ["aa"] * 400 + ["bb", "cc"] * 30
    texts = [random_text(rng, 40, ALPHABETS[lang]) for lang in langs]
    docs = make_documents(
        spark, [*texts, None, "abc"], lang=[*langs, "xx", None], count=[0] * 462
    )
    return fit_language_model(docs.union(docs), max_documents=200, steps=60)


def predict_languages(spark, model, texts):
    predictions = make_documents(spark, texts).select(
        "doc_id", detect_language(model).alias("found")
    )
    return [row.found for row in predictions.orderBy("doc_id").collect()]


def test_model_learns_rare_languages_and_favours_self_transitions(model):
    transitions = model.chain.transitions
    assert model.languages == ["aa", "bb", "cc"]
    assert transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_labels_code_switched_spans_and_resolves_ambiguous_words_from_context(
    spark, model
):
    parts = ["Abcd dcba efg bacd cab", "hijk kjih efg jhik khj ikh jjk", "где, жаба"]
    text = "12 😀 " + " - ".join(parts) + "!"
    (prediction,) = predict_languages(spark, model, [text])
    assert [
        (text[span.start : span.end], span.lang) for span in prediction.spans
    ] == list(zip(parts, ALPHABETS))
    assert (prediction.lang, prediction.score) == (
        "bb",
        pytest.approx(7 / 14, abs=0.05),
    )


def test_long_text_is_classified_without_truncation(spark, model):
    rng = Random(3)
    text = f"{random_text(rng, 10_000, ALPHABETS['aa'])} {random_text(rng, 30_000, ALPHABETS['cc'])}"
    (prediction,) = predict_languages(spark, model, [text])
    assert (prediction.lang, prediction.score) == ("cc", pytest.approx(0.75, abs=0.01))


def test_identifies_many_languages_with_bounded_memory(spark):
    rng = Random(4)
    vocabularies = {f"l{n}": words(rng, 50) for n in range(60)}
    langs = list(vocabularies) * 25
    texts = [" ".join(rng.choices(vocabularies[lang], k=200)) for lang in langs]
    large_model = fit_language_model(
        make_documents(spark, texts[:300], lang=langs[:300]), steps=10
    )
    tracemalloc.start()
    try:
        predictions = large_model.identify(
            pa.array([*texts[300:], f"{texts[-1]} " * 600])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert predictions.field("lang").to_pylist() == [*langs[300:], langs[-1]]
    assert peak_bytes < 250 * 2**20


def test_rejects_model_too_large_to_ship_to_executors(spark):
    docs = spark.range(600).selectExpr("'abc' AS text", "string(id) AS lang")
    with pytest.raises(ValueError, match="600 languages"):
        fit_language_model(docs, steps=0)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " ", "12 + 3", "😀", "\u0301"]
    assert predict_languages(spark, model, texts) == [("und", 0, [])] * len(texts)
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("aa", ("aa", 1))])
def test_handles_zero_or_one_training_language(spark, lang, expected):
    small_model = fit_language_model(
        make_documents(spark, ["abc"], lang=pa.array([lang], pa.string()))
    )
    assert predict_languages(spark, small_model, ["xyz"])[0][:2] == expected


def test_accuracy_on_held_out_documents(spark):
    data_dir = data_folder("sf0.01")
    report = queries.document_languages(spark, data_dir).where("held_out")
    labelled_df = report.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [a == b for a, b in collect_sorted_tuples(labelled_df, "lang", "lang_pred")]
        )
        > 0.98
    )
