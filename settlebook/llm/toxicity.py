"""Detect toxic passages as maximal-scoring segments of per-word log-odds.

Unlike averaging, this does not dilute a few insults in a long document. Each passage's
significance is adjusted for document length, so long clean documents do not get inflated scores.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    substring,
    try_divide,
    when,
)

from settlebook.llm.batches import map_texts, struct_array
from settlebook.llm.boosting import sigmoid
from settlebook.llm.hashing import ngram_hashes
from settlebook.llm.ragged import Ragged, lengths_to_offsets
from settlebook.llm.sampling import sample_labelled_documents
from settlebook.llm.segments import ExtremeValues, find_maximal_segments
from settlebook.llm.words import Words, split_unicode_words
from settlebook.sources.scratch import scratch_tables

# Terms are prefixes of a word plus a trailing space, so these lengths cover stems and whole words.
_TERM_LENGTHS = (3, 4, 5, 6, 7, 8, 10, 32)
# Dirichlet prior: document pseudo-count per term, split in proportion to class size.
_PRIOR_DOCUMENTS = 1.0
# Minimum log-odds and log-likelihood ratio for a term to be included in the lexicon.
_MIN_LOG_ODDS = 2.5
_MIN_EVIDENCE = 6.0
_FOLDS = 5
# Log-odds are quantised to integer multiples of this unit so that sums are exact.
_SCORE_UNIT = 1e-4

_RESULT_SCHEMA = (
    "struct<score: double,"
    " passages: array<struct<start: long, end: long, log_odds: double, p_value: double>>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Toxic-vs-clean log-odds of discriminative terms, with `other` for out-of-vocabulary words."""

    terms: pa.StringArray
    log_odds: np.ndarray
    other: float

    def segments(self, words: Words) -> Ragged:
        """Find the maximal segments of each text, scoring each word by its highest-scoring term."""
        weights = np.round(np.append(self.log_odds, self.other) / _SCORE_UNIT).astype(
            np.int64
        )
        padded_words = pc.binary_join_element_wise(words.vocabulary, "", " ")
        scores = np.full(len(padded_words), weights[-1])
        for length in _TERM_LENGTHS:
            term_indices = pc.index_in(
                pc.utf8_slice_codeunits(padded_words, 0, length), self.terms
            )
            scores = np.maximum(scores, weights[term_indices.fill_null(-1).to_numpy()])
        return find_maximal_segments(words.look_up(scores))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores in clean text, and calibration weights."""

    lexicon: Lexicon
    chance: ExtremeValues
    calibration: np.ndarray

    def assess(self, texts: pa.StringArray, significance: float) -> pa.StructArray:
        """Return the toxicity score and statistically significant passages of each text."""
        words, starts, ends = split_unicode_words(texts)
        segments = self.lexicon.segments(words)
        start_idx, end_idx, quantized_scores = segments.values.T
        surprisal = self.chance.surprise(
            quantized_scores * _SCORE_UNIT, words.codes.lengths[segments.owners]
        )
        passages = struct_array(
            start=starts[start_idx],
            end=ends[end_idx - 1],
            log_odds=quantized_scores * _SCORE_UNIT,
            p_value=np.exp(-surprisal),
        )
        is_significant = surprisal >= -math.log(significance)
        return struct_array(
            score=sigmoid(
                _build_evidence_features(segments.with_values(surprisal))
                @ self.calibration
            ).round(9),
            passages=segments.where(is_significant).to_lists(
                passages.filter(is_significant)
            ),
        )


def _build_evidence_features(surprisal: Ragged) -> np.ndarray:
    """Build per-text calibration features: an intercept and log-scaled total segment surprisal."""
    return np.column_stack([np.ones(len(surprisal)), np.log1p(surprisal.reduce() / 10)])


def score_toxicity(
    model: ToxicityModel, text: Column | str = "text", *, significance: float = 0.01
) -> Column:
    """Return a struct of `score` (the probability that a document is toxic) and `passages`.

    Each passage has start and end offsets in code points, log_odds, and a p_value of at most
    `significance`. The p_value is the probability that a clean text of the same length contains a
    passage scoring at least as high. Null text or text with no words has no passages and scores
    the same as text with no lexicon matches.

    This column expression requires no shuffle and preserves all rows and other columns.
    """
    return map_texts(
        lambda texts: model.assess(texts, significance), _RESULT_SCHEMA, text
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_documents: int = 50_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Train a model of at most `max_terms` terms on up to `max_documents` documents labelled 0 or 1.

    Exact duplicates and most near-duplicates are removed so that their neutral words are not
    learned as toxic. The extreme-value distribution and calibration are fitted on out-of-fold
    segments. Null labels are ignored. With no labels, the model always predicts 0.5.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        sample = materialize(
            sample_labelled_documents(docs, labels, label, max_documents)
            .withColumn("family", map_texts(_phrase_minhash, "long"))
            .groupBy("family", "label")
            .agg(F.min("text").alias("text"))
            .select(
                pmod("family", lit(_FOLDS)).cast("int").alias("fold"), "label", "text"
            )
        )
        *fold_lexicons, full_lexicon = _build_fold_lexicons(
            materialize(_count_document_frequencies(sample)), max_terms
        )
        cv_results = _cross_validate(sample, fold_lexicons)

    is_toxic = cv_results["label"].to_numpy() == 1
    lengths = cv_results["n_words"].to_numpy()
    scores = Ragged(
        pc.list_flatten(cv_results["scores"]).to_numpy(),
        lengths_to_offsets(pc.list_value_length(cv_results["scores"]).to_numpy()),
    )
    clean_scores = scores.values[~is_toxic[scores.owners]]
    null_dist = ExtremeValues.fit(clean_scores, lengths[~is_toxic].sum(), _MIN_LOG_ODDS)
    surprisal = scores.with_values(
        null_dist.surprise(scores.values, lengths[scores.owners])
    )
    return ToxicityModel(
        full_lexicon,
        null_dist,
        _fit_logistic(_build_evidence_features(surprisal), is_toxic),
    )


def _phrase_minhash(texts: pa.StringArray) -> pa.Array:
    """Compute one MinHash of each text's word 4-grams.

    Near-duplicates collide with probability approximately equal to their Jaccard similarity.
    """
    shingles = ngram_hashes(split_unicode_words(texts)[0].hashes(), 4)
    return pa.array(shingles.reduce(np.minimum).view(np.int64))


def _distinct_words(texts: pa.StringArray) -> pa.Array:
    words = split_unicode_words(texts)[0]
    distinct_codes = words.codes.distinct()
    return distinct_codes.to_lists(words.vocabulary.take(distinct_codes.values))


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the clean and toxic documents containing each word.

    Columns `clean_<f>` and `toxic_<f>` exclude fold f; the last pair covers all folds.
    """
    counts = (
        count_if((col("label") == value) & (col("fold") != fold)).alias(
            f"{name}_{fold}"
        )
        for fold in range(_FOLDS + 1)
        for value, name in enumerate(("clean", "toxic"))
    )
    word = explode(map_texts(_distinct_words, "array<string>")).alias("word")
    return sample.select("fold", "label", word).groupBy("word").agg(*counts)


def _build_fold_lexicons(word_counts: DataFrame, max_terms: int) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""
    sums = [F.sum(name).alias(name) for name in word_counts.columns[1:]]
    totals = {
        name: (n or 0) + 1
        for name, n in word_counts.agg(*sums).first().asDict().items()
    }
    padded_word = concat("word", lit(" "))
    terms = array_distinct(
        array(*(substring(padded_word, 1, n) for n in _TERM_LENGTHS))
    )
    log_odds = {
        f"log_odds_{fold}": _log_odds(fold, totals) for fold in range(_FOLDS + 1)
    }
    term_stats = (
        word_counts.withColumn("term", explode(terms))
        .groupBy("term")
        .agg(*sums)
        .withColumns(log_odds)
        .dropna(how="all", subset=list(log_odds))
        .orderBy(desc(f"toxic_{_FOLDS}"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return [_build_lexicon(term_stats, fold, totals) for fold in range(_FOLDS + 1)]


def _log_odds(fold: int, totals: dict[str, int]) -> Column:
    """Return a term's posterior log-odds, or null if it fails _MIN_LOG_ODDS or _MIN_EVIDENCE."""
    count_cols = f"toxic_{fold}", f"clean_{fold}"
    priors = {
        name: totals[name] / sum(map(totals.get, count_cols)) for name in count_cols
    }
    toxic, clean = (col(name) / priors[name] + _PRIOR_DOCUMENTS for name in count_cols)
    term_count = col(count_cols[0]) + col(count_cols[1])
    log_likelihood_ratio = sum(
        coalesce(col(name) * log(try_divide(name, term_count * priors[name])), lit(0))
        for name in count_cols
    )
    log_odds = log(toxic / clean)
    return when(
        (log_odds >= _MIN_LOG_ODDS) & (log_likelihood_ratio >= _MIN_EVIDENCE), log_odds
    )


def _build_lexicon(term_stats: pa.Table, fold: int, totals: dict[str, int]) -> Lexicon:
    """Build a fold's lexicon, scoring out-of-vocabulary words by the remaining probability mass.

    Only stems are subtracted from that mass, since their counts already include longer terms.
    """
    fold_stats = term_stats.filter(pc.is_valid(term_stats[f"log_odds_{fold}"]))
    terms = fold_stats["term"].to_pylist()
    vocab = set(terms)
    is_stem = np.array(
        [
            not any(term[:n] in vocab for n in _TERM_LENGTHS if n < len(term))
            for term in terms
        ],
        bool,
    )
    toxic_oov_mass, clean_oov_mass = (
        1 - fold_stats[name].to_numpy()[is_stem].sum() / totals[name]
        for name in (f"toxic_{fold}", f"clean_{fold}")
    )
    oov_log_odds = min(math.log(toxic_oov_mass / clean_oov_mass), -_SCORE_UNIT)
    return Lexicon(
        pa.array(terms, pa.string()),
        fold_stats[f"log_odds_{fold}"].to_numpy(),
        oov_log_odds,
    )


def _cross_validate(sample: DataFrame, fold_lexicons: list[Lexicon]) -> pa.Table:
    """Return the label, n_words and out-of-fold segment scores of each document."""

    def score_batch(texts: pa.StringArray) -> pa.Array:
        words = split_unicode_words(texts)[0]
        fold_segments = [lexicon.segments(words).rows() for lexicon in fold_lexicons]
        scores = [
            [segments[:, 2] * _SCORE_UNIT for segments in by_fold]
            for by_fold in zip(*fold_segments)
        ]
        scores_array = pa.array(scores, pa.list_(pa.list_(pa.float64())))
        return struct_array(n_words=words.codes.lengths, scores=scores_array)

    result = map_texts(
        score_batch, "struct<n_words: long, scores: array<array<double>>>"
    )
    return (
        sample.withColumn("trial", result)
        .select(
            "label", "trial.n_words", col("trial.scores")[col("fold")].alias("scores")
        )
        .toArrow()
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.01
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(1000):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - penalty * weights
        )
        weights += step / (1 + np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            return weights
    raise ArithmeticError("the calibration of toxicity scores did not converge")
