"""Word-level language identification with a linear-chain conditional random field (CRF).

Only document-level labels are available, so the CRF learns language transitions from synthetic
sequences built by concatenating excerpts of different documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from settlebook.llm.batches import map_texts, struct_array
from settlebook.llm.crf import LinearChainCRF, fit_crf, label_sequences
from settlebook.llm.hashing import ngram_hashes, mix64, hash_strings
from settlebook.llm.ragged import Ragged
from settlebook.llm.words import (
    Words,
    to_code_points,
    split_unicode_words,
    split_on_whitespace,
)
from settlebook.sources.scratch import materialize

UNDETERMINED = "und"

_NUM_FEATURES = 2**18
# Sizes include the start-of-word and end-of-word markers.
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (4, 5)
_LEXICON_WORDS = 200
_SPANS_PER_SEQUENCE = 3
_SEQUENCES_PER_STEP = 96

_RESULT_SCHEMA = """struct<lang: string, score: double,
    spans: array<struct<start: long, end: long, lang: string>>>"""


def _extract_word_features(
    vocabulary: pa.StringArray, lexicons: list[np.ndarray]
) -> Ragged:
    """Return feature indices for each word: n-grams, affixes, identity and lexicon membership."""
    code_points = to_code_points(pc.binary_join_element_wise("^", vocabulary, "$", ""))
    char_hashes = code_points.with_values(mix64(code_points.values.astype(np.uint64)))
    word_hashes = hash_strings(vocabulary)
    lexicon_membership = np.zeros_like(word_hashes)
    for lexicon in lexicons:
        lexicon_membership = mix64(
            lexicon_membership + pd.Index(word_hashes).isin(lexicon)
        )
    feature_cols = [word_hashes, lexicon_membership]
    for size in _AFFIX_SIZES:
        ngrams = ngram_hashes(char_hashes, size)
        feature_cols += [
            ngrams.values[ngrams.bounds[:-1]],
            ngrams.values[ngrams.bounds[1:] - 1],
        ]
    word_features = Ragged(
        np.column_stack(feature_cols).ravel(),
        len(feature_cols) * np.arange(len(char_hashes) + 1),
    )
    hashes = reduce(
        Ragged.beside,
        (ngram_hashes(char_hashes, size) for size in _NGRAM_SIZES),
        word_features,
    )
    return hashes.with_values((hashes.values & (_NUM_FEATURES - 1)).view(np.int64))


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, hashes of each language's most frequent words, and the trained CRF."""

    languages: list[str]
    lexicons: list[np.ndarray]
    chain: LinearChainCRF

    def identify(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's dominant language, its share of the words, and all language spans."""
        has_letter = pc.match_substring_regex(texts, r"\pL")
        words, starts, ends = split_unicode_words(pc.if_else(has_letter, texts, ""))
        potentials = self.chain.potentials(
            _extract_word_features(words.vocabulary, self.lexicons)
        )
        best_labels, lang_scores = label_sequences(
            words.codes, potentials, self.chain.transitions
        )

        n_words = words.codes.lengths
        lang_names = pa.array([*self.languages, UNDETERMINED])
        labels = words.codes.with_values(best_labels)
        is_span_start = labels.run_starts()
        span_labels = labels.where(is_span_start)
        spans = struct_array(
            start=starts[is_span_start],
            end=ends[np.roll(is_span_start, -1)],
            lang=lang_names.take(span_labels.values),
        )
        return struct_array(
            lang=lang_names.take(
                np.where(n_words > 0, lang_scores.argmax(axis=1), len(self.languages))
            ),
            score=lang_scores.max(axis=1).round(9),
            spans=span_labels.to_lists(spans),
        )


def detect_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct column with the text's dominant `lang`, its `score` and language `spans`.

    The score is the expected fraction of words in that language; ties are broken alphabetically.
    A span is a run of words in one language, with start and end offsets in code points. The result
    is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    As a column expression, this needs no shuffle and preserves all rows and other columns.
    """
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_SCHEMA)
    return map_texts(model.identify, _RESULT_SCHEMA, text)


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 16_000,
    max_languages: int = 256,
    excerpt_words: int = 48,
    steps: int = 200,
) -> LanguageModel:
    """Train on `text` and `lang` from at most `max_documents`, with an equal quota per language.

    Each document contributes up to `excerpt_words` words from a hash-based offset, and duplicates
    count once. Rows with a null lang or no words are ignored. The model is sent to every task and
    takes 1 MB per language, so ValueError is raised if the number of languages exceeds
    `max_languages`. It is also raised if that number exceeds `max_documents`.
    """
    sample = _sample_excerpts(
        docs.where(isnotnull("lang")), max_documents, max_languages, excerpt_words
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    excerpts = split_on_whitespace(pa.array(sample["excerpt"].to_numpy(), pa.string()))
    hashes = excerpts.hashes().values
    word_labels = labels[excerpts.codes.owners]
    lexicons = [
        _most_frequent_hashes(hashes[word_labels == label])
        for label in range(len(languages))
    ]
    features = _extract_word_features(excerpts.vocabulary, lexicons)
    batches = _generate_code_switched_batches(
        excerpts, labels, features, steps if len(languages) > 1 else 0
    )
    crf = fit_crf(batches, len(languages), _NUM_FEATURES)
    return LanguageModel(languages.tolist(), lexicons, crf)


def _sample_excerpts(
    labelled_docs: DataFrame, max_documents: int, max_languages: int, excerpt_words: int
) -> pa.Table:
    lang_counts = materialize(labelled_docs.groupBy("lang").count())
    n_languages = lang_counts.count()
    if n_languages > min(max_languages, max_documents):
        raise ValueError(
            f"{n_languages} languages exceed max_languages or max_documents"
        )
    docs_per_language = max_documents // max(n_languages, 1)
    excerpt = map_texts(lambda texts: _extract_excerpts(texts, excerpt_words), "string")
    window_spec = Window.partitionBy("lang").orderBy("draw", "excerpt")
    return (
        labelled_docs.select("text", "lang")
        .join(broadcast(lang_counts), "lang")
        .withColumn("draw", pmod(xxhash64("text"), "count"))
        .where(col("draw") < docs_per_language)
        .select("lang", "draw", excerpt.alias("excerpt"))
        .where(col("excerpt") != "")
        .distinct()
        .withColumn("place", row_number().over(window_spec))
        .where(col("place") <= docs_per_language)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


def _extract_excerpts(texts: pa.StringArray, max_words: int) -> pa.Array:
    words = split_unicode_words(texts)[0]
    lengths = np.minimum(words.codes.lengths, max_words)
    text_hashes = (hash_strings(texts) >> 1).view(np.int64)
    starts = words.codes.bounds[:-1] + text_hashes % (words.codes.lengths - lengths + 1)
    return words.phrases(starts, starts + lengths)


def _most_frequent_hashes(hashes: np.ndarray) -> np.ndarray:
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return unique_hashes[top_indices[counts[top_indices] > 1]]


def _generate_code_switched_batches(
    excerpts: Words, labels: np.ndarray, features: Ragged, steps: int
) -> Iterator[tuple[Ragged, Ragged]]:
    """Yield batches of code-switched sequences built from random spans of random excerpts."""
    rng = np.random.default_rng(0)
    for _ in range(steps):
        excerpt_ids = rng.integers(
            len(labels), size=_SEQUENCES_PER_STEP * _SPANS_PER_SEQUENCE
        )
        excerpt_lengths = excerpts.codes.lengths[excerpt_ids]
        lengths = rng.integers(1, excerpt_lengths + 1)
        starts = excerpts.codes.bounds[excerpt_ids] + rng.integers(
            excerpt_lengths - lengths + 1
        )
        spans = Ragged.of_ranges(starts, lengths)
        yield (
            features.take(excerpts.codes.values[spans.values]),
            Ragged(
                np.repeat(labels[excerpt_ids], lengths),
                spans.bounds[::_SPANS_PER_SEQUENCE],
            ),
        )
