"""Quality classification using gradient-boosted trees on document-level features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from settlebook.llm.batches import map_texts
from settlebook.llm.boosting import BoostedTrees, fit_trees
from settlebook.llm.hashing import ngram_hashes
from settlebook.llm.ragged import Ragged
from settlebook.llm.sampling import sample_labelled_documents
from settlebook.llm.words import Words, to_utf8_bytes, split_on_whitespace

# Each character class and word pattern defines a feature: the fraction of matching bytes or words.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>",
    "separators": "|/\\-_=",
    "symbols": "#$%&*+@^`~",
}
_WORD_PATTERNS = {
    "plain_words": r"^\pL[\pL\pM]*[.,;:!?]?$",
    "short_words": r"^\pL{1,3}\PL?$",
    "long_words": r"^.{20}",
    "capitalised_words": r"^\p{Lu}",
    "shouted_words": r"\p{Lu}{2}",
    "words_without_letters": r"^\PL+$",
    "words_with_symbol_runs": r"[^\pL\pM\pN]{2}",
}


def compute_document_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Return length, composition and repetition features by name. All are zero for empty text."""
    utf8_bytes = to_utf8_bytes(texts)
    words = split_on_whitespace(texts)
    line_lists = pc.split_pattern(texts, "\n")
    lines = Words.encode(line_lists.values, line_lists.offsets.to_numpy()).codes
    n_bytes = utf8_bytes.lengths
    n_words = words.codes.lengths
    sorted_codes = words.codes.sorted()
    features = {
        "log_words": np.log1p(n_words),
        "bytes_per_word": _safe_ratio(n_bytes, n_words),
        "words_per_line": _safe_ratio(n_words, lines.lengths),
        "stuttered_words": _repeat_ratio(words.codes),
        "longest_stutter": _longest_run(words.codes),
        "repeated_words": _repeat_ratio(sorted_codes),
        "commonest_word": _safe_ratio(_longest_run(sorted_codes), n_words),
        "repeated_phrases": _repeat_ratio(ngram_hashes(words.hashes(), 3).sorted()),
        "repeated_lines": _repeat_ratio(lines.sorted()),
    }
    histograms = np.array(
        [np.bincount(row, minlength=256) for row in utf8_bytes.rows()]
    )
    for name, characters in _CHARACTER_CLASSES.items():
        features[name] = _safe_ratio(
            histograms[:, list(characters.encode())].sum(axis=1), n_bytes
        )
    for name, pattern in _WORD_PATTERNS.items():
        matches = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(False)
        features[name] = _safe_ratio(words.look_up(matches).reduce(), n_words)
    return features


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repeat_ratio(rows: Ragged) -> np.ndarray:
    """Return the fraction of values in each row that equal the previous value."""
    return _safe_ratio(rows.with_values(~rows.run_starts()).reduce(), rows.lengths)


def _longest_run(rows: Ragged) -> np.ndarray:
    starts = rows.with_values(np.arange(len(rows.values))).where(rows.run_starts())
    return starts.with_values(np.diff(starts.values, append=len(rows.values))).reduce(
        np.maximum
    )


def _build_feature_matrix(texts: pa.StringArray) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_documents: int = 50_000,
) -> BoostedTrees:
    """Train the quality classifier on at most `max_documents` documents labelled 0 or 1.

    Features are computed on executors, so no text is collected to the driver. Null labels are
    ignored and rows are deduplicated by doc_id. With no labels, the model always predicts 0.5.
    """
    features = map_texts(
        lambda texts: pa.array(list(_build_feature_matrix(texts))), "array<double>"
    )
    sample = (
        sample_labelled_documents(docs, labels, label, max_documents)
        .select("doc_id", "label", features.alias("statistics"))
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = len(compute_document_statistics(pa.array([""])))
    feature_matrix = (
        pc.list_flatten(sample["statistics"]).to_numpy().reshape(-1, n_features)
    )
    return fit_trees(feature_matrix, sample["label"].to_numpy())


def quality_score(model: BoostedTrees, text: Column | str = "text") -> Column:
    """Return the probability that a document is high quality. Null text is treated as empty.

    This column expression requires no shuffle and preserves all rows and other columns.
    """
    return map_texts(
        lambda texts: pa.array(model.predict(_build_feature_matrix(texts))),
        "double",
        text,
    )
