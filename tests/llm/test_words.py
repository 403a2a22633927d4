"""Tests for ragged arrays, word splitting and text slicing against plain Python equivalents."""

import re
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from settlebook.llm import batches
from settlebook.llm.hashing import ngram_hashes, mix64
from settlebook.llm.ragged import Ragged, lengths_to_offsets
from settlebook.llm.words import split_lowercase_words, split_unicode_words

ROWS = st.lists(st.lists(st.integers(0, 4), max_size=7), max_size=6)
TEXTS = st.lists(
    st.text("aZé İ\u0301\t\n\x0b\x1c\xa0.7漢😀", max_size=12), min_size=1, max_size=5
)
deterministic_settings = settings(database=None, derandomize=True, deadline=None)


def make_ragged(rows):
    return Ragged(
        np.array(sum(rows, []), np.int64),
        lengths_to_offsets(np.array(list(map(len, rows)), int)),
    )


def to_lists(array):
    return [row.tolist() for row in array.rows()]


@deterministic_settings
@given(ROWS)
def test_ragged_operations_match_list_operations(rows):
    array = make_ragged(rows)
    assert to_lists(array.distinct()) == [sorted(set(row)) for row in rows]
    assert to_lists(array.where(array.values > 1)) == [
        [v for v in row if v > 1] for row in rows
    ]
    assert to_lists(array.beside(make_ragged(rows[::-1]))) == [
        a + b for a, b in zip(rows, rows[::-1])
    ]
    assert array.reduce().tolist() == list(map(sum, rows))
    repeats = make_ragged([[value] * value for value in range(5)])
    assert to_lists(array.expand(repeats)) == [
        [v for v in row for _ in range(v)] for row in rows
    ]


@deterministic_settings
@given(ROWS, st.integers(1, 5))
def test_hashes_match_iff_ngrams_match(rows, ngram_size):
    array = make_ragged(rows)
    hashes = ngram_hashes(
        array.with_values(mix64(array.values.view(np.uint64))), ngram_size
    ).values
    ngrams = [
        tuple(row[start : start + ngram_size])
        for row in filter(None, rows)
        for start in range(max(len(row) - ngram_size, 0) + 1)
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@deterministic_settings
@given(TEXTS)
def test_lowercases_only_ascii_characters(texts):
    words = split_lowercase_words(pa.array(["skipped", *texts])[1:])
    actual = to_lists(words.look_up(words.vocabulary.to_numpy(zero_copy_only=False)))
    assert actual == [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("Z", "z")) for text in texts
    ]


@deterministic_settings
@given(TEXTS)
def test_split_unicode_words_returns_character_offsets(texts):
    words, starts, ends = split_unicode_words(pa.array(texts))
    actual = [
        texts[row][start:end]
        for row, start, end in zip(words.codes.owners, starts, ends)
    ]
    runs = groupby(" ".join(texts), lambda char: unicodedata.category(char)[0] in "LM")
    assert actual == ["".join(run) for is_word, run in runs if is_word]
    assert len(words.codes.values) == len(actual)


def test_slices_preserve_text_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(batches, "BYTES_PER_SLICE", 10)
    texts = ["abcd"] * 5 + ["x" * 100, "", "y"]
    slices = [
        text_slice.to_pylist()
        for text_slice in batches.iter_text_slices(pa.array(texts))
    ]
    assert sum(slices, []) == texts and max(map(len, slices)) <= 3


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # Inject a byte that is never valid in UTF-8.
    invalid_df = spark.range(1).select(unhex(lit("61FF")).cast("string").alias("text"))
    assert (
        invalid_df.select(batches.map_texts(lambda texts: texts, "string")).first()[0]
        == "a\ufffd"
    )
