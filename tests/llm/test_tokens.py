"""Tests for byte-pair encoding and token counts against the tokenizers library."""

import os
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models

from settlebook.llm import queries
from settlebook.llm.bpe import BytePairEncoder, resolve_tokenizer_path
from settlebook.llm.tokens import with_token_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, get_physical_plan
from tests.support.crosscheck import data_folder
from tests.support.rows import collect_sorted_tuples

# Synthetic fragments whose combinations exercise every pre-tokenization and merge rule.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,'!-07aAzéÉßΣİ漢😀\u0301\u0558\x00",
    *(
        "  ",
        "'s",
        "'LL",
        "aaa",
        "the",
        "ing",
        "...",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|",
    ),
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)]
    texts += ["a" * 5001, "ab" * 3000, "".join(rng.choices("etaoinshrdlu", k=20_000))]
    letters = list(filter(str.isalpha, map(chr, range(0x900))))
    texts += [" " * (n % 2) + "".join(rng.choices(letters, k=3)) for n in range(5000)]
    texts += [" ".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000, 7)]))]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoder = BytePairEncoder.from_file(path)
    assert [row.tolist() for row in encoder.encode(pa.array(texts)).rows()] == [
        encoding.ids for encoding in expected
    ]
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))
    assert encoder.count(pa.array([""])).tolist() == [0]


def test_rejects_unsupported_tokenizer(tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(f"{tmp_path}/words.json")
    with pytest.raises(ValueError, match="byte-level BPE"):
        BytePairEncoder.from_file(f"{tmp_path}/words.json")


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    texts = ((doc_id, text or "") for doc_id, text in rows)
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


def test_counts_tokens_in_edge_case_and_duplicate_rows_without_shuffle(spark, capsys):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "n_tokens", lit("stale")
    )
    counts_df = with_token_counts(docs_df.union(docs_df))
    expected = reference_token_counts(enumerate(EDGE_CASE_TEXTS))
    assert collect_sorted_tuples(counts_df, "doc_id", "n_bytes", "n_tokens") == sorted(
        expected * 2
    )
    assert "Exchange" not in get_physical_plan(counts_df, capsys)
    assert with_token_counts(make_documents(spark, [])).isEmpty()


def test_report_matches_reference_counts_for_all_documents(spark):
    data_dir = data_folder("sf0.01")
    texts = collect_sorted_tuples(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [(*row, row[2] > 2048) for row in reference_token_counts(texts)]
    assert collect_sorted_tuples(queries.token_counts(spark, data_dir)) == expected
