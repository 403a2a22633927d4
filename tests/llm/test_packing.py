"""Tests for best-fit packing, using a list-based reference implementation and an exact round trip."""

import math
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from settlebook.llm import queries
from settlebook.llm.bpe import resolve_tokenizer_path
from settlebook.llm.packing import (
    TOKEN_ID_DTYPE,
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from settlebook.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support.crosscheck import data_folder
from tests.support.rows import collect_sorted_tuples


def reference_best_fit(lengths, capacity, max_open_bins):
    """Yield the best-fit offset of each piece using a linear search of the open bins."""
    fill_levels = []
    for length in lengths:
        offset = max(
            (level for level in fill_levels if level + length <= capacity), default=0
        )
        if offset:
            fill_levels.remove(offset)
        elif len(fill_levels) == max_open_bins and length < capacity:
            fill_levels.remove(max(fill_levels))
        if offset + length < capacity:
            fill_levels.append(offset + length)
        yield offset


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_selects_best_fit_and_evicts_fullest_bin(limit):
    lengths = Random(limit).choices(range(1, 101), k=2000)
    bins = OpenBins(100, limit)
    offsets = [bins.place(length)[1] for length in lengths]
    assert offsets == list(reference_best_fit(lengths, 100, limit))


def sequence_lengths(packed_df):
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "b " * 127]
    docs_df = make_documents(spark, texts, piece=["clash"] * len(texts))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, max_tokens=64), max_tokens=64, open_bins=100
    )
    assert max(sequence_lengths(packed_df)) == 64
    pieces = {
        (piece.doc_id, piece.piece): token_ids[
            piece.offset : piece.offset + piece.length
        ]
        for sequence in assemble_sequences(packed_df).collect()
        for token_ids in [np.frombuffer(sequence.token_ids, TOKEN_ID_DTYPE).tolist()]
        for piece in sequence.pieces
    }
    assert pieces == {
        (doc_id, start // 64): token_ids[start : start + 64]
        for doc_id, token_ids in enumerate(reference_token_ids(texts))
        for start in range(0, len(token_ids), 64)
    }


def test_packing_is_dense_and_independent_of_row_order(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "1 + pmod(xxhash64(id, 1), 70) AS length",
        "'x' AS offset",
    )
    packed_df, repacked_df = (
        pack_pieces(df, max_tokens=100, open_bins=32)
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(repacked_df)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 100 and sum(lengths) > 0.98 * 100 * len(lengths)


def test_sequence_ids_do_not_collide_after_coalesce(spark):
    pieces_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 60 AS length"
    )
    packed_df = pack_pieces(pieces_df, max_tokens=64, open_bins=16)
    assert max(sequence_lengths(packed_df.coalesce(1))) == 64
    assert collect_sorted_tuples(packed_df.coalesce(1)) == collect_sorted_tuples(
        packed_df
    )


def test_packs_each_piece_once_without_gaps_despite_worker_failures(
    spark, dying_workers
):
    pieces_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 60 AS length"
    )
    packed_df = materialize(pack_pieces(pieces_df, max_tokens=64, open_bins=16))
    assert collect_sorted_tuples(packed_df, "doc_id") == list(zip(range(30_000)))
    assert max(sequence_lengths(packed_df)) == 64


def test_packs_duplicate_rows_and_null_ids(spark):
    packed_df = pack_pieces(
        tokenize_and_split(make_documents(spark, ["a b"] * 3, [7, 7, None]))
    )
    assert collect_sorted_tuples(packed_df, "offset", "length") == [
        (0, 3),
        (3, 3),
        (6, 3),
    ]
    assert pack_pieces(tokenize_and_split(make_documents(spark, []))).isEmpty()


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(tokenize_and_split(make_documents(spark, ["a b c"])), max_tokens=3)


def test_report_has_expected_checksums_and_near_minimal_sequence_count(spark):
    data_dir = data_folder("sf0.01")
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    report_df = queries.packed_pieces(spark, data_dir)
    assert collect_sorted_tuples(report_df, "doc_id", "start", "ids_crc32") == [
        (
            doc_id,
            start,
            zlib.crc32(np.array(token_ids[start : start + 4096], "<u4").tobytes()),
        )
        for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts))
        for start in range(0, len(token_ids), 4096)
    ]
    lengths = sequence_lengths(report_df)
    assert max(lengths) <= 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
