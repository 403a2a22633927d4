"""End-to-end pipeline tests, from raw documents to packed sequences, on synthetic data."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, labels, random_text
from tests.support.rows import collect_sorted_tuples


def write_corpus(spark, data_dir, docs_df, quality_labels, benchmark_texts):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, "quality", quality_labels).write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = make_documents(spark, benchmark_texts).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    good_texts = [random_text(rng, 200) for _ in range(30)]
    benchmark_text = random_text(rng, 20)
    low_quality_texts = [f"{random_text(rng, 1)}!! " * 200 for _ in range(11)]
    injected_texts = [
        good_texts[0].replace(" ", "\n", 1),
        f"{good_texts[1]} more",
        f"{random_text(rng, 180)} {benchmark_text}",
    ]
    docs_df = make_documents(
        spark,
        good_texts + low_quality_texts + injected_texts,
        score=[0] * 44,
        row=["clash"] * 44,
    )
    data_dir = write_corpus(
        spark, tmp_path, docs_df, [1] * 30 + [0] * 10, [benchmark_text]
    )

    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        removed_ids.append(
            [row[0] for row in collect_sorted_tuples(input_df.exceptAll(docs_df))]
        )
    assert removed_ids == [list(range(30, 41)), [41], [42], [43]]
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id"
    ) == list(zip(range(30)))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_handles_edge_cases_and_duplicates_without_labels_or_benchmark(
    spark, tmp_path, texts
):
    docs_df = make_documents(spark, texts)
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs_df.union(docs_df), [], [])
    )
    # The empty text is dropped as a duplicate of the preceding null text.
    expected = [(doc_id,) for doc_id in range(len(texts)) if doc_id != 1]
    assert collect_sorted_tuples(packed_df.where("piece = 0"), "doc_id") == expected
