"""Data leakage tests: only the text of held-out documents may influence predictions."""

import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from settlebook.llm import queries
from settlebook.llm.sampling import in_fold
from tests.support.crosscheck import data_folder
from tests.support.rows import collect_sorted_tuples


@pytest.mark.parametrize(
    ("report", "fold", "folds"),
    [
        (queries.quality_scores, 0, 5),
        (queries.toxicity_scores, 2, 4),
        (queries.document_languages, 0, 5),
    ],
)
def test_corrupting_held_out_labels_does_not_affect_scores(
    spark, tmp_path, report, fold, folds
):
    data_dir = data_folder("sf0.001")
    is_held_out = in_fold(fold, folds)
    flipped_labels = {
        name: F.abs(is_held_out.cast("int") - col(name))
        for name in ("quality", "toxic")
    }
    masked_metadata = {
        "lang": when(is_held_out, "xx").otherwise(col("lang")),
        "source": lit("other"),
    }
    for name, overrides in (("labels", flipped_labels), ("documents", masked_metadata)):
        corrupted_df = queries.read_table(spark, data_dir, name).withColumns(overrides)
        corrupted_df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")

    baseline, corrupted = (
        collect_sorted_tuples(report(spark, path), "doc_id", "held_out", "score")
        for path in (data_dir, tmp_path)
    )
    assert [row[2] for row in corrupted] == pytest.approx(
        [row[2] for row in baseline], abs=1e-8
    )
    assert all(
        row[1] == (zlib.crc32(b"%d" % row[0]) % folds == fold) for row in baseline
    )
