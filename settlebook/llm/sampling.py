"""Deterministic, hash-based sampling and fold assignment for training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id (cast to string) modulo `n_folds` equals `fold`."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, size: int
) -> DataFrame:
    """Sample at most `size` labelled documents, returning doc_id, text and label (0 or 1).

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The sample is
    drawn from the labels table and broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels = labels.select(
        "doc_id", col(label).try_cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    sample_key = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    sampled_labels = (
        valid_labels.where(sample_key < 2 * size)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
