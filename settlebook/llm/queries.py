"""Report queries that apply each operator to a full corpus table and return one row per item.

The corpus directory contains `documents`, `labels`, `benchmark` and `pages` as `<table>.parquet`.
Each model excludes one fold of the documents from training, and its report flags that fold as
held out.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from settlebook.llm.boosting import BoostedTrees
from settlebook.llm.decontamination import compute_benchmark_overlap
from settlebook.llm.exact_dedup import group_exact_duplicates
from settlebook.llm.language import fit_language_model, detect_language
from settlebook.llm.near_dedup import group_near_duplicates
from settlebook.llm.packing import tokenize_and_split, pack_pieces
from settlebook.llm.quality import fit_quality_model, quality_score
from settlebook.llm.sampling import in_fold
from settlebook.llm.tokens import with_token_counts
from settlebook.llm.toxicity import fit_toxicity_model, score_toxicity
from settlebook.llm.warc import read_records, write_archive
from settlebook.sources.filesystem import ManagedFolder
from settlebook.sources.scratch import get_checkpoint_dir

# Scores at or above this threshold are classified as label 1.
THRESHOLD = 0.3
TOKEN_LIMIT = 2048
# (held-out fold, number of folds) for each model.
QUALITY_FOLD = (0, 5)
TOXICITY_FOLD = (2, 4)
LANGUAGE_FOLD = (0, 5)

# Equivalent DuckDB queries for the reports that can be expressed in SQL.
EXACT_DUPLICATES_SQL = (files(__package__) / "exact_duplicates.sql").read_text("utf-8")
NEAR_DUPLICATES_SQL = (files(__package__) / "near_duplicates.sql").read_text("utf-8")
CONTAMINATION_SQL = (files(__package__) / "contamination.sql").read_text("utf-8")
ARCHIVED_PAGES_SQL = (files(__package__) / "archived_pages.sql").read_text("utf-8")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(read_table(spark, corpus_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity_model(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    return docs.select("doc_id", score_toxicity(model).alias("found")).select(
        *_prediction_columns(held_out, col("found.score")), "found.passages"
    )


def quality_model(spark: SparkSession, corpus_dir: str) -> BoostedTrees:
    """Train the quality classifier on labelled corpus documents, excluding the held-out fold."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(docs, labels.where(~in_fold(*QUALITY_FOLD)))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_table(spark, corpus_dir, "documents")
    scored = docs.select(
        "doc_id", quality_score(quality_model(spark, corpus_dir)).alias("score")
    )
    return scored.select(*_prediction_columns(in_fold(*QUALITY_FOLD), col("score")))


def _prediction_columns(held_out: Column, score: Column) -> list[Column]:
    predicted = (score >= THRESHOLD).cast("int").alias("predicted")
    return [col("doc_id"), held_out.alias("held_out"), score.alias("score"), predicted]


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Round-trip pages through a temporary WARC archive that is deleted on application exit."""
    archive_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "archive")
    index = write_archive(read_table(spark, corpus_dir, "pages"), archive_dir.uri)
    archive_dir.remove_at_exit()
    return read_records(index, archive_dir.uri).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return byte and token counts per document, flagging those that exceed TOKEN_LIMIT."""
    counts = with_token_counts(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's primary language and the spans of all detected languages."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    model = fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", detect_language(model).alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalised text."""
    return group_exact_duplicates(read_table(spark, corpus_dir, "documents"))


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the first one in its connected component of near-duplicates."""
    return group_near_duplicates(read_table(spark, corpus_dir, "documents"))


def contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
