"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage takes the session, the previous stage's output, and the corpus directory.
Results are materialized between stages, so a failure only recomputes work within one stage.
Null text is treated as empty throughout, and the filter stages leave all columns unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from settlebook.llm.decontamination import drop_contaminated
from settlebook.llm.exact_dedup import drop_exact_duplicates
from settlebook.llm.near_dedup import drop_near_duplicates
from settlebook.llm.packing import tokenize_and_split, pack_pieces
from settlebook.llm.quality import quality_score
from settlebook.llm.queries import THRESHOLD, quality_model, read_table
from settlebook.session import build_session
from settlebook.sources.scratch import scratch_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the corpus. Without labels, keep all rows."""
    return docs.where(quality_score(quality_model(spark, sf_dir)) >= THRESHOLD)


def keep_first_exact_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts and repeated rows, keeping one row with the smallest doc_id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire item, with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence."""
    return pack_pieces(
        tokenize_and_split(docs).withColumn("ids_crc32", crc32("token_ids"))
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_first_exact_copy),
    ("near_dedup", keep_first_near_copy),
    ("decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own pieces, so its result outlives the filters' scratch tables.
        return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_dir).write.parquet(arguments.output_dir)
