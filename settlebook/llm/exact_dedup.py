"""Skew-resistant exact deduplication using only built-in Spark expressions.

A Misra-Gries summary finds the candidate heavy-hitter digests. These are counted exactly and the
ids to keep are broadcast, so their duplicates are resolved without a shuffle. Each digest that is
still shuffled accounts for at most 1 / `counters` of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    regexp_replace,
    row_number,
    sha2,
    struct,
)

from settlebook.sources.scratch import materialize

HEAVY_HITTER_COUNTERS = 2000
# Cap the number of partial summaries because a single task merges them.
_PARTIAL_SUMMARIES = 2048


def text_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 of text with ASCII whitespace collapsed, treating null as empty."""
    # The pattern skips single spaces, since replacing them would be a no-op.
    normalized = regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")
    return sha2(normalized, 256)


def find_heavy_hitters(
    digests: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return text_sha256, keep_id and exact group_size for at most `counters` duplicated digests.

    This includes every duplicated digest that accounts for more than 1 / `counters` of the rows.
    Spark supports up to 10,000 counters.
    """
    # freqItems is Spark's Misra-Gries aggregate: a bounded map per partition, merged at the end.
    summary = digests.coalesce(_PARTIAL_SUMMARIES).stat.freqItems(
        ["text_sha256"], 1 / counters
    )
    candidates = summary.select(explode(summary.columns[0]).alias("text_sha256"))
    return materialize(
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .where(col("group_size") > 1)
    )


def group_exact_duplicates(
    docs: DataFrame, *, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (see `text_digest`) for each row.

    keep_id is the minimum doc_id among rows with the same digest, and kept is true when it equals
    the row's doc_id. Identical rows are all counted and get the same result. A null doc_id is kept
    only if its group has no non-null id. Other columns are ignored, and text is not shuffled.
    """
    digests = _compute_digests(docs)
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    window_spec = Window.partitionBy("text_sha256")
    non_skewed = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(window_spec),
            "group_size": count("*").over(window_spec),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return non_skewed.unionByName(digests.join(heavy_hitters, "text_sha256")).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, *, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Deduplicate to exactly one row per text digest, preserving all columns.

    Keep the row with the smallest doc_id (nulls last), breaking ties arbitrarily.
    """
    heavy_hitters = broadcast(find_heavy_hitters(_compute_digests(docs), counters))
    window_spec = Window.partitionBy("text_sha256").orderBy(asc_nulls_last("doc_id"))
    return (
        docs.select(
            "doc_id", text_digest("text").alias("text_sha256"), struct("*").alias("row")
        )
        .join(heavy_hitters, "text_sha256", "left")
        .where(isnull("keep_id") | (col("doc_id") == col("keep_id")))
        .select("row", row_number().over(window_spec).alias("place"))
        .where(col("place") == 1)
        .select("row.*")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", text_digest("text").alias("text_sha256")))
