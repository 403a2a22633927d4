"""Identify invalid and duplicate entries to remove from the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from settlebook.functions.terms import ENTRY_ORDER, latest_by
from settlebook.operators.control import classify_attempts
from settlebook.operators.joins import lookup_join
from settlebook.sources.schemas import ENTRIES, SCHEMAS
from settlebook.sources.scratch import MaterializeFn

KEPT = "kept"


def _content_hash() -> Column:
    """Hash all columns except load metadata, treating empty strings as null."""
    content_cols = (
        (nullif(name, lit("")) if data_type == "string" else col(name)).alias(name)
        for name, data_type in SCHEMAS[ENTRIES].types.items()
        if name not in ("file_id", *ENTRY_ORDER)
    )
    return unhex(sha2(to_json(struct(*content_cols)), 256))


def find_rejected_entries(
    entries: DataFrame,
    file_log: DataFrame,
    materialize_fn: MaterializeFn,
    passthrough_cols: list[str],
) -> DataFrame:
    """Return entry_id, `passthrough_cols`, outcome and kept_entry_id for each rejected entry.

    The outcome is the first that applies: unlogged, unfinished or superseded (the entry's load),
    negative (an amount), or repeat (a later entry that passes those checks has the same content).
    Content is shuffled only as hashes, and duplicates are combined map-side before the shuffle.
    """
    is_negative = (col("gross_amt") < 0) | (col("net_amt") < 0)
    outcome = coalesce(
        when(isnull("status"), "unlogged"), "problem", when(is_negative, "negative")
    )
    hashed_entries = entries.select(
        *ENTRY_ORDER,
        *passthrough_cols,
        "file_id",
        "gross_amt",
        "net_amt",
        _content_hash().alias("content")
    )
    attempts = materialize_fn(classify_attempts(file_log))
    classified_entries = materialize_fn(
        lookup_join(
            hashed_entries, attempts, ["file_id"], "left", spread_by=["entry_id"]
        ).select(*ENTRY_ORDER, *passthrough_cols, "content", outcome.alias("outcome"))
    )
    valid_entries = classified_entries.where(isnull("outcome"))
    duplicate_groups = materialize_fn(
        valid_entries.groupBy("content")
        .agg(
            latest_by(ENTRY_ORDER)["entry_id"].alias("kept_entry_id"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    duplicates = lookup_join(
        valid_entries, duplicate_groups, ["content"], spread_by=["entry_id"]
    )
    return (
        duplicates.where(col("entry_id") != col("kept_entry_id"))
        .withColumn("outcome", lit("repeat"))
        .unionByName(
            classified_entries.where(isnotnull("outcome")), allowMissingColumns=True
        )
        .select("entry_id", *passthrough_cols, "outcome", "kept_entry_id")
    )
