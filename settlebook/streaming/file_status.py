"""Track the load status of each file from a stream of load attempts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, trunc, when

from settlebook.functions.terms import (
    ATTEMPT_ORDER,
    STATUS_FAILED,
    STATUS_LOADED,
    has_status,
)
from settlebook.operators.control import file_name_date
from settlebook.operators.joins import lookup_join
from settlebook.sources.schemas import FILE_LOG
from settlebook.sources.scratch import MaterializeFn
from settlebook.sources.store import TableStore, collect_distinct_labels
from settlebook.streaming.runner import run_stream
from settlebook.streaming.sources import stream_table

FILES = "file_status"
OPEN_FAILURES = "open_failures"
COUNTED = "counted_attempts"

_ATTEMPT_TYPE = "struct<processed_at: timestamp_ntz, file_id: bigint>"
_SCHEMAS = {
    FILES: f"file_name string, last {_ATTEMPT_TYPE}, status string, attempts bigint, success {_ATTEMPT_TYPE}",
    OPEN_FAILURES: f"file_name string, failure {_ATTEMPT_TYPE}",
    COUNTED: "file_name string, file_id bigint",
}


def track_file_status(
    spark: SparkSession, input_dir: str, store_dir: str, *, follow: bool = False
) -> DataFrame:
    """Stream the control table and return each file's status and failures since its last success.

    Attempts are ordered by event time, not arrival time. A late-arriving success may fall between
    two failures, so open failures are tracked individually. They are stored in a table rather
    than in streaming state because the number of failures per file is unbounded. Attempts are
    deduplicated, since a rewritten control table may deliver them again.
    """
    store = TableStore(spark, store_dir)
    for name, schema in _SCHEMAS.items():
        store.declare(name, schema)

    def merge_attempts(attempts: DataFrame, materialize: MaterializeFn) -> None:
        attempt = struct(*ATTEMPT_ORDER).alias("attempt")
        batch_df = materialize(
            attempts.select("file_name", "file_id", attempt, "status").distinct()
        )
        quarters = collect_distinct_labels(batch_df, _file_name_quarter())
        processed = store.read(COUNTED, quarters)
        attempts = batch_df.join(processed, "file_id", "left_anti")
        all_processed = processed.union(attempts.select(*processed.columns))
        store.replace(COUNTED, all_processed, _file_name_quarter(), only=quarters)
        summaries = _merge_file_summaries(store.read(FILES, quarters), attempts)
        store.replace(FILES, summaries, _file_name_quarter(), only=quarters)
        failures = _find_open_failures(
            store.read(OPEN_FAILURES, quarters), attempts, store.read(FILES, quarters)
        )
        store.replace(OPEN_FAILURES, failures, _file_name_quarter(), only=quarters)

    stream_df = stream_table(
        spark, input_dir, FILE_LOG, ["file_name", *ATTEMPT_ORDER, "status"]
    )
    run_stream(stream_df, store, FILES, merge_attempts, follow)
    return _build_status_report(store.read(FILES), store.read(OPEN_FAILURES))


def _file_name_quarter() -> Column:
    """Return the file name's quarter, the partition key because new attempts target recent files."""
    return coalesce(trunc(file_name_date(), "quarter").cast("string"), lit("undated"))


def _merge_file_summaries(summaries: DataFrame, attempts: DataFrame) -> DataFrame:
    """Convert each attempt to a single-attempt summary and aggregate with the existing summaries."""
    return (
        attempts.select(
            "file_name",
            col("attempt").alias("last"),
            "status",
            lit(1).alias("attempts"),
            when(has_status(STATUS_LOADED), col("attempt")).alias("success"),
        )
        .unionByName(summaries)
        .groupBy("file_name")
        .agg(
            F.max("last").alias("last"),
            max_by("status", "last").alias("status"),
            F.sum("attempts").alias("attempts"),
            F.max("success").alias("success"),
        )
    )


def _find_open_failures(
    existing_failures: DataFrame, attempts: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return the existing and new failures that have no later successful load of the same file."""
    new_failures = attempts.where(has_status(STATUS_FAILED)).select(
        "file_name", col("attempt").alias("failure")
    )
    return lookup_join(
        existing_failures.unionByName(new_failures),
        summaries.select("file_name", "success"),
        ["file_name"],
        "left_anti",
        spread_by=["failure"],
        condition=col("success") > col("failure"),
    )


def _build_status_report(summaries: DataFrame, open_failures: DataFrame) -> DataFrame:
    failure_stats = open_failures.groupBy("file_name").agg(
        count("*").alias("open_failures"),
        F.min("failure.processed_at").alias("failing_since"),
    )
    return (
        summaries.select("file_name", "status", "last.processed_at", "attempts")
        .join(failure_stats, "file_name", "left")
        .fillna(0, "open_failures")
    )
