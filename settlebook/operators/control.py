"""Queries on the control table (one row per load attempt) and the file inventory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    regexp_extract,
    split,
    struct,
    unix_date,
    when,
)

from settlebook.functions.dates import VALID_DATE_PATTERN, parse_compact_date
from settlebook.functions.money import sum_amount
from settlebook.functions.terms import (
    ATTEMPT_ORDER,
    STATUS_FAILED,
    STATUS_LOADED,
    has_status,
    latest_by,
)
from settlebook.functions.text import matches_regex
from settlebook.operators.joins import lookup_join
from settlebook.sources.extract_files import ARCHIVE, LANDING

PROCESS = "process"
OUT_OF_SYNC = "out_of_sync"
LOST = "lost"
NOTHING = "none"

# Any file whose name contains this keyword is an extract. Standard names add feed, date and sequence.
_EXTRACT_KEYWORD = "EXTRATO"
_FILE_NAME_PATTERN = (
    f"{_EXTRACT_KEYWORD}_[A-Za-z]+_([0-9]+)_({VALID_DATE_PATTERN})_([0-9]{{5}})"
)
_FEED, _NAME_DATE, _SEQUENCE = 1, 2, 3


def _is_extract() -> Column:
    return col("file_name").contains(_EXTRACT_KEYWORD)


def _has_standard_name() -> Column:
    return matches_regex("file_name", _FILE_NAME_PATTERN)


def _extract_name_part(group: int) -> Column:
    return when(
        _has_standard_name(), regexp_extract("file_name", _FILE_NAME_PATTERN, group)
    )


def file_name_date() -> Column:
    """Parse the date from a standard file name, returning null for any other name."""
    return parse_compact_date(_extract_name_part(_NAME_DATE))


def get_latest_attempts(file_log: DataFrame) -> DataFrame:
    """Return the latest load attempt and the attempt count for each file name."""
    return (
        file_log.groupBy("file_name")
        .agg(
            latest_by(ATTEMPT_ORDER, "status", "error_text").alias("last"),
            count("*").alias("attempts"),
        )
        .select(
            "file_name",
            "last.file_id",
            "last.status",
            "last.error_text",
            "last.processed_at",
            "attempts",
        )
        .withColumn("is_loaded", has_status(STATUS_LOADED))
    )


def get_file_names_by_status(file_log: DataFrame, *statuses: str) -> DataFrame:
    """Return the file names whose latest attempt has one of `statuses`."""
    return (
        get_latest_attempts(file_log).where(has_status(*statuses)).select("file_name")
    )


def find_pending_files(files: DataFrame, file_log: DataFrame) -> DataFrame:
    """Return the names of the `files` that are neither loaded nor rejected."""
    processed_files = get_file_names_by_status(file_log, STATUS_LOADED, STATUS_FAILED)
    return files.select("file_name").join(processed_files, "file_name", "left_anti")


def get_load_attempts(file_log: DataFrame, files: DataFrame) -> DataFrame:
    """Return all load attempts for the given `files`."""
    file_names = files.select("file_name")
    return lookup_join(
        file_log, file_names, ["file_name"], "left_semi", spread_by=["file_id"]
    )


def reconcile_inventory(listing: DataFrame, file_log: DataFrame) -> DataFrame:
    """Return each extract's location, latest load status and processing decision.

    New and failed files are marked for processing, as are unfinished files still in the
    landing area. A loaded file missing from the archive is out of sync, or lost if it is also
    missing from the landing area.
    """
    in_landing = col("in_landing")
    in_archive = col("in_archive")
    decision = (
        when(
            ~in_landing & ~in_archive,
            when(has_status(STATUS_LOADED), LOST).otherwise(NOTHING),
        )
        .when(isnull("status") | has_status(STATUS_FAILED), PROCESS)
        .when(
            has_status(STATUS_LOADED), when(in_archive, NOTHING).otherwise(OUT_OF_SYNC)
        )
        .when(in_landing, PROCESS)
        .otherwise(NOTHING)
    )
    files = listing.where(~col("is_folder")).select("file_name", "place")
    attempts = file_log.select("file_name", *ATTEMPT_ORDER, "status")
    return (
        files.unionByName(attempts, allowMissingColumns=True)
        .where(_is_extract())
        .groupBy("file_name")
        .agg(
            bool_or(col("place").eqNullSafe(LANDING)).alias("in_landing"),
            bool_or(col("place").eqNullSafe(ARCHIVE)).alias("in_archive"),
            latest_by(ATTEMPT_ORDER, "status", where=isnotnull("status"))[
                "status"
            ].alias("status"),
        )
        .withColumn("decision", decision)
    )


def summarize_inventory(inventory: DataFrame) -> DataFrame:
    """Aggregate the output of `reconcile_inventory` into a single row of counts."""
    decision = col("decision")
    return inventory.agg(
        count_if(col("in_landing") | col("in_archive")).alias("files_seen"),
        count_if(decision == PROCESS).alias("to_process"),
        count_if(decision == OUT_OF_SYNC).alias("out_of_sync"),
        count_if(decision == LOST).alias("lost"),
    )


def list_archived_files(listing: DataFrame) -> DataFrame:
    """List archived files with the metadata parsed from their names."""
    name_class = when(_has_standard_name(), "regular").when(_is_extract(), "irregular")
    return listing.where((col("place") == ARCHIVE) & ~col("is_folder")).select(
        "file_name",
        name_class.otherwise("other").alias("name_class"),
        _extract_name_part(_FEED).alias("feed"),
        file_name_date().alias("name_date"),
        _extract_name_part(_SEQUENCE).cast("int").alias("sequence_no"),
        "size_bytes",
        (col("size_bytes") == 0).alias("is_empty"),
    )


def find_sequence_gaps(listing: DataFrame, file_log: DataFrame) -> DataFrame:
    """Return the ranges of sequence numbers missing between each feed's received files."""
    # Five-digit sequence numbers bound the window partition size, even for the largest feed.
    previous_seq = lag("sequence_no").over(
        Window.partitionBy("feed").orderBy("sequence_no")
    )
    current_seq = col("sequence_no")
    return (
        listing.where(~col("is_folder"))
        .select("file_name")
        .union(file_log.select("file_name"))
        .where(_has_standard_name())
        .select(
            _extract_name_part(_FEED).alias("feed"),
            _extract_name_part(_SEQUENCE).cast("int").alias("sequence_no"),
        )
        .distinct()
        .select(
            "feed",
            (previous_seq + 1).alias("first_missing"),
            (current_seq - 1).alias("last_missing"),
            (current_seq - previous_seq - 1).alias("missing_files"),
        )
        .where(col("missing_files") > 0)
    )


def compute_daily_load_metrics(file_log: DataFrame) -> DataFrame:
    """Compute counts, the rolling 7-day failure rate and the top error for each day with attempts."""
    attempts = file_log.withColumn("load_date", col("processed_at").cast("date"))
    # The unpartitioned window is safe because it holds only one row per calendar day.
    window_7d = Window.orderBy(unix_date("load_date")).rangeBetween(-6, 0)
    daily_metrics = (
        attempts.groupBy("load_date")
        .agg(
            count("*").alias("attempts"),
            count_distinct("file_name").alias("files"),
            count_if(has_status(STATUS_LOADED)).alias("loaded"),
            count_if(has_status(STATUS_FAILED)).alias("failed"),
        )
        .withColumn(
            "failure_rate_7d",
            F.sum("failed").over(window_7d) / F.sum("attempts").over(window_7d),
        )
    )
    top_errors = (
        attempts.select(
            "load_date", explode(split("error_text", "\n")).alias("message")
        )
        .where(col("message") != "")
        .groupBy("load_date", "message")
        .count()
        .groupBy("load_date")
        .agg(min_by("message", struct(-col("count"), "message")).alias("top_error"))
    )
    return daily_metrics.join(top_errors, "load_date", "left")


def with_file_names(entries: DataFrame, file_log: DataFrame) -> DataFrame:
    """Prepend a file_name column, which is null for entries with no control table row."""
    file_names = file_log.select("file_id", "file_name")
    named_entries = lookup_join(
        entries, file_names, ["file_id"], "left", spread_by=["entry_id"]
    )
    return named_entries.selectExpr("file_name", *entries.columns)


def _totals_by_attempt(entries: DataFrame) -> DataFrame:
    return entries.groupBy("file_id").agg(
        count("*").alias("entries"),
        sum_amount("gross_amt").alias("gross_total"),
        sum_amount("net_amt").alias("net_total"),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
    )


def summarize_stored_files(entries: DataFrame, file_log: DataFrame) -> DataFrame:
    """Return the status, entry totals and transaction date range of each file's latest attempt."""
    return (
        get_latest_attempts(file_log)
        .select("file_id", "file_name", "status")
        .join(_totals_by_attempt(entries), "file_id", "left")
        .drop("file_id")
        .fillna(0)
    )


def classify_attempts(file_log: DataFrame) -> DataFrame:
    """Return each attempt's file_id, file_name, status and any reason not to store its entries.

    The problem column is `unfinished` if the attempt did not succeed, `superseded` if the same
    file was reloaded later, and null otherwise.
    """
    latest_loads = (
        file_log.where(has_status(STATUS_LOADED))
        .groupBy("file_name")
        .agg(latest_by(ATTEMPT_ORDER)["file_id"].alias("file_id"))
        .select("file_id", lit(True).alias("is_current"))
    )
    problem = when(~has_status(STATUS_LOADED), "unfinished").when(
        isnull("is_current"), "superseded"
    )
    return file_log.join(latest_loads, "file_id", "left").select(
        "file_id", "file_name", "status", problem.alias("problem")
    )


def find_orphaned_entries(entries: DataFrame, file_log: DataFrame) -> DataFrame:
    """Return per-attempt totals of stored entries that belong to no current, successful load.

    The problem comes from `classify_attempts`, or is `unlogged` if the attempt has no control row.
    """
    problem = when(isnull("status"), "unlogged").otherwise(col("problem"))
    return (
        _totals_by_attempt(entries)
        .join(classify_attempts(file_log), "file_id", "left")
        .select(
            "file_id", "file_name", problem.alias("problem"), "entries", "gross_total"
        )
        .dropna(subset="problem")
    )
