"""Jobs that report on file inventory, load status and load quality.

Jobs that accept `archive_dir` list that directory if given, or read the file_listing table.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlebook.operators import control
from settlebook.session import run_concurrently
from settlebook.sources.extract_files import list_archive_and_landing
from settlebook.sources.schemas import ENTRIES, FILE_LOG
from settlebook.sources.scratch import materialize, write_output
from settlebook.sources.tables import Tables

log = logging.getLogger(__name__)


def _get_file_listing(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None,
    landing_dir: str | None = None,
) -> DataFrame:
    if archive_dir is None:
        return Tables(spark, data_dir)["file_listing"]
    return list_archive_and_landing(spark, archive_dir, landing_dir)


def report_inventory(
    listing: DataFrame, file_log: DataFrame, output_dir: str | None
) -> DataFrame:
    """Classify each extract, log the counts, and write loaded files missing from the archive."""
    decisions = materialize(control.reconcile_inventory(listing, file_log))
    missing_files = decisions.where(
        col("decision").isin(control.OUT_OF_SYNC, control.LOST)
    )
    counts, _ = run_concurrently(
        decisions.sparkSession,
        control.summarize_inventory(decisions).first,
        partial(write_output, missing_files, output_dir, "out_of_sync"),
    )
    log.info("%d extracts seen, %d to process, %d out of sync, %d lost", *counts)
    return decisions


def reconcile_file_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the landing area, archive and control table to decide which extracts to process.

    If the landing area cannot be listed, the job falls back to the archive alone. Loaded files
    missing from the archive are written to `out_of_sync`.
    """
    listing = _get_file_listing(spark, data_dir, archive_dir, landing_dir)
    return report_inventory(listing, Tables(spark, data_dir)[FILE_LOG], output_dir)


def current_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and error of each file's latest load attempt, and whether it is loaded."""
    return control.get_latest_attempts(Tables(spark, data_dir)[FILE_LOG])


def stored_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the entries, amounts and sale dates stored by each file's latest load attempt."""
    tables = Tables(spark, data_dir)
    return control.summarize_stored_files(tables[ENTRIES], tables[FILE_LOG])


def archive_file_inventory(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """List the archived files and check them against the extract naming pattern."""
    return control.list_archived_files(_get_file_listing(spark, data_dir, archive_dir))


def missing_file_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Find missing extracts from the gaps in each feed's sequence numbers."""
    listing = _get_file_listing(spark, data_dir, archive_dir, landing_dir)
    return control.find_sequence_gaps(listing, Tables(spark, data_dir)[FILE_LOG])


def load_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load metrics: attempts, failures, weekly failure rate and the top error."""
    return control.compute_daily_load_metrics(Tables(spark, data_dir)[FILE_LOG])
