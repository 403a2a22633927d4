"""Jobs that modify the star schema: loading, reloading and withdrawing extract files.

Every job publishes whole batches of files, so it can be safely stopped and restarted at any point.
Loading jobs return one row per attempted file, with its status, its failure reason, the entries
and fees removed from previous attempts, and the entries now stored.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from settlebook.functions.money import sum_amount
from settlebook.functions.terms import STATUS_INTERRUPTED, STATUS_LOADED, has_status
from settlebook.operators import control
from settlebook.operators.frames import union_all
from settlebook.operators.validation import DEFAULT_EXPECTED_HEADER, ExpectedHeader
from settlebook.plans.control.jobs import report_inventory
from settlebook.plans.fees.jobs import mdr_by_product
from settlebook.plans.loading.batch import (
    FILES_PER_BATCH,
    OUTCOME_SCHEMA,
    BatchLoader,
    ReloadPolicy,
    iter_file_batches,
)
from settlebook.plans.loading.upkeep import (
    remove_attempts,
    remove_entries,
    compute_stored_totals,
)
from settlebook.session import run_concurrently
from settlebook.sources.extract_files import (
    list_folder,
    list_archive_and_landing,
    create_file_names_df,
    with_presence_flag,
)
from settlebook.sources.schemas import ENTRIES, FILE_LOG
from settlebook.sources.scratch import materialize, scratch_tables
from settlebook.sources.store import create_empty_table
from settlebook.sources.tables import Tables, open_warehouse

SKIPPED, MISSING = "skipped", "missing"

# Above this many batch outcomes, materialize them as one table to keep the query plan small.
_MAX_LAZY_OUTCOMES = 16


def load_folder(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    *,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load every file in a folder that has not yet been loaded or rejected, regardless of name.

    The warehouse is created if it does not exist. The job is idempotent.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    files = control.find_pending_files(
        list_folder(spark, input_dir), warehouse.read(FILE_LOG)
    )
    return _load_in_batches(
        BatchLoader(warehouse, input_dir, expected), files, files_per_batch
    )


def load_named_files(
    spark: SparkSession,
    archive_dir: str,
    warehouse_dir: str,
    file_names: Sequence[str] | DataFrame,
    *,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load, retry or reload only the named archive files, regardless of their status.

    A valid file replaces the entries of its previous attempts; a rejected file leaves them intact.
    Files not in the archive are reported as `missing` and not logged. The archive is not listed.
    Returns each file's outcome, its entry counts before and after, and the fact table's row count.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    requested_files = materialize(
        with_presence_flag(create_file_names_df(spark, file_names), archive_dir)
    )
    previous_attempts = control.get_load_attempts(
        warehouse.read(FILE_LOG), requested_files
    )
    previous_totals = compute_stored_totals(warehouse, previous_attempts, materialize)
    loader = BatchLoader(warehouse, archive_dir, expected)
    outcomes = _load_in_batches(
        loader, requested_files.where(col("is_present")), files_per_batch
    )

    def metric_after_load(metric: str) -> Column:
        return when(has_status(STATUS_LOADED), col(metric)).otherwise(
            col(f"old_{metric}")
        )

    old_metrics = previous_totals.groupBy("file_name").agg(
        F.sum("entries").alias("old_entries"),
        sum_amount("gross_total").alias("old_gross_total"),
    )
    return (
        requested_files.join(outcomes, "file_name", "left")
        .join(old_metrics, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            coalesce("status", lit(MISSING)).alias("outcome"),
            "reason",
            col("old_entries").alias("entries_before"),
            metric_after_load("entries").alias("entries_after"),
            metric_after_load("gross_total").alias("gross_after"),
            lit(warehouse.read(ENTRIES).count())
            .cast("bigint")
            .alias("warehouse_entries"),
        )
    )


def load_and_report(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    *,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
) -> DataFrame:
    """Run end to end: load a folder, then report fees per product from the warehouse."""
    load_folder(spark, input_dir, warehouse_dir, expected=expected)
    return mdr_by_product(spark, warehouse_dir)


def daily_run(
    spark: SparkSession,
    archive_dir: str,
    warehouse_dir: str,
    *,
    landing_dir: str | None = None,
    listing: DataFrame | None = None,
    output_dir: str | None = None,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load new and failed extracts from the archive, and report loaded files missing from it.

    The inventory comes from listing the folders, or from `listing` (rows of file_listing) when
    the acquirer's outbox is listed externally. An extract that has not reached the archive
    yet gets the status `skipped`. Files missing from the archive are written as `out_of_sync`.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    if listing is None:
        listing = list_archive_and_landing(spark, archive_dir, landing_dir)
    decisions = report_inventory(listing, warehouse.read(FILE_LOG), output_dir)
    pending = decisions.where(col("decision") == control.PROCESS)
    in_archive = col("in_archive")
    loader = BatchLoader(warehouse, archive_dir, expected)
    outcomes = _load_in_batches(loader, pending.where(in_archive), files_per_batch)
    skipped = pending.where(~in_archive).select(
        "file_name", lit(SKIPPED).alias("status")
    )
    return outcomes.unionByName(skipped, allowMissingColumns=True).fillna(0)


def reload_files(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    *,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replace loaded files with their reissued versions in `input_dir`.

    The old entries and control rows are deleted even if the new version is rejected, since the
    acquirer has invalidated them. Empty files are ignored; unreadable files are logged as failed
    and delete nothing. Files that are not currently loaded are left to the other jobs.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    loaded_files = control.get_file_names_by_status(
        warehouse.read(FILE_LOG), STATUS_LOADED
    )
    non_empty_files = list_folder(spark, input_dir).where(col("size_bytes") > 0)
    files = non_empty_files.join(loaded_files, "file_name", "left_semi")
    loader = BatchLoader(
        warehouse, input_dir, expected, ReloadPolicy.DROP_ENTRIES_AND_LOG
    )
    return _load_in_batches(loader, files, files_per_batch)


def resume_loads(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    *,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Delete the partial data of interrupted loads, and reload those files from `input_dir`.

    This library's loads are atomic, but tables migrated from another loader may hold partial data.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    files = control.get_file_names_by_status(
        warehouse.read(FILE_LOG), STATUS_INTERRUPTED
    )
    loader = BatchLoader(warehouse, input_dir, expected, ReloadPolicy.DROP_ENTRIES)
    return _load_in_batches(loader, files, files_per_batch)


def withdraw_files(
    spark: SparkSession, warehouse_dir: str, file_names: Sequence[str] | DataFrame
) -> DataFrame:
    """Atomically delete the named files' entries and control rows. Unknown names are allowed.

    Returns the deleted row counts per file name, and the remaining row counts of both tables.
    """
    files = materialize(create_file_names_df(spark, file_names))
    warehouse = open_warehouse(spark, warehouse_dir)
    attempts = control.get_load_attempts(warehouse.read(FILE_LOG), files)
    removed_totals, _ = run_concurrently(
        spark,
        partial(remove_entries, warehouse, attempts, materialize),
        partial(remove_attempts, warehouse, files),
    )
    warehouse.publish()

    attempts_left, entries_left = run_concurrently(
        spark, warehouse.read(FILE_LOG).count, warehouse.read(ENTRIES).count
    )
    return (
        files.join(attempts.groupBy("file_name").count(), "file_name", "left")
        .join(removed_totals, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            (col("count") > 0).alias("found"),
            col("count").alias("attempts_deleted"),
            col("entries_removed").alias("entries_deleted"),
            lit(attempts_left).cast("bigint").alias("attempts_left"),
            lit(entries_left).cast("bigint").alias("entries_left"),
        )
    )


def entries_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored entries with their source file names."""
    tables = Tables(spark, data_dir)
    return control.with_file_names(tables[ENTRIES], tables[FILE_LOG])


def _load_in_batches(
    loader: BatchLoader, files: DataFrame, files_per_batch: int
) -> DataFrame:
    """Load `files` in file name order, publishing after each batch."""
    warehouse = loader.warehouse
    outcomes = [create_empty_table(warehouse.spark, OUTCOME_SCHEMA)]
    with (
        scratch_tables(warehouse.spark) as materialize_scratch,
        loader.prepare(
            iter_file_batches(files, files_per_batch, materialize_scratch)
        ) as batches,
    ):
        for batch in batches:
            outcomes.append(loader.load(batch))
            warehouse.publish()
            if len(outcomes) > _MAX_LAZY_OUTCOMES:
                outcomes = [materialize(union_all(outcomes))]
    if not warehouse.version:
        warehouse.publish()
    return union_all(outcomes)
