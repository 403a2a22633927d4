"""Warehouse data quality audits and the export for reporting tools."""

import logging

from pyspark.sql import DataFrame, SparkSession

from settlebook.operators import audits, control, profiling
from settlebook.sources.schemas import ENTRIES, FILE_LOG
from settlebook.sources.scratch import materialize, write_output
from settlebook.sources.tables import Tables

log = logging.getLogger(__name__)


def profile_warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every star schema column: row, null and distinct counts, and string lengths.

    Logs a warning for each required column that contains nulls.
    """
    profile = materialize(profiling.profile_columns(Tables(spark, data_dir)))
    # Safe to collect: at most one row per schema column.
    for violation in profiling.find_null_violations(profile).collect():
        log.warning(
            "%s.%s is required but has %d nulls",
            violation.table_name,
            violation.column_name,
            violation.null_count,
        )
    return profile


def audit_check_constraints(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each value and length constraint.

    The keys of those rows are written to `violations`.
    """
    tables = Tables(spark, data_dir)
    violations = write_output(
        audits.find_check_violations(tables), output_dir, "violations"
    )
    return audits.summarize_checks(tables, violations)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores, products, brands and files referenced by entries but not in the warehouse."""
    return audits.find_foreign_key_violations(Tables(spark, data_dir))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness and count the files and entries loaded more than once."""
    return audits.check_key_uniqueness(Tables(spark, data_dir))


def audit_stray_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unfinished, superseded and unlogged load attempts that left orphaned entries."""
    tables = Tables(spark, data_dir)
    return control.find_orphaned_entries(tables[ENTRIES], tables[FILE_LOG])


def entry_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries whose gross, fee and net amounts do not reconcile, with the difference."""
    return audits.find_amount_mismatches(Tables(spark, data_dir)[ENTRIES])


def export_star_entries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join every entry to its dimensions and source file, and write the rows to `star_entries`."""
    return write_output(
        audits.star_entries(Tables(spark, data_dir)), output_dir, "star_entries"
    )
