"""Jobs that inspect and validate extract files without loading them.

`source_dir` is a directory of raw extract files, or a data directory with an extract_lines table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from settlebook.operators import deliveries, records, validation
from settlebook.operators.validation import DEFAULT_EXPECTED_HEADER, ExpectedHeader
from settlebook.sources.scratch import materialize, write_output
from settlebook.sources.tables import read_lines


def read_extract_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every detail record into its 49 fields, without validation."""
    return records.parse_details(read_lines(spark, source_dir))


def read_extract_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per file with its header and trailer fields, line count and detail count."""
    return records.summarize_files(read_lines(spark, source_dir)).select(
        "file_name",
        "layout_version",
        "generated_on",
        "generated_time",
        "movement_id",
        "acquirer",
        "sender",
        "recipient",
        "processing_type",
        "total_records",
        "line_count",
        "details",
    )


def preview_extract_details(
    spark: SparkSession, source_dir: str, *, count: int = 5
) -> DataFrame:
    """Preview the main fields of the first `count` detail records in each file."""
    fields = ["store_id", "txn_nsu", "txn_date", "product", "gross_amt"]
    return records.get_first_details(read_lines(spark, source_dir), count, fields)


def check_extract_files(
    spark: SparkSession,
    source_dir: str,
    *,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER
) -> DataFrame:
    """Validate each file as a load would, and return its verdict and invalid fields."""
    bad_fields = array_join("bad_fields", "\n").alias("bad_fields")
    validation_results = validation.validate_files(
        read_lines(spark, source_dir), expected
    )
    return validation_results.select(
        "file_name", "verdict", "details", "bad_details", bad_fields
    )


def validate_extract_fields(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report each file's field violations with their counts and first occurrences.

    The typed detail records of files with no violations are written to `clean_details`.
    """
    details = records.filter_detail_lines(read_lines(spark, source_dir))
    violations = materialize(validation.summarize_field_violations(details))
    write_output(
        validation.clean_details(details, violations), output_dir, "clean_details"
    )
    return violations


def invalid_code_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each file's invalid codes and their line numbers, for follow-up with the acquirer."""
    return validation.find_invalid_codes(read_lines(spark, source_dir))


def quarantine_bad_records(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write invalid detail records and their rejection reasons to `quarantine` for repair."""
    invalid_records = validation.find_invalid_records(read_lines(spark, source_dir))
    return write_output(invalid_records, output_dir, "quarantine")


def reconcile_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each file's line count, detail count and amounts with its trailer totals."""
    return deliveries.control_totals(read_lines(spark, source_dir))


def reconcile_lot_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each lot with its own trailer to locate mismatched totals within a file."""
    return deliveries.lot_totals(read_lines(spark, source_dir))


def check_record_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Use record numbers to locate missing, duplicate or out-of-order lines in each file."""
    return deliveries.find_misnumbered_files(read_lines(spark, source_dir))


def duplicate_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find extracts that were redelivered under another name and would be loaded twice."""
    return deliveries.find_duplicate_files(read_lines(spark, source_dir))
