"""Jobs that inspect and validate extract files without loading them."""

from settlebook.plans.extracts.jobs import (
    check_extract_files,
    check_record_numbers,
    duplicate_extract_files,
    invalid_code_report,
    preview_extract_details,
    quarantine_bad_records,
    read_extract_details,
    read_extract_summaries,
    reconcile_control_totals,
    reconcile_lot_totals,
    validate_extract_fields,
)

__all__ = [
    "check_extract_files",
    "check_record_numbers",
    "duplicate_extract_files",
    "invalid_code_report",
    "preview_extract_details",
    "quarantine_bad_records",
    "read_extract_details",
    "read_extract_summaries",
    "reconcile_control_totals",
    "reconcile_lot_totals",
    "validate_extract_fields",
]
