"""Extract file inventory and load monitoring."""

from settlebook.plans.control.jobs import (
    archive_file_inventory,
    current_file_status,
    load_quality_monitor,
    missing_file_sequences,
    reconcile_file_inventory,
    stored_file_totals,
)

__all__ = [
    "archive_file_inventory",
    "current_file_status",
    "load_quality_monitor",
    "missing_file_sequences",
    "reconcile_file_inventory",
    "stored_file_totals",
]
