"""Warehouse data quality audits and the export for reporting tools."""

from settlebook.plans.audits.jobs import (
    audit_check_constraints,
    audit_duplicate_keys,
    audit_foreign_keys,
    audit_stray_entries,
    entry_amount_check,
    export_star_entries,
    profile_warehouse_columns,
)

__all__ = [
    "audit_check_constraints",
    "audit_duplicate_keys",
    "audit_foreign_keys",
    "audit_stray_entries",
    "entry_amount_check",
    "export_star_entries",
    "profile_warehouse_columns",
]
