"""Jobs that load extract files into the star schema and maintain its tables."""

from settlebook.plans.loading.jobs import (
    daily_run,
    entries_by_file,
    load_and_report,
    load_folder,
    load_named_files,
    reload_files,
    resume_loads,
    withdraw_files,
)
from settlebook.plans.loading.maintenance import (
    clean_warehouse,
    compact_warehouse,
    store_attribute_conflicts,
    upsert_dim_date,
    upsert_dim_store,
    upsert_product_and_payment_dims,
)

__all__ = [
    "clean_warehouse",
    "compact_warehouse",
    "daily_run",
    "entries_by_file",
    "load_and_report",
    "load_folder",
    "load_named_files",
    "reload_files",
    "resume_loads",
    "store_attribute_conflicts",
    "upsert_dim_date",
    "upsert_dim_store",
    "upsert_product_and_payment_dims",
    "withdraw_files",
]
