"""Store grouping and segmentation."""

from settlebook.plans.stores.jobs import (
    merchant_groups,
    resolve_paying_store,
    store_segments,
)

__all__ = ["merchant_groups", "resolve_paying_store", "store_segments"]
