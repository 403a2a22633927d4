"""Merchant discount rate (MDR) reports and their materialized tables."""

from settlebook.plans.fees.jobs import (
    all_in_cost_breakdown,
    fee_change_drivers,
    mdr_by_brand_and_payment_form,
    mdr_by_calendar,
    mdr_by_day,
    mdr_by_product,
    mdr_by_product_for_month,
    mdr_by_store,
    mdr_by_ticket_band,
    mdr_last_30_days,
    mdr_monthly_evolution,
    mdr_rollup,
    mdr_share_by_product,
    top_products_by_mdr,
)
from settlebook.plans.fees.stored import (
    build_monthly_sales_table,
    read_monthly_sales,
    refresh_monthly_mdr,
)

__all__ = [
    "all_in_cost_breakdown",
    "build_monthly_sales_table",
    "fee_change_drivers",
    "mdr_by_brand_and_payment_form",
    "mdr_by_calendar",
    "mdr_by_day",
    "mdr_by_product",
    "mdr_by_product_for_month",
    "mdr_by_store",
    "mdr_by_ticket_band",
    "mdr_last_30_days",
    "mdr_monthly_evolution",
    "mdr_rollup",
    "mdr_share_by_product",
    "read_monthly_sales",
    "refresh_monthly_mdr",
    "top_products_by_mdr",
]
