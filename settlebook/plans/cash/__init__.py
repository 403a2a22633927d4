"""Receivables and their reconciliation with till receipts and bank statements."""

from settlebook.plans.cash.jobs import (
    close_monthly_receivables,
    days_to_cash,
    early_settlement_rate,
    expected_cash_calendar,
    explain_bank_credits,
    forecast_vs_settlement,
    installment_plan_check,
    match_receipts_without_nsu,
    possible_double_charges,
    receivable_operations,
    receivables_aging,
    reconcile_bank_credits,
    reconcile_receipts,
    revised_receivables,
    trace_sales_to_bank,
)

__all__ = [
    "close_monthly_receivables",
    "days_to_cash",
    "early_settlement_rate",
    "expected_cash_calendar",
    "explain_bank_credits",
    "forecast_vs_settlement",
    "installment_plan_check",
    "match_receipts_without_nsu",
    "possible_double_charges",
    "receivable_operations",
    "receivables_aging",
    "reconcile_bank_credits",
    "reconcile_receipts",
    "revised_receivables",
    "trace_sales_to_bank",
]
