"""Approximate aggregations, sampling and statistical models over the entries."""

from settlebook.plans.insights.jobs import (
    approx_busiest_stores,
    approx_distinct_cards,
    approx_ticket_quantiles,
    audit_sample,
    forecast_daily_fees,
    late_settlement_risk,
    unusual_fee_alerts,
    unusual_trading_days,
)

__all__ = [
    "approx_busiest_stores",
    "approx_distinct_cards",
    "approx_ticket_quantiles",
    "audit_sample",
    "forecast_daily_fees",
    "late_settlement_risk",
    "unusual_fee_alerts",
    "unusual_trading_days",
]
