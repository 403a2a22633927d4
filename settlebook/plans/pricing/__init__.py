"""Rate simulations and contract audits."""

from settlebook.plans.pricing.jobs import (
    best_scenario_per_store,
    contract_rate_audit,
    fit_fee_schedule,
    negotiation_benchmark,
    rank_rate_scenarios,
    rate_card_sensitivity,
    simulate_all_scenarios,
    simulate_rate_change,
    simulate_rate_change_monthly,
    validate_rate_scenarios,
)

__all__ = [
    "best_scenario_per_store",
    "contract_rate_audit",
    "fit_fee_schedule",
    "negotiation_benchmark",
    "rank_rate_scenarios",
    "rate_card_sensitivity",
    "simulate_all_scenarios",
    "simulate_rate_change",
    "simulate_rate_change_monthly",
    "validate_rate_scenarios",
]
