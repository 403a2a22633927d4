"""Pricing jobs for fee negotiations: simulating alternative rates and auditing contract rates."""

import logging

from pyspark.sql import DataFrame, SparkSession

from settlebook import defaults
from settlebook.operators import simulation, store_rates
from settlebook.operators.simulation import RateCard
from settlebook.sources.schemas import ENTRIES
from settlebook.sources.scratch import materialize, write_output
from settlebook.sources.tables import Tables

log = logging.getLogger(__name__)


def simulate_rate_change(
    spark: SparkSession,
    data_dir: str,
    *,
    rate_card: RateCard = defaults.PROPOSED_RATE_CARD,
    output_dir: str | None = None,
) -> DataFrame:
    """Reprice historical sales under a rate card, by month, product and installment kind.

    The sum of all fee differences is written as `total_impact`. A malformed rate card is rejected.
    """
    tables = Tables(spark, data_dir)
    repriced = materialize(
        simulation.reprice(tables[ENTRIES], tables["dim_product"], rate_card)
    )
    impact = write_output(simulation.total_impact(repriced), output_dir, "total_impact")
    log.info("total impact of the rate card: %s", impact.first().total_impact)
    return repriced.orderBy("txn_month", "product", "installment_kind")


def simulate_rate_change_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    rate_card: RateCard = defaults.PROPOSED_RATE_CARD,
) -> DataFrame:
    """Return a monthly series of current and proposed fees for charting, with the total impact."""
    tables = Tables(spark, data_dir)
    repriced = simulation.reprice(tables[ENTRIES], tables["dim_product"], rate_card)
    return simulation.summarize_by_month(repriced).orderBy("txn_month")


def rate_card_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    rate_card: RateCard = defaults.PROPOSED_RATE_CARD,
) -> DataFrame:
    """Compute each rate's break-even level and value per basis point, to inform a counter-offer."""
    tables = Tables(spark, data_dir)
    return simulation.compute_rate_sensitivity(
        tables[ENTRIES], tables["dim_product"], rate_card
    )


def validate_rate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the proposed rate cards for gaps, duplicates and unknown labels before simulating."""
    tables = Tables(spark, data_dir)
    return simulation.validate_scenarios(
        tables["rate_scenarios"], tables["dim_product"]
    )


def simulate_all_scenarios(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reprice historical sales under every valid rate card, aggregated by month.

    Invalid rate cards are written, with their validation errors, as `rejected_scenarios`.
    """
    tables = Tables(spark, data_dir)
    scenarios = tables["rate_scenarios"]
    dim_product = tables["dim_product"]
    rejected = simulation.validate_scenarios(scenarios, dim_product).where(
        "NOT is_valid"
    )
    write_output(rejected, output_dir, "rejected_scenarios")
    return simulation.summarize_scenarios_by_month(
        tables[ENTRIES], dim_product, scenarios
    )


def rank_rate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the valid rate cards by total impact, with their worst month and main product."""
    tables = Tables(spark, data_dir)
    scenarios = tables["rate_scenarios"]
    dim_product = tables["dim_product"]
    return simulation.rank_scenarios(tables[ENTRIES], dim_product, scenarios)


def best_scenario_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest valid rate card for each store, given its sales mix."""
    tables = Tables(spark, data_dir)
    return simulation.find_cheapest_scenarios(tables[ENTRIES], tables["rate_scenarios"])


def negotiation_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's effective rate with the peer median, and compute its fee at the median."""
    return store_rates.compute_peer_benchmark(Tables(spark, data_dir)[ENTRIES])


def contract_rate_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Audit each fee against the contract rate in effect that day, and total by store and month.

    Sales that warrant a fee refund claim are written as `overcharged_sales`.
    """
    tables = Tables(spark, data_dir)
    priced = store_rates.apply_contract_rates(tables[ENTRIES], tables["contract_rates"])
    findings = materialize(store_rates.build_audit_findings(priced))
    write_output(
        store_rates.overcharged_sales(findings), output_dir, "overcharged_sales"
    )
    return store_rates.summarize_overcharges(findings)


def fit_fee_schedule(
    spark: SparkSession, data_dir: str, *, min_sales: int = 10
) -> DataFrame:
    """Estimate the percentage rate and fixed fee that each store actually pays per product."""
    return store_rates.fit_fee_schedules(Tables(spark, data_dir)[ENTRIES], min_sales)
