"""Simulate fees on historical sales under proposed rate cards.

Fees are proportional to volume, so sales are aggregated once and only the totals are repriced.
The compute cost of an extra scenario is therefore independent of the number of sales. If a card
has no rate for a product and installment kind, the actual fee is used.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    rank,
    struct,
    try_element_at,
    when,
)

from settlebook.functions.money import (
    EXACT_FEE_TYPE,
    RATE_TYPE,
    fee_at_rate,
    percent,
    sum_amount,
)
from settlebook.functions.terms import INSTALLMENTS, PRICE_KEY, SINGLE_PAYMENT
from settlebook.operators.fees import aggregate_dated_transactions
from settlebook.operators.frames import repartition_across_tasks
from settlebook.operators.joins import lookup_join
from settlebook.operators.sales import deduplicate_sales, aggregate_fee_totals

# Maps product -> installment kind -> percent rate, given as a number or nested under RATE_KEY.
RateCard = Mapping[str, Mapping[str, object]]
RATE_KEY = "mdr_percentual"

_INSTALLMENT_KINDS = [SINGLE_PAYMENT, INSTALLMENTS]
_BASIS_POINT = Decimal("0.01")


def flatten_rate_card(rate_card: RateCard) -> dict[tuple[str, str], Decimal]:
    """Return rates keyed by (product, installment kind). Raise ValueError for a malformed card."""
    rates = {}
    for product, rates_by_kind in _require_label_mapping(
        rate_card, "a rate card"
    ).items():
        for kind, raw_rate in _require_label_mapping(
            rates_by_kind, f"the rates of {product}"
        ).items():
            value = (
                raw_rate.get(RATE_KEY) if isinstance(raw_rate, Mapping) else raw_rate
            )
            if isinstance(value, bool) or not isinstance(value, int | float | Decimal):
                raise ValueError(
                    f"the rate of {product}, {kind} is not a number: {raw_rate!r}"
                )
            # Round to ten decimal places to remove floating-point error, e.g. from 1.74 - 0.1.
            rate = Decimal(f"{value:.10f}")
            if not rate.is_finite() or abs(rate) >= 100_000 or rate != round(rate, 4):
                raise ValueError(
                    f"the rate of {product}, {kind} does not fit {RATE_TYPE}: {value}"
                )
            rates[product, kind] = round(rate, 4)
    return rates


def _require_label_mapping(value: object, description: str) -> Mapping:
    if not isinstance(value, Mapping) or not all(
        isinstance(label, str) for label in value
    ):
        raise ValueError(
            f"{description} must be a mapping with text keys, not {value!r}"
        )
    return value


def _card_rate(rate_card: RateCard) -> Column:
    """Look up the rate for a row's product and installment kind; null if not in `rate_card`."""
    product_col = col("product")
    kind_col = col("installment_kind")
    rate_exprs = (
        when((product_col == product) & (kind_col == kind), rate)
        for (product, kind), rate in flatten_rate_card(rate_card).items()
    )
    return coalesce(*rate_exprs, lit(None)).cast(RATE_TYPE)


def _with_fees(rated_totals: DataFrame) -> DataFrame:
    """Add volume, current_fee, proposed_fee and the fee difference to totals that have a `rate`."""
    proposed_fee = coalesce(fee_at_rate("gross_total", "rate"), "fee_total").cast(
        EXACT_FEE_TYPE
    )
    return rated_totals.withColumns(
        {
            "volume": col("gross_total"),
            "current_fee": col("fee_total"),
            "proposed_fee": proposed_fee,
            "difference": (proposed_fee - col("fee_total")).cast(EXACT_FEE_TYPE),
        }
    ).drop("gross_total", "fee_total")


def _exact_sum(column: Column | str) -> Column:
    return F.sum(column).cast(EXACT_FEE_TYPE)


def _fee_aggregates() -> list[Column]:
    return [
        sum_amount("current_fee").alias("current_fee"),
        _exact_sum("proposed_fee").alias("proposed_fee"),
        _exact_sum("difference").alias("difference"),
    ]


def _compute_monthly_totals(entries: DataFrame, dim_product: DataFrame) -> DataFrame:
    return aggregate_dated_transactions(
        entries, dim_product, "txn_month", "product", "installment_kind"
    )


def reprice(
    entries: DataFrame, dim_product: DataFrame, rate_card: RateCard
) -> DataFrame:
    """Compute current and proposed fees by month, product and installment kind."""
    totals = _compute_monthly_totals(entries, dim_product)
    return _with_fees(totals.withColumn("rate", _card_rate(rate_card))).drop("rate")


def total_impact(repriced: DataFrame) -> DataFrame:
    """Return one row with the total fee difference, which is null if there are no transactions."""
    return repriced.agg(_exact_sum("difference").alias("total_impact"))


def summarize_by_month(repriced: DataFrame) -> DataFrame:
    """Aggregate `reprice` output by month and add the total impact to every row."""
    # The unpartitioned window has only one row per month.
    impact = F.sum("difference").over(Window.partitionBy())
    return (
        repriced.groupBy("txn_month")
        .agg(sum_amount("volume").alias("volume"), *_fee_aggregates())
        .withColumn("total_impact", impact.cast(EXACT_FEE_TYPE))
    )


def compute_rate_sensitivity(
    entries: DataFrame, dim_product: DataFrame, rate_card: RateCard
) -> DataFrame:
    """Compute the proposed rate's fee impact and sensitivity by product and installment kind.

    break_even_percent is the rate that leaves fees unchanged. fee_per_basis_point is the change
    in fees for each 0.01 percentage point change in the rate.
    """
    totals = aggregate_dated_transactions(
        entries, dim_product, "product", "installment_kind"
    )
    return _with_fees(totals.withColumn("rate", _card_rate(rate_card))).select(
        "product",
        "installment_kind",
        "volume",
        col("rate").alias("proposed_rate"),
        percent("current_fee", "volume").alias("break_even_percent"),
        "difference",
        fee_at_rate("volume", lit(_BASIS_POINT)).alias("fee_per_basis_point"),
    )


def _aggregate_scenario_keys(scenarios: DataFrame) -> DataFrame:
    """Aggregate by scenario, product and installment kind as input to `_scenario_error_counts`."""
    return (
        scenarios.groupBy("scenario", "product", "installment_kind")
        .agg(
            count("*").alias("key_rows"),
            count_if(isnull("rate")).alias("null_rates"),
            F.max("rate").alias("rate"),
        )
        .withColumn("has_key", isnotnull("product") & isnotnull("installment_kind"))
    )


def _scenario_error_counts() -> list[Column]:
    has_key = col("has_key")
    key_rows = col("key_rows")
    return [
        F.sum(when(has_key, col("null_rates")).otherwise(key_rows)).alias(
            "incomplete_rows"
        ),
        count_if(has_key & (key_rows > 1)).alias("repeated_keys"),
    ]


def _is_valid() -> Column:
    return (col("incomplete_rows") == 0) & (col("repeated_keys") == 0)


def validate_scenarios(scenarios: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Count errors per scenario. Nulls and duplicate keys invalidate it; unknown labels do not."""
    is_matched = isnotnull("is_known") & col("installment_kind").isin(
        _INSTALLMENT_KINDS
    )
    unmatched_rows = when(col("has_key") & ~is_matched, col("key_rows")).otherwise(0)
    return (
        _aggregate_scenario_keys(scenarios)
        .join(
            dim_product.select("product", lit(True).alias("is_known")),
            "product",
            "left",
        )
        .groupBy("scenario")
        .agg(
            F.sum("key_rows").alias("rate_rows"),
            *_scenario_error_counts(),
            F.sum(unmatched_rows).alias("unmatched_rows"),
        )
        .withColumn("is_valid", _is_valid())
    )


def _build_rate_maps(scenarios: DataFrame) -> DataFrame:
    """Build a product-to-rate map, possibly empty, for each valid scenario and installment kind."""
    rate_entry = struct("installment_kind", "product", "rate")
    matching_rates = F.filter(
        "card", lambda item: item.installment_kind == col("installment_kind")
    )
    return (
        _aggregate_scenario_keys(scenarios)
        .groupBy("scenario")
        .agg(*_scenario_error_counts(), collect_list(rate_entry).alias("card"))
        .where(_is_valid())
        .select(
            "scenario",
            "card",
            explode(lit(_INSTALLMENT_KINDS)).alias("installment_kind"),
        )
        .select(
            "scenario",
            "installment_kind",
            map_from_arrays(matching_rates["product"], matching_rates["rate"]).alias(
                "rates"
            ),
        )
    )


def _reprice_by_scenario(
    totals: DataFrame, scenarios: DataFrame, spread_by: str
) -> DataFrame:
    """Reprice the fee totals for each product and installment kind under every valid scenario."""
    totals_with_rates = lookup_join(
        totals, _build_rate_maps(scenarios), ["installment_kind"], spread_by=[spread_by]
    )
    return _with_fees(
        totals_with_rates.withColumn("rate", try_element_at("rates", "product"))
    )


def summarize_scenarios_by_month(
    entries: DataFrame, dim_product: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Compute monthly current and proposed fees for every valid scenario."""
    return (
        _reprice_by_scenario(
            _compute_monthly_totals(entries, dim_product), scenarios, "txn_month"
        )
        .groupBy("scenario", "txn_month")
        .agg(
            sum_amount("volume").alias("volume"),
            sum_amount(when(isnotnull("rate"), col("volume"))).alias("repriced_volume"),
            *_fee_aggregates(),
        )
    )


def rank_scenarios(
    entries: DataFrame, dim_product: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Rank valid scenarios by ascending cost, with peak-impact month and most affected product."""
    grouping_sets = [["scenario", "txn_month"], ["scenario", "product"]]
    impacts = (
        _reprice_by_scenario(
            _compute_monthly_totals(entries, dim_product), scenarios, "txn_month"
        )
        .groupingSets(grouping_sets, "scenario", "txn_month", "product")
        .agg(_exact_sum("difference").alias("impact"))
    )
    impact = col("impact")
    is_month_row = isnull("product")
    month_sort_key = when(is_month_row, struct(-impact, "txn_month"))
    product_sort_key = when(~is_month_row, struct(-F.abs(impact), "product"))
    impact_sum = _exact_sum(when(is_month_row, impact))
    # The unpartitioned ranking window has only one row per scenario.
    return (
        impacts.groupBy("scenario")
        .agg(
            impact_sum.alias("total_impact"),
            (impact_sum.cast("double") / count_if(is_month_row)).alias(
                "monthly_average"
            ),
            min_by("txn_month", month_sort_key).alias("peak_month"),
            min_by("product", product_sort_key).alias("top_product"),
        )
        .withColumn("cost_rank", rank().over(Window.orderBy("total_impact")))
    )


def find_cheapest_scenarios(entries: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Find the valid scenario with the lowest fees on each store's sales."""
    # Repartition by store before the join fan-out so the expanded rows are never shuffled.
    totals = repartition_across_tasks(
        aggregate_fee_totals(deduplicate_sales(entries), *PRICE_KEY), "store_id"
    )
    scenario_cost = struct("proposed_fee", "scenario", "current_fee", "difference")
    return (
        _reprice_by_scenario(totals, scenarios, "store_id")
        .groupBy("store_id", "scenario")
        .agg(*_fee_aggregates())
        .groupBy("store_id")
        .agg(F.min(scenario_cost).alias("best"))
        .select(
            "store_id",
            col("best.scenario").alias("best_scenario"),
            "best.current_fee",
            "best.proposed_fee",
            (-col("best.difference")).alias("saving"),
        )
    )
