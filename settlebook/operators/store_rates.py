"""Audit stores' effective rates against their contracts and benchmark them against peers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    max_by,
    regr_intercept,
    regr_slope,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from settlebook.functions.money import TOTAL_TYPE, fee_at_rate, sum_amount
from settlebook.functions.terms import PRICE_KEY, SALE_KEY, fee, installment_kind
from settlebook.operators.joins import lookup_join
from settlebook.operators.ordering import with_exact_median
from settlebook.operators.sales import (
    deduplicate_sales,
    aggregate_fee_totals,
    mdr_percent,
    get_positive_sales,
    sale_fee,
)


def build_rate_histories(contract_rates: DataFrame) -> DataFrame:
    """Build a chronological (valid_from, rate) `history` per store, product and installment kind.

    Rates with the same valid_from are deduplicated to the one entered last, so a history has at
    most one item per day regardless of the number of corrections.
    """
    return (
        contract_rates.dropna(subset="rate")
        .groupBy(*PRICE_KEY, "valid_from")
        .agg(max_by("rate", "rate_id").alias("rate"))
        .groupBy(*PRICE_KEY)
        .agg(sort_array(collect_list(struct("valid_from", "rate"))).alias("history"))
    )


def _rate_as_of(as_of: Column, history: Column) -> Column:
    """Binary search `history` for the rate in effect on `as_of`; null if there is none."""

    def advance_index(index: Column, exponent: Column) -> Column:
        probe_index = index + F.pow(2, exponent).cast("int")
        return when(
            try_element_at(history, probe_index)["valid_from"] <= as_of, probe_index
        ).otherwise(index)

    exponents = sequence(ceil(log2(array_size(history))), lit(0))
    matched_rate = get(history, aggregate(exponents, lit(0), advance_index) - 1)
    # Fast path: most sales fall under the latest rate, which needs no search.
    latest_rate = element_at(history, -1)
    return when(latest_rate["valid_from"] <= as_of, latest_rate).otherwise(
        matched_rate
    )["rate"]


def apply_contract_rates(entries: DataFrame, contract_rates: DataFrame) -> DataFrame:
    """Return each sale with its point-in-time contract rate and excess fee; null without a rate."""
    priced_sales = lookup_join(
        deduplicate_sales(entries),
        build_rate_histories(contract_rates),
        PRICE_KEY,
        "left",
        spread_by=["txn_nsu", "txn_date", "gross_amt"],
        key_source=entries.withColumn("installment_kind", installment_kind()),
    ).withColumn("agreed_rate", _rate_as_of(col("txn_date"), col("history")))
    excess = fee() - F.round(fee_at_rate("gross_amt", "agreed_rate"), 2)
    return priced_sales.select(
        *SALE_KEY,
        "txn_month",
        sale_fee(),
        "agreed_rate",
        excess.cast(TOTAL_TYPE).alias("excess"),
    )


def build_audit_findings(priced_sales: DataFrame) -> DataFrame:
    """Aggregate `apply_contract_rates` output by store and month, with a row per `overcharged` sale.

    This retains everything the audit needs and is much smaller than one row for every sale.
    """
    excess = col("excess")
    overcharged = when(excess > 0, struct(*priced_sales.columns)).alias("overcharged")
    return priced_sales.groupBy("store_id", "txn_month", overcharged).agg(
        count("*").alias("sales"),
        count_if(isnull("agreed_rate")).alias("unpriced_sales"),
        sum_amount(when(excess < 0, excess)).alias("undercharged_amt"),
    )


def overcharged_sales(findings: DataFrame) -> DataFrame:
    """Return the sales in `build_audit_findings` output whose fee exceeds the contract fee."""
    return findings.where(isnotnull("overcharged")).select("overcharged.*")


def summarize_overcharges(findings: DataFrame) -> DataFrame:
    """Sum the overcharges and undercharges in `build_audit_findings` output by store and month."""
    return findings.groupBy("store_id", "txn_month").agg(
        F.sum("sales").alias("sales"),
        F.sum("unpriced_sales").alias("unpriced_sales"),
        count("overcharged.excess").alias("overcharged_sales"),
        sum_amount("overcharged.excess").alias("overcharged_amt"),
        sum_amount("undercharged_amt").alias("undercharged_amt"),
    )


def compute_peer_benchmark(entries: DataFrame) -> DataFrame:
    """Compare each store's effective rate with the median for its product and installment kind."""
    rates = (
        aggregate_fee_totals(deduplicate_sales(entries), *PRICE_KEY)
        .where(col("gross_total") > 0)
        .select(*PRICE_KEY, "gross_total", "fee_total", mdr_percent())
    )
    peer_group_key = ["product", "installment_kind"]
    return with_exact_median(rates, peer_group_key, "mdr_percent", ["store_id"]).select(
        *rates.columns,
        col("group_size").alias("peers"),
        col("median").alias("median_percent"),
        (col("gross_total").cast("double") * col("median") / 100).alias(
            "fee_at_median"
        ),
    )


def fit_fee_schedules(entries: DataFrame, min_sales: int) -> DataFrame:
    """Fit fee = a + b * gross by least squares for each store, product and installment kind.

    rate_percent is 100 * b and fee_at_100 is the predicted fee on a sale of 100, so the fixed fee
    a is their difference. A fit requires at least `min_sales` sales with positive amounts and at
    least two distinct amounts.
    """
    regression_cols = fee().cast("double"), col("gross_amt").cast("double")
    return (
        get_positive_sales(entries)
        .groupBy(*PRICE_KEY)
        .agg(
            count("*").alias("sales"),
            (100 * regr_slope(*regression_cols)).alias("rate_percent"),
            (
                regr_intercept(*regression_cols) + 100 * regr_slope(*regression_cols)
            ).alias("fee_at_100"),
            (F.min("gross_amt") < F.max("gross_amt")).alias("amounts_vary"),
        )
        .where((col("sales") >= min_sales) & col("amounts_vary"))
        .drop("amounts_vary")
    )
