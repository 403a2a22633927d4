"""Reports on the merchant discount rate (MDR): the fee that the acquirer keeps from each sale.

A sale's amounts repeat on each of its entries, so every report deduplicates entries into
transactions before aggregating. Dimensions are joined to the aggregates, never to the entries.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    isnull,
    last_day,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from settlebook.functions.money import TOTAL_TYPE, as_total, percent, sum_amount
from settlebook.functions.terms import (
    ENTRY_ORDER,
    fee,
    is_credit,
    is_debit,
    is_early,
    latest_by,
    txn_month,
)
from settlebook.operators.sales import (
    deduplicate_sales,
    aggregate_fee_totals,
    mdr_percent,
    get_positive_sales,
    fee_rollup_aggregates,
)

# Transaction deduplication keys. The product report ignores store and date; the time series
# reports add the date and installment count; the brand report adds the payment form.
PRODUCT_TRANSACTION_KEY = ["txn_nsu", "gross_amt", "net_amt", "product"]
DATED_TRANSACTION_KEY = [*PRODUCT_TRANSACTION_KEY, "txn_date", "installment_total"]
BRAND_TRANSACTION_KEY = [
    "txn_nsu",
    "store_id",
    "txn_date",
    "brand",
    "product_kind",
    "capture_mode",
    "installment_total",
    "gross_amt",
    "net_amt",
]


def filter_by_month(entries: DataFrame, month: date) -> DataFrame:
    """Filter entries by transaction month. Return no rows unless `month` is the first of a month."""
    if month.day != 1:
        return entries.where(lit(False))
    # A range filter on the raw column lets Parquet predicate pushdown skip other months.
    return entries.where(col("txn_date").between(month, last_day(lit(month))))


def by_product(entries: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute the transaction count, totals and MDR for each product in `dim_product`."""
    transactions = deduplicate_sales(entries, PRODUCT_TRANSACTION_KEY)
    return (
        aggregate_fee_totals(transactions, "product", count_as="transactions")
        .join(dim_product, "product")
        .select(
            "product",
            "description",
            "transactions",
            "gross_total",
            as_total(col("gross_total") - col("fee_total")).alias("net_total"),
            "fee_total",
            mdr_percent(),
        )
    )


def aggregate_dated_transactions(
    entries: DataFrame, dim_product: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate transactions, gross_total and fee_total by `keys`, which must include product.

    Products missing from `dim_product` are excluded.
    """
    totals = aggregate_fee_totals(
        deduplicate_sales(entries, DATED_TRANSACTION_KEY),
        *keys,
        count_as="transactions",
    )
    return totals.join(dim_product, "product").select(*totals.columns)


def recent_mdr(
    entries: DataFrame, dim_product: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Compute MDR per product and installment kind from `days` before `as_of` through `as_of`."""
    recent_entries = entries.where(
        col("txn_date").between(as_of - timedelta(days), as_of)
    )
    totals = aggregate_dated_transactions(
        recent_entries, dim_product, "product", "installment_kind"
    )
    return totals.select("*", mdr_percent())


def by_brand_and_payment_form(entries: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Compute MDR per brand in `dim_payment` by product kind, capture mode and installment kind."""
    payment_form_cols = ["product_kind", "capture_mode", "installment_kind"]
    metrics = ["transactions", "gross_total", "fee_total", mdr_percent()]
    transactions = deduplicate_sales(entries, BRAND_TRANSACTION_KEY)
    return (
        aggregate_fee_totals(
            transactions, "brand", *payment_form_cols, count_as="transactions"
        )
        .join(dim_payment, "brand")
        .select("brand", "payment_kind", *payment_form_cols, *metrics)
    )


def by_store(entries: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Compute MDR per store and month, with the store's payee where available."""
    metrics = ["sales", "gross_total", "fee_total", mdr_percent()]
    return (
        aggregate_fee_totals(deduplicate_sales(entries), "store_id", "txn_month")
        .join(dim_store, "store_id", "left")
        .select("store_id", "txn_month", "pay_merchant", "pay_tax_id", *metrics)
    )


def by_calendar(entries: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute volume and MDR by the date dimension's year, month and weekday."""
    gross_per_day = col("gross_total").cast("double") / col("trading_days")
    return (
        aggregate_fee_totals(
            deduplicate_sales(entries), col("txn_date").alias("cal_date")
        )
        .join(dim_date, "cal_date")
        .groupBy("cal_year", "cal_month", "weekday")
        .agg(count("*").alias("trading_days"), *fee_rollup_aggregates())
        .select("*", mdr_percent(), gross_per_day.alias("gross_per_day"))
    )


def by_ticket_band(entries: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Compute MDR per product and ticket size band, from band_from to the next bound (exclusive).

    Fixed charges and minimum fees appear as a higher rate in the lower bands.
    """
    band_from = lit(0)
    for bound in sorted(bounds):
        band_from = when(col("gross_amt") >= bound, bound).otherwise(band_from)
    totals = aggregate_fee_totals(
        get_positive_sales(entries), "product", band_from.alias("band_from")
    )
    return totals.select("*", mdr_percent())


def compute_product_shares(product_report: DataFrame) -> DataFrame:
    """Compute each product's fee, family fee and volume shares from a `by_product` report."""
    family = when(is_credit(), "credit").when(is_debit(), "debit").otherwise("other")
    # These windows stay small: one row per product in the dimension.
    total_fees = F.sum("fee_total").over(Window.partitionBy())
    total_volume = F.sum("gross_total").over(Window.partitionBy())
    family_fees = F.sum("fee_total").over(Window.partitionBy("family"))
    return product_report.withColumn("family", family).select(
        "product",
        "family",
        "fee_total",
        percent("fee_total", total_fees).alias("fee_share"),
        percent(family_fees, total_fees).alias("family_fee_share"),
        percent("gross_total", total_volume).alias("volume_share"),
    )


def most_expensive(product_report: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products with the highest MDR in a `by_product` report, ranked from 1."""
    rank = row_number().over(Window.orderBy(desc("mdr_percent"), "product"))
    return (
        product_report.where(col("gross_total") != 0)
        .select(
            rank.alias("rate_rank"),
            "product",
            "gross_total",
            "fee_total",
            "mdr_percent",
        )
        .where(col("rate_rank") <= top_n)
    )


def _lag_months(column: str, months: int, partition_cols: list[str]) -> Column:
    """Lag `column` by exactly `months` calendar months, returning null if that month has no row."""
    month_index = year("txn_month") * 12 + F.month("txn_month")
    lag_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(month_index)
        .rangeBetween(-months, -months)
    )
    return F.max(column).over(lag_window)


def monthly_mdr_trend(entries: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute each product's monthly MDR with month-over-month and year-over-year comparisons."""
    series_cols = ["product"]
    ytd_window = Window.partitionBy(*series_cols, year("txn_month")).orderBy(
        "txn_month"
    )
    fee_change = col("fee_total") - _lag_months("fee_total", 1, series_cols)
    return (
        aggregate_dated_transactions(entries, dim_product, *series_cols, "txn_month")
        .select("*", mdr_percent())
        .withColumns(
            {
                "previous_month_percent": _lag_months("mdr_percent", 1, series_cols),
                "previous_year_percent": _lag_months("mdr_percent", 12, series_cols),
                "fee_change": fee_change.cast(TOTAL_TYPE),
                "fee_year_to_date": F.sum("fee_total")
                .over(ytd_window)
                .cast(TOTAL_TYPE),
            }
        )
    )


def decompose_fee_changes(entries: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Decompose month-over-month fee changes into additive volume, rate and mix effects.

    volume_effect is the volume change at the previous month's overall rate. rate_effect is the
    extra cost of each product and installment kind relative to its own rate that month.
    mix_effect is the residual: sales shifting between low- and high-rate products, or to
    products with no sales in the previous month.
    """
    series_cols = ["product", "installment_kind"]
    gross = col("gross_total").cast("double")
    fees = col("fee_total").cast("double")

    def fee_at_previous_rate(partition_cols: list[str]) -> Column:
        previous_fees, previous_gross = (
            _lag_months(column, 1, partition_cols).cast("double")
            for column in ("fee_total", "gross_total")
        )
        return gross * try_divide(previous_fees, previous_gross)

    # All window partitions stay small: one row per month.
    monthly_totals = (
        aggregate_dated_transactions(entries, dim_product, *series_cols, "txn_month")
        .withColumn(
            "rate_effect", coalesce(fees - fee_at_previous_rate(series_cols), lit(0.0))
        )
        .groupBy("txn_month")
        .agg(
            *fee_rollup_aggregates("transactions"),
            F.sum("rate_effect").alias("rate_effect"),
        )
        .withColumns(
            {
                "previous_fee": _lag_months("fee_total", 1, []),
                "at_last_rate": fee_at_previous_rate([]),
            }
        )
    )
    return monthly_totals.dropna(subset="at_last_rate").select(
        "txn_month",
        "fee_total",
        (col("fee_total") - col("previous_fee")).cast(TOTAL_TYPE).alias("fee_change"),
        (col("at_last_rate") - col("previous_fee")).alias("volume_effect"),
        (fees - col("at_last_rate") - col("rate_effect")).alias("mix_effect"),
        "rate_effect",
    )


def rollup(entries: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute MDR by month, product and installment kind (depth 3), with subtotals up to depth 0."""
    levels = ["txn_month", "product", "installment_kind"]
    depth = len(levels) - bit_count(grouping_id())
    return (
        aggregate_dated_transactions(entries, dim_product, *levels)
        .rollup(*levels)
        .agg(depth.alias("depth"), *fee_rollup_aggregates("transactions"))
        .select(
            "depth", *levels, "transactions", "gross_total", "fee_total", mdr_percent()
        )
    )


def compute_all_in_cost(entries: DataFrame) -> DataFrame:
    """Compute total fees, their itemised components and early settlement fees per month and product.

    Each transaction counts once, using its latest entry. Each installment contributes the fee
    from its latest early settlement.
    """
    transaction_key = ["txn_nsu", "store_id", "txn_date"]
    sale_cols = [
        "product",
        "gross_amt",
        "net_amt",
        "interchange_fee_amt",
        "admin_fee_amt",
    ]
    early_fees = (
        entries.where(is_early())
        .groupBy(*transaction_key, "installment_no")
        .agg(latest_by(ENTRY_ORDER, "prepay_fee_amt").alias("early"))
        .groupBy(*transaction_key)
        .agg(F.sum("early.prepay_fee_amt").alias("early_fee"))
    )
    unitemised_fee = fee() - col("interchange_fee_amt") - col("admin_fee_amt")
    all_in_fees = col("fee_total") + col("early_fee_total")
    return (
        entries.groupBy(*transaction_key)
        .agg(latest_by(ENTRY_ORDER, *sale_cols).alias("sale"))
        .join(early_fees, transaction_key, "left")
        .select(txn_month().alias("txn_month"), "sale.*", "early_fee")
        .groupBy("txn_month", "product")
        .agg(
            sum_amount("gross_amt").alias("gross_total"),
            sum_amount(fee()).alias("fee_total"),
            sum_amount("interchange_fee_amt").alias("interchange_total"),
            sum_amount("admin_fee_amt").alias("admin_total"),
            sum_amount(unitemised_fee).alias("unitemised_total"),
            sum_amount("early_fee").alias("early_fee_total"),
        )
        .withColumn("all_in_percent", percent(all_in_fees, "gross_total"))
    )


def build_monthly_report(entries: DataFrame) -> DataFrame:
    """Aggregate sales, gross_total and fee_total per month and product.

    Products missing from the dimension are included.
    """
    return aggregate_fee_totals(deduplicate_sales(entries), "txn_month", "product")


def flag_restatements(report: DataFrame, previous_report: DataFrame) -> DataFrame:
    """Flag each `build_monthly_report` row as new, restated or unchanged since `previous_report`."""
    join_keys = ["txn_month", "product"]
    metrics = struct("sales", "gross_total", "fee_total")
    state = when(isnull("before"), "new").when(col("before") == metrics, "unchanged")
    return report.join(
        previous_report.select(*join_keys, metrics.alias("before")), join_keys, "left"
    ).select(
        *report.columns,
        col("before.fee_total").alias("previous_fee"),
        state.otherwise("restated").alias("refresh_state"),
    )
