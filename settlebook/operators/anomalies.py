"""Detect sales and days that deviate from a store's own baseline. No contract rate is needed.

Baselines are estimated with medians and quartiles, which are robust to the anomalies themselves.
Every store is evaluated, however small: one without its own baseline falls back to the global one.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    percentile,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
)

from settlebook.functions.money import percent, sum_amount
from settlebook.functions.terms import SALE_KEY, txn_month
from settlebook.operators.frames import repartition_across_tasks
from settlebook.operators.joins import lookup_join
from settlebook.operators.sales import deduplicate_sales, get_positive_sales, sale_fee
from settlebook.sources.scratch import materialize

# Below this amount, rounding and fixed charges distort a sale's rate.
MIN_INFORMATIVE_AMOUNT = 20
# In percentage points above the product's rate. Anything higher is anomalous, even if consistent.
MAX_MARKUP = 5
# Lower and upper bounds on the factor at which a day is flagged, whatever the store's variance.
_DAY_FACTORS = (3, 15)
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_QUARTILE_PROBABILITIES = [0.25, 0.5, 0.75]

_RATE_GROUP_KEY = ["product", "installment_kind"]


def _robust_stddev(quartiles: Column, min_stddev: float) -> Column:
    return greatest((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(min_stddev))


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _median(percentages: Column) -> Column:
    """Aggregate percentages to their median, clamping and rounding them to bound task memory."""
    return percentile(F.round(_clamp(percentages, -100, 100), 3), 0.5)


def detect_fee_anomalies(
    entries: DataFrame, tolerance: float, threshold: float
) -> DataFrame:
    """Return every sale with its expected fee, its store's daily gross, and alerts on both.

    The expected rate is the median for the product and installment kind plus the store's median
    markup; a fee is flagged if it deviates by more than `tolerance` percentage points. A day is
    flagged if its gross is more than `threshold` robust standard deviations from the store's
    median, on a log scale.
    """
    rate = when(col("gross_amt") > 0, percent("fee", "gross_amt"))
    sales = deduplicate_sales(entries).select(*SALE_KEY, "installment_kind", sale_fee())
    sales = materialize(sales.withColumn("rate", rate))
    informative_rate = when(col("gross_amt") >= MIN_INFORMATIVE_AMOUNT, col("rate"))
    product_rate = coalesce(_median(informative_rate), _median(col("rate")), lit(0.0))

    def join_baseline(
        df: DataFrame, baselines: DataFrame, join_key: list[str]
    ) -> DataFrame:
        return lookup_join(
            df, materialize(baselines), join_key, spread_by=SALE_KEY, key_source=sales
        )

    enriched = join_baseline(
        sales,
        sales.groupBy(*_RATE_GROUP_KEY).agg(product_rate.alias("norm")),
        _RATE_GROUP_KEY,
    )
    store_markup = coalesce(_median(informative_rate - col("norm")), lit(0.0))
    store_markup = (
        when(store_markup <= MAX_MARKUP, store_markup).otherwise(0.0).alias("habit")
    )
    enriched = join_baseline(
        enriched, enriched.groupBy("store_id").agg(store_markup), ["store_id"]
    )
    enriched = join_baseline(
        enriched,
        _flag_daily_gross_anomalies(sales, threshold),
        ["store_id", "txn_date"],
    )

    gross = col("gross_amt").cast("double")
    expected_fee = gross * (col("norm") + col("habit")) / 100
    fee_tolerance = (
        greatest(F.abs(gross), lit(MIN_INFORMATIVE_AMOUNT)) * tolerance / 100
    )
    exceeds_max_markup = coalesce(
        informative_rate - col("norm") > MAX_MARKUP, lit(False)
    )
    return enriched.select(
        *SALE_KEY,
        "fee",
        expected_fee.alias("expected_fee"),
        ((F.abs(col("fee") - expected_fee) > fee_tolerance) | exceeds_max_markup).alias(
            "fee_alert"
        ),
        "day_gross",
        "expected_day_gross",
        "day_alert",
    )


def _flag_daily_gross_anomalies(sales: DataFrame, threshold: float) -> DataFrame:
    """Flag outliers in each store's daily gross.

    A store whose median daily gross is not positive has no baseline and is never flagged.
    """
    # The window has at most one row per day.
    store_window = Window.partitionBy("store_id")
    gross = col("day_gross").cast("double")
    median = col("expected_day_gross")
    log_stddev = _robust_stddev(
        percentile(log(gross), _QUARTILE_PROBABILITIES).over(store_window), 0.0
    )
    factor = exp(_clamp(threshold * col("spread"), *map(math.log, _DAY_FACTORS)))
    return (
        sales.groupBy("store_id", "txn_date")
        .agg(sum_amount("gross_amt").alias("day_gross"))
        .withColumns(
            {
                "expected_day_gross": percentile(gross, 0.5).over(store_window),
                "spread": log_stddev,
            }
        )
        .withColumn(
            "day_alert", (median > 0) & ~gross.between(median / factor, median * factor)
        )
    )


def detect_sale_count_anomalies(entries: DataFrame, threshold: float) -> DataFrame:
    """Return the days with far more or fewer sales than expected per store, zero-sale days included.

    `score` is the deviation in the store's robust standard deviations; its sign gives the direction.
    """
    daily_counts = (
        get_positive_sales(entries)
        .groupBy("store_id", "txn_date")
        .agg(count("*").alias("sales"))
    )
    return _score_sale_counts(materialize(daily_counts)).where(
        F.abs("score") >= threshold
    )


def _fill_zero_sale_days(daily_counts: DataFrame) -> DataFrame:
    """Add a row with 0 sales for each missing day of a month in which the store had sales.

    Days before the store's first sale and after its last are excluded.
    """
    store_window = Window.partitionBy("store_id")
    store_months = daily_counts.groupBy("store_id", txn_month().alias("month")).agg(
        map_from_entries(collect_list(struct("txn_date", "sales"))).alias(
            "sales_by_day"
        ),
        F.min("txn_date").alias("first_sale"),
        F.max("txn_date").alias("last_sale"),
    )
    first_day = greatest("month", F.min("first_sale").over(store_window))
    last_day = least(F.last_day("month"), F.max("last_sale").over(store_window))
    sale_count = coalesce(try_element_at("sales_by_day", "txn_date"), lit(0))
    return (
        repartition_across_tasks(store_months, "store_id")
        .withColumn("all_days", sequence(first_day, last_day))
        .withColumn("txn_date", explode("all_days"))
        .select("store_id", "month", "txn_date", sale_count.alias("sales"))
    )


def _score_sale_counts(daily_counts: DataFrame) -> DataFrame:
    """Score each daily sale count against its expected value.

    Expected counts distribute a store's monthly total using the weekly seasonality of all stores.
    """
    weekday = F.weekday("txn_date").alias("weekday")
    weekday_weights = daily_counts.groupBy(weekday).agg(F.sum("sales").alias("weight"))
    # The windows have at most one row per day.
    store_window = Window.partitionBy("store_id")
    month_window = Window.partitionBy("store_id", "month")
    expected = (
        col("weight")
        / F.sum("weight").over(month_window)
        * F.sum("sales").over(month_window)
    )
    # The Anscombe transform (1948) stabilizes the variance across small and large counts.
    residual = 2 * (sqrt(col("sales") + 0.375) - sqrt(col("expected_sales") + 0.375))
    return (
        _fill_zero_sale_days(daily_counts)
        .select("*", weekday)
        .join(broadcast(weekday_weights), "weekday")
        .select(
            "store_id",
            "txn_date",
            "sales",
            expected.alias("expected_sales"),
        )
        .withColumn(
            "residuals",
            percentile(residual, _QUARTILE_PROBABILITIES).over(store_window),
        )
        .withColumn("score", residual / _robust_stddev(col("residuals"), 1.0))
        .drop("residuals")
    )
