"""Forecast each product's daily fees for budgeting.

The model is multiplicative: the product's recent daily level, times a weekday factor, times a
month factor. The month factor compares the month with the recent period, both one year earlier,
so it captures seasonality and the growth between them. The level is a median and the factors
use sales counts across all products, so both are robust to a few very large sales. As a result,
a product that sells on fewer than half of all days is forecast at 0.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    isnull,
    last_day,
    lit,
    median,
    month,
    posexplode,
    sequence,
    when,
)

from settlebook.functions.money import as_total
from settlebook.operators.sales import deduplicate_sales, aggregate_fee_totals
from settlebook.sources.scratch import materialize

# Exactly 13 weeks, so the recent level has no weekday bias.
LEVEL_DAYS = 91
# Exactly 52 weeks.
_YEAR_DAYS = 364
# Additive smoothing pseudocount that shrinks factors based on few sales towards 1.
_PRIOR_SALES = 20
# When computing factors, daily sales counts above this multiple of the median are set to the median.
_OUTLIER_DAY_FACTOR = 10


def daily_fee_forecast(
    entries: DataFrame, cutoff_date: date, forecast_end: date
) -> DataFrame:
    """Return predicted_fee, actual_fee and baseline_fee per product and day after `cutoff_date`.

    The prediction uses only sales through `cutoff_date`. The baseline is the recent daily mean.
    """
    if forecast_end <= cutoff_date:
        raise ValueError("the forecast must end after the last known day")
    daily_totals = materialize(
        aggregate_fee_totals(deduplicate_sales(entries), "product", "txn_date")
    )
    history = daily_totals.where(col("txn_date") <= cutoff_date)
    cleaned_history = _replace_outlier_days(history)
    date_range = sequence(
        lit(cutoff_date - timedelta(LEVEL_DAYS - 1)), lit(forecast_end)
    )
    calendar = (
        history.select("product")
        .distinct()
        .withColumn("txn_date", explode(date_range))
        .withColumns({"weekday": F.weekday("txn_date"), "month": month("txn_date")})
        .join(_weekday_factors(cleaned_history, cutoff_date), "weekday", "left")
        .join(_month_factors(cleaned_history, cutoff_date), "month", "left")
        .fillna(1.0, ["weekday_factor", "month_factor"])
        .join(daily_totals, ["product", "txn_date"], "left")
    )

    is_historical = col("txn_date") <= cutoff_date
    product_window = Window.partitionBy("product")
    historical_fee = when(is_historical, as_total("fee_total"))
    level = median(historical_fee / col("weekday_factor")).over(product_window)
    seasonal_factor = col("weekday_factor") * col("month_factor")
    return calendar.select(
        "product",
        "txn_date",
        (greatest(level, lit(0.0)) * seasonal_factor).alias("predicted_fee"),
        as_total("fee_total").alias("actual_fee"),
        (F.sum(historical_fee).over(product_window).cast("double") / LEVEL_DAYS).alias(
            "baseline_fee"
        ),
    ).where(~is_historical)


def _replace_outlier_days(history: DataFrame) -> DataFrame:
    # Each window partition stays small: one row per day.
    sales = col("sales")
    median_sales = median("sales").over(Window.partitionBy("product"))
    return history.withColumn(
        "sales",
        when(sales > _OUTLIER_DAY_FACTOR * median_sales, median_sales).otherwise(sales),
    )


def _smoothed_factor(expected_sales: Column) -> Column:
    return (col("sales") + _PRIOR_SALES) / (expected_sales + _PRIOR_SALES)


def _weekday_factors(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute each weekday's past-year sales relative to the mean, including weekdays with no sales."""
    weekday = F.weekday("txn_date")
    sales = col("sales")
    sales_by_weekday = array(
        *(F.sum(when(weekday == day, sales).otherwise(0)) for day in range(7))
    )
    return (
        history.where(col("txn_date") > cutoff_date - timedelta(_YEAR_DAYS))
        .agg(sales_by_weekday.alias("week"), (F.sum(sales) / 7).alias("mean"))
        .select(posexplode("week").alias("weekday", "sales"), "mean")
        .select("weekday", _smoothed_factor(col("mean")).alias("weekday_factor"))
    )


def _month_factors(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute sales in each of the last twelve months relative to a reference period.

    The reference period is the `LEVEL_DAYS` days ending one year before `cutoff_date`. Factors
    are null unless the history extends back to the first week of that period.
    """
    txn_date = col("txn_date")
    year_ago = add_months(lit(cutoff_date), -12)
    reference_start = date_sub(year_ago, LEVEL_DAYS)
    # The window stays small: one row per month, plus a null-month row for the reference period.
    global_window = Window.partitionBy()
    reference_sales = F.max(when(isnull("month"), col("sales"))).over(global_window)
    expected_sales = F.day(last_day("first_day")) * reference_sales / LEVEL_DAYS
    has_history = F.min("first_day").over(global_window) <= date_add(reference_start, 7)
    return (
        history.where(txn_date > reference_start)
        .groupBy(when(txn_date > year_ago, month(txn_date)).alias("month"))
        .agg(F.sum("sales").alias("sales"), F.min(txn_date).alias("first_day"))
        .select(
            "month",
            when(has_history, _smoothed_factor(expected_sales)).alias("month_factor"),
        )
    )
