"""Approximate aggregations, sampling and statistical models over the entries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from settlebook.operators import anomalies, estimates, forecast, late_risk
from settlebook.sources.schemas import ENTRIES
from settlebook.sources.tables import Tables


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards used at each store, per month and overall."""
    return estimates.estimate_distinct_cards(Tables(spark, data_dir)[ENTRIES])


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of sale amounts and fee percentages per product and installment type."""
    return estimates.estimate_ticket_quantiles(Tables(spark, data_dir)[ENTRIES])


def approx_busiest_stores(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the stores that account for a large share of each month's entries."""
    return estimates.estimate_top_stores(Tables(spark, data_dir)[ENTRIES], min_share)


def audit_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample, stratified by month and product, for manual fee audits."""
    return estimates.stratified_sample(
        Tables(spark, data_dir)[ENTRIES], per_stratum, seed
    )


def forecast_daily_fees(
    spark: SparkSession,
    data_dir: str,
    *,
    last_known: date = date(2024, 10, 31),
    last_forecast: date = date(2024, 12, 28),
) -> DataFrame:
    """Forecast each product's daily fees, by default through the year-end peak."""
    return forecast.daily_fee_forecast(
        Tables(spark, data_dir)[ENTRIES], last_known, last_forecast
    )


def late_settlement_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    first_scored: date = date(2024, 7, 1),
    last_scored: date = date(2024, 11, 30),
) -> DataFrame:
    """Train a late settlement model on past receivables and score those due later."""
    return late_risk.predict_late_probabilities(
        Tables(spark, data_dir)[ENTRIES], first_scored, last_scored
    )


def unusual_fee_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.2,
    threshold: float = 3.5,
) -> DataFrame:
    """Detect anomalies by comparing each sale with its store's baseline fees and daily volume."""
    return anomalies.detect_fee_anomalies(
        Tables(spark, data_dir)[ENTRIES], tolerance, threshold
    )


def unusual_trading_days(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5
) -> DataFrame:
    """Detect outages and spikes: days when a store's sale count is far from its baseline."""
    return anomalies.detect_sale_count_anomalies(
        Tables(spark, data_dir)[ENTRIES], threshold
    )
