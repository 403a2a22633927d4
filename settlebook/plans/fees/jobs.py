"""Merchant discount rate (MDR) reports on the cost of accepting cards."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from settlebook import defaults
from settlebook.operators import fees, sales
from settlebook.sources.schemas import ENTRIES
from settlebook.sources.tables import Tables

_DAILY_MDR_SQL = """
    SELECT txn_date, count(*) AS sales, sum(gross_amt) AS gross_total,
        CAST(sum(gross_amt - net_amt) AS DECIMAL(25,2)) AS fee_total,
        try_divide(100D * sum(gross_amt - net_amt), sum(gross_amt)) AS mdr_percent
    FROM {sales}
    WHERE (:first_day IS NULL OR txn_date >= :first_day)
        AND (:last_day IS NULL OR txn_date <= :last_day)
    GROUP BY txn_date
    ORDER BY txn_date
"""


def _sort_by_fee_desc(products: DataFrame) -> DataFrame:
    return products.orderBy(desc("fee_total"), "product")


def mdr_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: the acquirer's fee amount and percentage per card product."""
    tables = Tables(spark, data_dir)
    return _sort_by_fee_desc(fees.by_product(tables[ENTRIES], tables["dim_product"]))


def mdr_by_product_for_month(
    spark: SparkSession, data_dir: str, *, month: date = defaults.CLOSING_MONTH
) -> DataFrame:
    """Report fees per card product for the sales of one month, given by its first day."""
    tables = Tables(spark, data_dir)
    entries = fees.filter_by_month(tables[ENTRIES], month)
    return _sort_by_fee_desc(fees.by_product(entries, tables["dim_product"]))


def mdr_last_30_days(
    spark: SparkSession, data_dir: str, *, as_of: date = defaults.CLOSING_DATE
) -> DataFrame:
    """Report the current MDR per product and installment type, starting 30 days before `as_of`."""
    tables = Tables(spark, data_dir)
    return fees.recent_mdr(tables[ENTRIES], tables["dim_product"], as_of, days=30)


def mdr_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Report daily sales and fees, optionally limited to `first_day` through `last_day`."""
    all_sales = sales.deduplicate_sales(Tables(spark, data_dir)[ENTRIES])
    return spark.sql(
        _DAILY_MDR_SQL, {"first_day": first_day, "last_day": last_day}, sales=all_sales
    )


def mdr_by_brand_and_payment_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fees by brand, credit or debit, capture mode and installments."""
    tables = Tables(spark, data_dir)
    return fees.by_brand_and_payment_form(tables[ENTRIES], tables["dim_payment"])


def mdr_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly fee statement for each store, including its payee."""
    tables = Tables(spark, data_dir)
    return fees.by_store(tables[ENTRIES], tables["dim_store"])


def mdr_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and fees by year, month and weekday to show seasonality."""
    tables = Tables(spark, data_dir)
    return fees.by_calendar(tables[ENTRIES], tables["dim_date"])


def mdr_by_ticket_band(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds: Sequence[int] = defaults.TICKET_BOUNDS,
) -> DataFrame:
    """Report fees per product and ticket size band to show fixed charges on small tickets."""
    return fees.by_ticket_band(Tables(spark, data_dir)[ENTRIES], bounds)


def mdr_share_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of total fees by product and by credit or debit, to guide negotiations."""
    tables = Tables(spark, data_dir)
    return fees.compute_product_shares(
        fees.by_product(tables[ENTRIES], tables["dim_product"])
    )


def top_products_by_mdr(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the products with the highest fee percentage."""
    tables = Tables(spark, data_dir)
    return fees.most_expensive(
        fees.by_product(tables[ENTRIES], tables["dim_product"]), count
    )


def mdr_monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's monthly MDR with month-over-month and year-over-year comparisons."""
    tables = Tables(spark, data_dir)
    return fees.monthly_mdr_trend(tables[ENTRIES], tables["dim_product"])


def fee_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's change in fees into volume, product mix and rate effects."""
    tables = Tables(spark, data_dir)
    return fees.decompose_fee_changes(tables[ENTRIES], tables["dim_product"])


def mdr_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fees by month, product and installment type, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return fees.rollup(tables[ENTRIES], tables["dim_product"])


def all_in_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interchange, administration, other and early payment costs per month and product."""
    return fees.compute_all_in_cost(Tables(spark, data_dir)[ENTRIES])
