"""Derive sales from entries and compute the totals shared by all fee reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from settlebook.functions.money import TOTAL_TYPE, percent, sum_amount
from settlebook.functions.terms import SALE_KEY, fee, installment_kind, txn_month


def sale_fee() -> Column:
    """Return the `fee` column for a sale."""
    return fee().cast(TOTAL_TYPE).alias("fee")


def mdr_percent() -> Column:
    """Return the `mdr_percent` column for `aggregate_fee_totals` rows; null without net sales."""
    return percent("fee_total", "gross_total").alias("mdr_percent")


def deduplicate_sales(entries: DataFrame, key_cols: list[str] = SALE_KEY) -> DataFrame:
    """Select distinct `key_cols` and derive txn_month and installment_kind where possible."""
    derived_cols = []
    if "txn_date" in key_cols:
        derived_cols.append(txn_month().alias("txn_month"))
    if "installment_total" in key_cols:
        derived_cols.append(installment_kind().alias("installment_kind"))
    return entries.select(*key_cols).distinct().select("*", *derived_cols)


def get_positive_sales(entries: DataFrame) -> DataFrame:
    """Return deduplicated sales with a positive gross amount, for which fee rates are meaningful."""
    return deduplicate_sales(entries.where(col("gross_amt") > 0))


def aggregate_fee_totals(
    sales: DataFrame, *keys: str | Column, count_as: str = "sales"
) -> DataFrame:
    """Aggregate the sale count, gross_total and fee_total by `keys`."""
    return sales.groupBy(*keys).agg(
        count("*").alias(count_as),
        sum_amount("gross_amt").alias("gross_total"),
        sum_amount(fee()).alias("fee_total"),
    )


def fee_rollup_aggregates(count_col: str = "sales") -> list[Column]:
    """Return aggregate expressions that roll up `aggregate_fee_totals` rows to a coarser grain."""
    return [
        F.sum(count_col).alias(count_col),
        sum_amount("gross_total").alias("gross_total"),
        sum_amount("fee_total").alias("fee_total"),
    ]


def build_sales_table(entries: DataFrame) -> DataFrame:
    """Return one row per sale with its fee, entry count and earliest load time."""
    return (
        entries.groupBy(*SALE_KEY)
        .agg(count("*").alias("entries"), F.min("loaded_at").alias("first_loaded_at"))
        .select(
            *SALE_KEY,
            sale_fee(),
            txn_month().alias("txn_month"),
            installment_kind().alias("installment_kind"),
            "entries",
            "first_loaded_at",
        )
    )
