"""Cash reconciliation across till receipts, acquirer forecasts, settlements and bank credits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from settlebook import defaults
from settlebook.operators import bank, ledger, receipts, receivables, tracing
from settlebook.sources.schemas import ENTRIES
from settlebook.sources.scratch import materialize, write_output
from settlebook.sources.tables import Tables


def _write_alerts(
    result: DataFrame, is_alert: Column, output_dir: str | None, table_name: str
) -> DataFrame:
    """Materialize `result`, write the rows matching `is_alert`, and return the full result."""
    result = materialize(result)
    write_output(result.where(is_alert), output_dir, table_name)
    return result


def forecast_vs_settlement(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = defaults.CLOSING_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the acquirer's forecast for each receivable with its actual settlement.

    Overdue, late and mismatched receivables are written to `settlement_alerts`.
    """
    match_states = receivables.compute_match_states(
        Tables(spark, data_dir)[ENTRIES], as_of
    )
    is_alert = col("match_state").isin(*receivables.ALERT_STATES)
    return _write_alerts(match_states, is_alert, output_dir, "settlement_alerts")


def receivables_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = defaults.CLOSING_DATE
) -> DataFrame:
    """Report each store's outstanding receivables by aging bucket."""
    return receivables.compute_aging(Tables(spark, data_dir)[ENTRIES], as_of)


def expected_cash_calendar(
    spark: SparkSession, data_dir: str, *, as_of: date = defaults.CLOSING_DATE
) -> DataFrame:
    """Report each store's expected daily and cumulative cash inflows."""
    return receivables.build_cash_calendar(Tables(spark, data_dir)[ENTRIES], as_of)


def days_to_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreed and actual days from sale to settlement for each product."""
    return receivables.days_to_cash(Tables(spark, data_dir)[ENTRIES])


def revised_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts and settlements that the acquirer resent with a different date or amount."""
    return receivables.find_revised_entries(Tables(spark, data_dir)[ENTRIES])


def installment_plan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find installment sales with missing installments or mismatched totals."""
    return receivables.find_invalid_installment_plans(Tables(spark, data_dir)[ENTRIES])


def early_settlement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective monthly interest rate each store pays for early settlement."""
    return receivables.compute_early_settlement_rates(Tables(spark, data_dir)[ENTRIES])


def close_monthly_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-end close of each store's receivables, from opening to closing balance."""
    return ledger.compute_monthly_close(Tables(spark, data_dir)[ENTRIES])


def receivable_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize receivables pledged or assigned to third parties, with the unsettled amounts."""
    return ledger.compute_operation_totals(Tables(spark, data_dir)[ENTRIES])


def reconcile_receipts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the stores' till receipts with the acquirer's sales by transaction number.

    Discrepancies are written to `receipt_discrepancies`.
    """
    tables = Tables(spark, data_dir)
    reconciliation = receipts.reconcile_by_nsu(tables["till_receipts"], tables[ENTRIES])
    is_discrepancy = col("match_state") != "matched"
    return _write_alerts(
        reconciliation, is_discrepancy, output_dir, "receipt_discrepancies"
    )


def match_receipts_without_nsu(
    spark: SparkSession, data_dir: str, *, max_seconds: int = 300
) -> DataFrame:
    """Match receipts with no transaction number to the acquirer's records by code or time."""
    tables = Tables(spark, data_dir)
    return receipts.match_without_nsu(
        tables["till_receipts"], tables[ENTRIES], max_seconds
    )


def possible_double_charges(
    spark: SparkSession, data_dir: str, *, max_seconds: int = 300
) -> DataFrame:
    """Find possible duplicate charges: same card, store and amount within `max_seconds`."""
    return receipts.find_duplicate_charges(
        Tables(spark, data_dir)[ENTRIES], max_seconds
    )


def reconcile_bank_credits(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reconcile settled amounts with bank credits for each account and day.

    Days with a discrepancy are written to `bank_alerts`.
    """
    tables = Tables(spark, data_dir)
    balances = bank.compute_daily_balances(tables[ENTRIES], tables["bank_credits"])
    return _write_alerts(balances, col("difference") != 0, output_dir, "bank_alerts")


def explain_bank_credits(
    spark: SparkSession, data_dir: str, *, quiet_days: int = 5
) -> DataFrame:
    """Match bank credits to settlements, even if split, short or late, and report the remainder.

    A credit may arrive any time after its payout. An unpaid payout is no longer eligible for
    inexact matches once a newer payout opens after more than `quiet_days` without an open item.
    """
    tables = Tables(spark, data_dir)
    return bank.reconcile_credits(tables[ENTRIES], tables["bank_credits"], quiet_days)


def trace_sales_to_bank(
    spark: SparkSession,
    data_dir: str,
    *,
    max_seconds: int = 300,
    output_dir: str | None = None,
) -> DataFrame:
    """Trace every till receipt through the acquirer's installments to the bank statement.

    Receipts that the acquirer never reported, or whose settlements the bank does not confirm,
    are written to `cash_alerts`.
    """
    tables = Tables(spark, data_dir)
    traced_receipts = tracing.trace_receipts(
        tables["till_receipts"], tables[ENTRIES], tables["bank_credits"], max_seconds
    )
    is_alert = col("cash_state").isin(*tracing.ALERT_STATES)
    return _write_alerts(traced_receipts, is_alert, output_dir, "cash_alerts")
