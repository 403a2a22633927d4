"""Trace each point-of-sale receipt through the acquirer's installments to the bank statement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, isnull, when

from settlebook.functions.money import TOTAL_TYPE, sum_amount
from settlebook.functions.terms import (
    BANK_ACCOUNT_KEY,
    PAYOUT_KEY,
    RECEIVABLE_KEY,
    due_amount,
    paid_amount,
)
from settlebook.operators.bank import compute_balances
from settlebook.operators.joins import lookup_join
from settlebook.operators.receipts import match_without_nsu
from settlebook.operators.receivables import get_latest_forecast_and_settlement
from settlebook.sources.scratch import materialize

ALERT_STATES = ("not_reported", "unconfirmed")

_AMOUNT_COLUMNS = ["open_amt", "banked_amt", "unconfirmed_amt"]


def trace_receipts(
    receipts: DataFrame, entries: DataFrame, bank_credits: DataFrame, max_seconds: int
) -> DataFrame:
    """Compute the open, banked and settled-but-unconfirmed amounts for each receipt.

    Receipts are joined to all receivables with the same store and NSU. A receipt without an NSU
    is first matched to a charge. gap_amt is the receipt amount minus the three totals, which
    normally equals the fees.
    """
    distinct_receipts = receipts.select(
        "receipt_id", "store_id", "amount", "txn_nsu"
    ).distinct()
    matches = match_without_nsu(receipts, entries, max_seconds).select(
        "receipt_id", "matched_nsu"
    )
    nsu = coalesce("txn_nsu", "matched_nsu")
    linked_receipts = materialize(
        distinct_receipts.join(matches, "receipt_id", "left").withColumn("txn_nsu", nsu)
    )
    cash_by_nsu = materialize(_aggregate_cash_by_nsu(entries, bank_credits))
    cash_state = (
        when(col("receivables") == 0, "not_reported")
        .when(col("any_unconfirmed"), "unconfirmed")
        .when(col("any_open"), "open")
        .otherwise("banked")
    )
    return (
        lookup_join(
            linked_receipts,
            cash_by_nsu,
            ["store_id", "txn_nsu"],
            "left",
            spread_by=["receipt_id"],
        )
        .fillna(0, ["receivables", *_AMOUNT_COLUMNS])
        .select(
            "receipt_id",
            "store_id",
            "amount",
            col("txn_nsu").alias("linked_nsu"),
            "receivables",
            *_AMOUNT_COLUMNS,
            (col("amount") - sum(map(col, _AMOUNT_COLUMNS)))
            .cast(TOTAL_TYPE)
            .alias("gap_amt"),
            cash_state.alias("cash_state"),
        )
    )


def _aggregate_cash_by_nsu(entries: DataFrame, bank_credits: DataFrame) -> DataFrame:
    """Aggregate open, banked and unconfirmed amounts by NSU and store.

    A settlement counts as banked if that day's credits to its account cover the full payout.
    """
    settlement_cols = [
        *BANK_ACCOUNT_KEY,
        col("entry_date").alias("pay_date"),
        paid_amount().alias("amount"),
    ]
    receivables = materialize(
        get_latest_forecast_and_settlement(
            entries, [due_amount().alias("due")], settlement_cols
        ).select(
            *RECEIVABLE_KEY,
            "forecast.due",
            *(f"settlement.{name}" for name in (*PAYOUT_KEY, "amount")),
        )
    )
    confirmed_payouts = materialize(
        compute_balances(receivables.dropna(subset=PAYOUT_KEY), bank_credits)
        .where(col("difference") >= 0)
        .select(*PAYOUT_KEY, "difference")
    )
    is_open = isnull("pay_date")
    is_banked = isnotnull("difference")
    is_unconfirmed = ~is_open & ~is_banked
    return (
        lookup_join(
            receivables, confirmed_payouts, PAYOUT_KEY, "left", spread_by=RECEIVABLE_KEY
        )
        .groupBy("txn_nsu", "store_id")
        .agg(
            count("*").alias("receivables"),
            sum_amount(when(is_open, col("due"))).alias("open_amt"),
            sum_amount(when(is_banked, col("amount"))).alias("banked_amt"),
            sum_amount(when(is_unconfirmed, col("amount"))).alias("unconfirmed_amt"),
            bool_or(is_open).alias("any_open"),
            bool_or(is_unconfirmed).alias("any_unconfirmed"),
        )
    )
