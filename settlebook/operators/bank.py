"""Reconcile the settlements reported by the acquirer against bank credits.

The acquirer pays all settlements of one account and day together. That sum is a *payout*.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from settlebook.functions.money import TOTAL_TYPE, from_cents, to_cents, sum_amount
from settlebook.functions.terms import (
    BANK_ACCOUNT_KEY,
    PAYOUT_KEY,
    RECEIVABLE_KEY,
    is_forecast,
    paid_amount,
)
from settlebook.operators.allocation import allocate_credits
from settlebook.operators.frames import union_all
from settlebook.operators.joins import lookup_join
from settlebook.operators.matching import (
    STATEMENT_DAY_KEY,
    assign_credits,
    match_equal_amounts,
)
from settlebook.operators.receivables import get_latest_entries
from settlebook.sources.scratch import materialize


def get_paid_settlements(entries: DataFrame) -> DataFrame:
    """Return the account, pay_date and amount of each receivable's latest settlement.

    Receivables whose latest settlement has no bank account are dropped.
    """
    settlements = get_latest_entries(
        entries.where(~is_forecast()),
        *BANK_ACCOUNT_KEY,
        col("entry_date").alias("pay_date"),
        paid_amount().alias("amount"),
    )
    return settlements.dropna(subset=BANK_ACCOUNT_KEY).select(
        *RECEIVABLE_KEY, *PAYOUT_KEY, "amount"
    )


def _deduplicate_credits(bank_credits: DataFrame) -> DataFrame:
    """Drop duplicate credits caused by overlapping bank statements."""
    return bank_credits.select("credit_id", *STATEMENT_DAY_KEY, "amount").distinct()


def compute_balances(settlements: DataFrame, bank_credits: DataFrame) -> DataFrame:
    """Return the settled and credited totals and their difference per account and day.

    `settlements` is the output of `get_paid_settlements`.
    """
    settled = settlements.select(*PAYOUT_KEY, col("amount").alias("settled"))
    credited = _deduplicate_credits(bank_credits).select(
        *BANK_ACCOUNT_KEY,
        col("credit_date").alias("pay_date"),
        col("amount").alias("credited"),
    )
    return (
        settled.unionByName(credited, allowMissingColumns=True)
        .groupBy(*PAYOUT_KEY)
        .agg(
            sum_amount("settled").alias("settled_amt"),
            sum_amount("credited").alias("credited_amt"),
        )
        .withColumn(
            "difference", (col("credited_amt") - col("settled_amt")).cast(TOTAL_TYPE)
        )
    )


def compute_daily_balances(entries: DataFrame, bank_credits: DataFrame) -> DataFrame:
    """Return the settled and credited totals per account and day, with their running difference."""
    # The window has one row per day.
    running_window = Window.partitionBy(*BANK_ACCOUNT_KEY).orderBy("pay_date")
    return compute_balances(get_paid_settlements(entries), bank_credits).withColumn(
        "running_difference", F.sum("difference").over(running_window).cast(TOTAL_TYPE)
    )


def reconcile_credits(
    entries: DataFrame, bank_credits: DataFrame, quiet_days: int
) -> DataFrame:
    """Match credits to the settlements they paid and report unmatched amounts on either side.

    The amounts of a credit's rows sum to the credit, and those of a settlement's rows to the
    settlement. `explanation` classifies each row:

    - on_time, late: one credit covers the payout, on its pay date or any later date
    - split: several credits, from one or more days, sum to the payout
    - short, over: the credits assigned to the payout total less or more than the payout
    - shortfall, unpaid: (part of) a settlement that no credit covers
    - excess, unexplained: (part of) a credit that pays no settlement
    - offset: a refund (a settlement with a zero or negative amount), or the amount it was netted
      against, in a payout that no single credit matches exactly
    """
    cents = col("cents")
    settlements = materialize(_convert_to_cents(get_paid_settlements(entries)))
    credits = _convert_to_cents(_deduplicate_credits(bank_credits))
    payouts = settlements.groupBy(*PAYOUT_KEY).agg(F.sum(cents).alias("owed"))

    # Most payouts arrive as a single credit that covers all of their settlements.
    exact_matches = materialize(_match_whole_payouts(payouts, credits))
    matched_settlements = lookup_join(
        settlements, exact_matches, PAYOUT_KEY, spread_by=RECEIVABLE_KEY
    ).withColumn("explanation", when(_days_late() > 0, "late").otherwise("on_time"))
    unmatched_settlements = lookup_join(
        settlements, exact_matches, PAYOUT_KEY, "left_anti", spread_by=RECEIVABLE_KEY
    )
    unmatched_credits = credits.join(exact_matches, "credit_id", "left_anti")
    remainder = _reconcile_unmatched(
        materialize(unmatched_settlements), materialize(unmatched_credits), quiet_days
    )
    return matched_settlements.unionByName(remainder).select(
        *BANK_ACCOUNT_KEY,
        "credit_id",
        "credit_date",
        *RECEIVABLE_KEY,
        "pay_date",
        "explanation",
        _days_late().alias("days_late"),
        from_cents(cents).alias("amount"),
    )


def _convert_to_cents(df: DataFrame) -> DataFrame:
    return df.withColumn("cents", coalesce(to_cents("amount"), lit(0))).drop("amount")


def _days_late() -> Column:
    return datediff("credit_date", "pay_date")


def _match_whole_payouts(payouts: DataFrame, credits: DataFrame) -> DataFrame:
    """Match payouts to single credits of the same amount."""
    candidate_credits = credits.groupBy(
        *STATEMENT_DAY_KEY, col("cents").alias("owed")
    ).agg(F.min("credit_id").alias("credit_id"))
    return match_equal_amounts(payouts, candidate_credits).drop("owed")


def _reconcile_unmatched(
    settlements: DataFrame, credits: DataFrame, quiet_days: int
) -> DataFrame:
    """Reconcile the settlements and credits that were not matched as whole payouts."""
    cents = col("cents")
    payouts = settlements.groupBy(*PAYOUT_KEY).agg(
        F.sum(cents).alias("owed"), F.sum(greatest(-cents, lit(0))).alias("refunded")
    )
    assignments = materialize(
        assign_credits(
            payouts.where(col("owed") > 0), credits.where(cents > 0), quiet_days
        )
    )
    assigned_credits = assignments.where(isnotnull("pay_date"))
    credit_totals = assigned_credits.groupBy(*PAYOUT_KEY).agg(
        F.sum(cents).alias("credited"), count("*").alias("parts")
    )
    payouts = materialize(payouts.join(credit_totals, PAYOUT_KEY, "left").fillna(0))

    refunds = settlements.where(cents <= 0).withColumn("explanation", lit("offset"))
    unassigned_credits = union_all(
        [assignments.where(isnull("pay_date")), credits.where(cents <= 0)]
    )
    allocations = allocate_credits(
        settlements.where(cents > 0), assigned_credits, payouts
    )
    return union_all(
        [
            allocations,
            refunds,
            unassigned_credits.withColumn("explanation", lit("unexplained")),
        ]
    )
