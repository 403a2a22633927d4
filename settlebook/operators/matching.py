"""Match bank credits to payouts within each account. Amounts are in cents.

Exact amounts are matched first, regardless of delay, and the remainder is allocated FIFO.
Every window partition has at most one or two rows per day, regardless of account size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
)

from settlebook.functions.terms import BANK_ACCOUNT_KEY, PAYOUT_KEY
from settlebook.operators.joins import lookup_join
from settlebook.operators.ordering import assign_range_blocks, with_running_total
from settlebook.sources.scratch import materialize

STATEMENT_DAY_KEY = [*BANK_ACCOUNT_KEY, "credit_date"]


def match_equal_amounts(payouts: DataFrame, credits: DataFrame) -> DataFrame:
    """Match payouts on `owed` to `credits`, which are unique per account, credit_date and amount.

    Eligible rows are selected by bracket matching: each credit closes the latest open payout on
    or before its date. They are then paired in date order, so a constant delay is reported as such.
    """
    match_key = [*BANK_ACCOUNT_KEY, "owed"]
    is_credit = isnotnull("credit_date")
    day = coalesce("pay_date", "credit_date")
    asc_window = Window.partitionBy(*match_key).orderBy(day, is_credit)
    desc_window = Window.partitionBy(*match_key).orderBy(day.desc(), is_credit.desc())
    min_open_before, min_open_after = (
        F.min("open").over(window.rowsBetween(Window.unboundedPreceding, -1))
        for window in (asc_window, desc_window)
    )
    closes_payout = col("open") >= least(min_open_before, lit(0))
    is_closed = min_open_after < col("open")
    detail_cols = [
        "pay_date",
        *(name for name in credits.columns if name not in match_key),
    ]
    return (
        payouts.select(*PAYOUT_KEY, "owed")
        .unionByName(credits, allowMissingColumns=True)
        .withColumn("open", F.sum(when(is_credit, -1).otherwise(1)).over(asc_window))
        .withColumn("is_paired", when(is_credit, closes_payout).otherwise(is_closed))
        .where(col("is_paired"))
        .withColumn(
            "turn",
            row_number().over(Window.partitionBy(*match_key, is_credit).orderBy(day)),
        )
        .groupBy(*match_key, "turn")
        .agg(*(F.max(name).alias(name) for name in detail_cols))
        .drop("turn")
    )


def assign_credits(
    payouts: DataFrame, credits: DataFrame, max_gap_days: int
) -> DataFrame:
    """Allocate positive credits to positive payouts, returning a row per credit and pay_date.

    An unmatched credit keeps its full amount and has a null pay_date. Any surplus left after the
    last open payout is allocated to that payout.
    """
    daily_credits = credits.groupBy(*STATEMENT_DAY_KEY).agg(
        F.sum("cents").alias("credited")
    )
    exact_matches = materialize(
        match_equal_amounts(
            payouts, daily_credits.withColumnRenamed("credited", "owed")
        )
    )
    fifo_allocations = _allocate_fifo(
        payouts.join(exact_matches, PAYOUT_KEY, "left_anti"),
        daily_credits.join(exact_matches, STATEMENT_DAY_KEY, "left_anti"),
        max_gap_days,
    )
    exact_allocations = exact_matches.withColumns(
        {"low": lit(0), "high": col("owed"), "is_last": lit(True)}
    )
    allocations = materialize(
        fifo_allocations.unionByName(exact_allocations.drop("owed"))
    )

    blocks = assign_range_blocks(credits, STATEMENT_DAY_KEY, ["credit_id"])
    credit_ranges = with_running_total(
        blocks, STATEMENT_DAY_KEY, ["credit_id"], "cents", "end"
    )
    start = col("end") - col("cents")
    end = col("end")
    overlaps = (start < col("high")) & (end > col("low"))
    allocated = when(col("is_last"), end).otherwise(least(end, "high")) - greatest(
        start, "low"
    )
    return lookup_join(
        credit_ranges,
        allocations,
        STATEMENT_DAY_KEY,
        "left",
        spread_by=["credit_id"],
        condition=overlaps,
        key_source=blocks,
    ).select(*STATEMENT_DAY_KEY, "credit_id", "pay_date", allocated.alias("cents"))


def _allocate_fifo(
    payouts: DataFrame, daily_credits: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the range (`low` to `high`) of each day's credit total allocated to each payout.

    Within a run, payouts occupy consecutive ranges of the cumulative amount due. Daily credits
    fill those ranges in order, capped at the amount due to date.
    """
    run_window = Window.partitionBy(*BANK_ACCOUNT_KEY, "run").orderBy("day")
    due = F.sum("owed").over(run_window)
    received = F.sum("credited").over(run_window)
    surplus = greatest(F.max(col("received") - col("due")).over(run_window), lit(0))
    start = (col("due") - col("owed")).alias("start")
    payout_range = struct(col("day").alias("pay_date"), start, "due")
    paid = col("paid")
    paid_before = col("paid_before")

    def overlaps_payment(payout: Column) -> Column:
        return greatest(payout["start"], paid_before) < least(payout["due"], paid)

    return (
        _assign_run_ids(payouts, daily_credits, max_gap_days)
        .withColumns({"due": due, "received": received})
        .withColumn("paid", col("received") - surplus)
        .withColumns(
            {
                "paid_before": lag("paid", default=0).over(run_window),
                "debts": collect_list(payout_range).over(run_window),
            }
        )
        .withColumn("debt", explode(F.filter("debts", overlaps_payment)))
        .select(
            *BANK_ACCOUNT_KEY,
            col("day").alias("credit_date"),
            "debt.pay_date",
            (greatest("debt.start", paid_before) - paid_before).alias("low"),
            (least("debt.due", paid) - paid_before).alias("high"),
            (col("debt.due") >= paid).alias("is_last"),
        )
    )


def _assign_run_ids(
    payouts: DataFrame, daily_credits: DataFrame, max_gap_days: int
) -> DataFrame:
    """Sessionize each account's daily owed and credited totals, assigning each `day` a `run` ID.

    Credits are allocated only within their run, so one unpaid payout cannot absorb all later
    credits. A payout starts a new run after more than `max_gap_days` without an open item, or if
    that day's credits match it more closely than they match the previous day's outstanding amount.
    A credit alone never starts a run.
    """
    account_window = Window.partitionBy(*BANK_ACCOUNT_KEY).orderBy("day")
    owed, credited = col("owed"), col("credited")
    exceeds_gap = datediff("day", lag("day").over(account_window)) > max_gap_days
    prev_outstanding = lag(owed - credited).over(account_window)
    matches_same_day = credited.between(1, owed) & (
        owed - credited < F.abs(prev_outstanding - credited)
    )
    return (
        payouts.withColumnRenamed("pay_date", "day")
        .unionByName(
            daily_credits.withColumnRenamed("credit_date", "day"),
            allowMissingColumns=True,
        )
        .groupBy(*BANK_ACCOUNT_KEY, "day")
        .agg(F.sum(owed).alias("owed"), F.sum(credited).alias("credited"))
        .fillna(0)
        .withColumn("starts_run", (owed > 0) & (exceeds_gap | matches_same_day))
        .withColumn("run", count_if("starts_run").over(account_window))
    )
