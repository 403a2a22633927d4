"""Allocate a payout's credits to its settlements without a cross join.

A bank statement does not say which part of a split payout paid which settlement, so credits are
allocated sequentially. Running totals give each settlement and each credit an interval; the
overlap of two intervals is the amount that credit paid of that settlement. Amounts are in cents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from settlebook.functions.terms import PAYOUT_KEY, RECEIVABLE_KEY
from settlebook.operators.joins import lookup_join
from settlebook.operators.ordering import (
    BLOCK_COLUMN,
    assign_range_blocks,
    with_running_total,
)
from settlebook.sources.scratch import materialize

_CREDIT_COLUMNS = ["credit_id", "credit_date"]


def allocate_credits(
    settlements: DataFrame, credits: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Return the cents allocated per credit and settlement, and any remainders, with explanations.

    Settlements and credits must have positive amounts. `payouts` holds each payout's net owed,
    refunded and credited cents, and its number of credits.

    The range join uses as many bins as there are credits and only compares intervals that share a
    bin, so a settlement is compared with two credits on average, however many its payout has.
    """
    bin_size = floor(col("length") / greatest("parts", lit(1))) + 1

    def get_bin(position: Column) -> Column:
        return floor(position / bin_size)

    bins = sequence(get_bin(col("start")), get_bin(col("end") - 1))
    intervals = _assign_intervals(settlements, credits, payouts).withColumn(
        "stretch", explode(bins)
    )
    join_key = [*PAYOUT_KEY, "stretch"]
    credit_intervals = intervals.where(col("is_paying")).select(
        *join_key, *_CREDIT_COLUMNS, struct("filler", "start", "end").alias("paying")
    )
    start = greatest("start", "paying.start")
    end = least("end", "paying.end")
    overlaps = lookup_join(
        intervals.where(~col("is_paying")).drop(*_CREDIT_COLUMNS),
        credit_intervals,
        join_key,
        spread_by=["start"],
        condition=(start < end) & (get_bin(start) == col("stretch")),
    )

    padding_type = coalesce("filler", "paying.filler")
    explanation = (
        when((padding_type == "shortfall") & (col("parts") == 0), "unpaid")
        .when(padding_type.isNotNull(), padding_type)
        .when(col("gap") > 0, "short")
        .when(col("gap") < 0, "over")
        .when(col("parts") > 1, "split")
        .when(col("credit_date") > col("pay_date"), "late")
        .otherwise("on_time")
    )
    result_cols = explanation.alias("explanation"), (end - start).alias("cents")
    has_input_row = isnull("filler") | isnull("paying.filler")
    return overlaps.where(has_input_row).select(
        *PAYOUT_KEY, *_CREDIT_COLUMNS, *RECEIVABLE_KEY, *result_cols
    )


def _assign_intervals(
    settlements: DataFrame, credits: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Add each row's running-total interval (start, end) and its payout's gap, parts and length.

    Padding rows (marked by `filler`) balance the two sides of a payout: netted refunds and any
    shortfall on the credit side, any excess on the settlement side.
    """
    gap, cents = col("gap"), col("cents")
    balances = payouts.select(
        *PAYOUT_KEY,
        "parts",
        "refunded",
        (col("owed") - col("credited")).alias("gap"),
        (greatest("owed", "credited") + col("refunded")).alias("length"),
    )
    padding_amounts = create_map(
        lit("offset"), "refunded", lit("shortfall"), gap, lit("excess"), -gap
    )
    padding_rows = (
        balances.select("*", explode(padding_amounts).alias("filler", "cents"))
        .where(cents > 0)
        .withColumn("is_paying", col("filler") != "excess")
    )
    input_rows = settlements.unionByName(credits, allowMissingColumns=True)
    # A settlement that equals the shortfall is probably the unpaid one, so it is allocated last.
    is_likely_unpaid = ~col("is_paying") & (cents == gap)
    padded = (
        lookup_join(
            input_rows, balances, PAYOUT_KEY, spread_by=["credit_id", *RECEIVABLE_KEY]
        )
        .withColumn("is_paying", isnotnull("credit_id"))
        .unionByName(padding_rows, allowMissingColumns=True)
        .withColumn("goes_last", isnotnull("filler") | is_likely_unpaid)
    )
    partition_by = [*PAYOUT_KEY, "is_paying"]
    order_by = ["goes_last", "filler", "credit_id", *RECEIVABLE_KEY]
    return materialize(
        with_running_total(
            assign_range_blocks(padded, partition_by, order_by),
            partition_by,
            order_by,
            cents,
            "end",
        )
        .withColumn("start", col("end") - cents)
        .drop(BLOCK_COLUMN, "goes_last", "refunded")
    )
