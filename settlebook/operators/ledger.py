"""Receivables ledger: monthly balances and amounts pledged to third parties."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lead,
    lit,
    months_between,
    nullif,
    sequence,
    stack,
    trunc,
    when,
)

from settlebook.functions.money import TOTAL_TYPE, as_total, sum_amount
from settlebook.functions.terms import (
    ENTRY_ORDER,
    RECEIVABLE_KEY,
    due_amount,
    is_early,
    is_forecast,
    latest_by,
    order_keys_nsu_first,
    paid_amount,
    txn_month,
)
from settlebook.operators.gathering import (
    IS_HOT_COLUMN,
    repartition_by_keys,
    flag_skewed_keys,
)
from settlebook.operators.receivables import get_latest_forecast_and_settlement
from settlebook.sources.scratch import materialize

_MOVEMENT_COLUMNS = ["booked_amt", "received_amt", "early_fee_amt", "adjustment_amt"]


def compute_monthly_close(entries: DataFrame) -> DataFrame:
    """Compute the opening receivables balance, movements and closing balance per store and month.

    Each store gets a row for every month from its first movement to the latest across all stores.
    Entries with a null store_id produce these rows too, but with zero amounts.
    """
    movements = materialize(_compute_movements(entries))
    last_month = movements.select(F.max("close_month")).scalar()
    # Each window partition has only one row per month.
    store_window = Window.partitionBy("store_id").orderBy("close_month")
    fill_until = coalesce(
        add_months(lead("close_month").over(store_window), -1), last_month
    )
    # Offset 0 is the month with movements; later offsets fill the inactive months after it.
    offsets = sequence(lit(0), months_between(fill_until, "close_month").cast("int"))
    booked, *cleared = map(col, _MOVEMENT_COLUMNS)
    net_change = (booked - sum(cleared)).cast(TOTAL_TYPE)
    return (
        movements.withColumns(_movements_or_zero(isnotnull("store_id")))
        .withColumns(
            {
                "closing_amt": F.sum(net_change).over(store_window).cast(TOTAL_TYPE),
                "steps": offsets,
            }
        )
        .withColumn("step", explode("steps"))
        .withColumns(_movements_or_zero(col("step") == 0))
        .select(
            "store_id",
            add_months("close_month", "step").alias("close_month"),
            (col("closing_amt") - net_change).cast(TOTAL_TYPE).alias("opening_amt"),
            *_MOVEMENT_COLUMNS,
            "closing_amt",
        )
    )


def _movements_or_zero(condition: Column) -> dict[str, Column]:
    return {name: as_total(when(condition, col(name))) for name in _MOVEMENT_COLUMNS}


def _compute_movements(entries: DataFrame) -> DataFrame:
    """Aggregate ledger movements per store and month.

    Non-skewed stores are partitioned by store, so pairing and summing entries share one shuffle.
    Hot stores are partitioned by receivable instead, with duplicates combined map-side.
    """
    early_fee = when(is_early(), col("prepay_fee_amt")).otherwise(0)
    payment_cols = {
        "paid": paid_amount(),
        "early_fee": early_fee,
        "entry_date": col("entry_date"),
    }
    amounts = entries.select(
        *RECEIVABLE_KEY,
        *ENTRY_ORDER,
        "entry_type",
        due_amount().alias("due"),
        *(
            when(~is_forecast(), value).alias(name)
            for name, value in payment_cols.items()
        ),
    )
    flagged = flag_skewed_keys(amounts, "store_id")
    is_hot = col(IS_HOT_COLUMN)
    non_skewed = repartition_by_keys(flagged.where(~is_hot), "store_id")
    skewed = flagged.where(is_hot)
    return _sum_movements_by_month(non_skewed).unionByName(
        _sum_movements_by_month(skewed)
    )


def _sum_movements_by_month(amounts: DataFrame) -> DataFrame:
    """Sum movements, booking receivables in the sale month and clearing them on settlement."""
    receivables = get_latest_forecast_and_settlement(
        amounts, ["due"], ["due", "entry_date", "paid", "early_fee"]
    )
    booked = coalesce("forecast.due", "settlement.due")
    paid = col("settlement.paid")
    fee = col("settlement.early_fee")
    zero = lit(0)
    booking = [txn_month(), *map(as_total, (booked, zero, zero, zero))]
    clearing = [
        trunc("settlement.entry_date", "month"),
        *map(as_total, (zero, paid, fee, booked - paid - fee)),
    ]
    stacked = stack(lit(2), *booking, *clearing).alias(
        "close_month", *_MOVEMENT_COLUMNS
    )
    return (
        receivables.select("store_id", stacked)
        .dropna(subset="close_month")
        .groupBy("store_id", "close_month")
        .agg(*(sum_amount(name).alias(name) for name in _MOVEMENT_COLUMNS))
    )


def compute_operation_totals(entries: DataFrame) -> DataFrame:
    """Aggregate pledged or assigned receivables per store, due month and operation type.

    A receivable is included if its latest entry has an operation type or a non-zero operation
    amount. `open_op_amt` covers only receivables with no settlement.
    """
    entry_cols = [
        trunc("due_date", "month").alias("due_month"),
        coalesce("recv_op_type", lit("")).alias("recv_op_type"),
        nullif("recv_op_no", lit("")).alias("operation"),
        coalesce("recv_op_amt", lit(0)).alias("pledged"),
        due_amount().alias("due"),
    ]
    is_open = bool_and(is_forecast()).alias("is_open")
    return (
        entries.groupBy(*order_keys_nsu_first(RECEIVABLE_KEY))
        .agg(latest_by(ENTRY_ORDER, *entry_cols).alias("entry"), is_open)
        .select("store_id", "is_open", "entry.*")
        .where((col("recv_op_type") != "") | (col("pledged") != 0))
        .groupBy("store_id", "due_month", "recv_op_type")
        .agg(
            count("*").alias("receivables"),
            count_distinct("operation").alias("operations"),
            sum_amount("pledged").alias("op_amt"),
            sum_amount(when(col("is_open"), col("pledged"))).alias("open_op_amt"),
            sum_amount("due").alias("due_amt"),
        )
        .withColumn("free_amt", (col("due_amt") - col("op_amt")).cast(TOTAL_TYPE))
    )
