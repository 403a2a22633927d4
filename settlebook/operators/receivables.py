"""Reconcile the acquirer's forecasts with settlements for each receivable.

A receivable usually has a forecast entry followed by a settlement. Either may be resent with
revised values, in which case the latest version is used. A single aggregation collects both
sides, avoiding a join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    bool_and,
    col,
    collect_list,
    count,
    datediff,
    exp,
    expm1,
    lit,
    log,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from settlebook.functions.money import TOTAL_TYPE, sum_amount
from settlebook.functions.terms import (
    ENTRY_ORDER,
    RECEIVABLE_KEY,
    due_amount,
    has_installments,
    installment_kind,
    is_early,
    is_forecast,
    latest_by,
    order_keys_nsu_first,
    paid_amount,
)

ALERT_STATES = ("overdue", "late", "amount_differs")

_NEWTON_STEPS = 100
_NEWTON_TOLERANCE = 1e-13


def _aggregate_by_receivable(entries: DataFrame, *aggregates: Column) -> DataFrame:
    return entries.groupBy(*order_keys_nsu_first(RECEIVABLE_KEY)).agg(*aggregates)


def get_latest_entries(entries: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Return the key, ordering columns and `value_cols` of each receivable's latest entry."""
    latest_entry = latest_by(ENTRY_ORDER, *value_cols).alias("entry")
    return _aggregate_by_receivable(entries, latest_entry).select(
        *RECEIVABLE_KEY, "entry.*"
    )


def get_latest_forecast_and_settlement(
    entries: DataFrame, forecast_cols: list, settlement_cols: list
) -> DataFrame:
    """Return each receivable's latest `forecast` and `settlement` values, where present."""
    return _aggregate_by_receivable(
        entries,
        latest_by(ENTRY_ORDER, *forecast_cols, where=is_forecast()).alias("forecast"),
        latest_by(ENTRY_ORDER, *settlement_cols, where=~is_forecast()).alias(
            "settlement"
        ),
    )


def pair_forecast_and_settlement(entries: DataFrame) -> DataFrame:
    """Return the forecast and settlement date and amount per receivable. Supports streaming."""
    value_cols = ["entry_date", due_amount().alias("amount")]
    return get_latest_forecast_and_settlement(entries, value_cols, value_cols).select(
        *RECEIVABLE_KEY,
        col("forecast.entry_date").alias("expected_date"),
        col("forecast.amount").alias("expected_amt"),
        col("settlement.entry_date").alias("settled_date"),
        col("settlement.amount").alias("settled_amt"),
    )


def _amounts_differ() -> Column:
    return col("settled_amt") != col("expected_amt")


def compute_match_states(entries: DataFrame, as_of: date) -> DataFrame:
    """Pair each receivable's forecast and settlement and classify the result as `match_state`."""
    expected_date = col("expected_date")
    settled_date = col("settled_date")
    match_state = (
        when(expected_date.isNull(), "unforecast")
        .when(
            settled_date.isNull(),
            when(expected_date < as_of, "overdue").otherwise("open"),
        )
        .when(_amounts_differ(), "amount_differs")
        .when(settled_date > expected_date, "late")
        .when(settled_date < expected_date, "early")
        .otherwise("on_time")
    )
    return pair_forecast_and_settlement(entries).withColumn("match_state", match_state)


def settlement_alerts(paired_receivables: DataFrame) -> DataFrame:
    """Return alerts for late settlements and amount mismatches in `pair_forecast_and_settlement`."""
    days_late = datediff("settled_date", "expected_date")
    return paired_receivables.where(_amounts_differ() | (days_late > 0)).select(
        *RECEIVABLE_KEY,
        "expected_amt",
        "settled_amt",
        days_late.alias("days_late"),
        when(_amounts_differ(), "amount").otherwise("late").alias("alert"),
    )


def _get_unsettled_forecasts(entries: DataFrame) -> DataFrame:
    """Return the latest forecast for each receivable with no settlement in `entries`."""
    value_cols = ["entry_date", "due_date", due_amount().alias("amount")]
    receivables = _aggregate_by_receivable(
        entries,
        latest_by(ENTRY_ORDER, *value_cols, where=is_forecast()).alias("forecast"),
        bool_and(is_forecast()).alias("is_open"),
    )
    return receivables.where(col("is_open")).select("store_id", "forecast.*")


def compute_aging(entries: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the amounts outstanding at `as_of` by store and days-past-due bucket."""
    days_past_due = datediff(lit(as_of), "due_date")
    bucket = (
        when(days_past_due <= 0, "not_due")
        .when(days_past_due <= 30, "1_30")
        .when(days_past_due <= 60, "31_60")
        .when(days_past_due <= 90, "61_90")
        .otherwise("over_90")
    )
    return (
        _get_unsettled_forecasts(
            entries.where(is_forecast() | (col("entry_date") <= as_of))
        )
        .groupBy("store_id", bucket.alias("age_bucket"))
        .agg(
            count("*").alias("receivables"),
            sum_amount("amount").alias("open_amt"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )


def build_cash_calendar(entries: DataFrame, as_of: date) -> DataFrame:
    """Aggregate unsettled forecast amounts by store and payment date, for dates after `as_of`."""
    # The window has one row per day.
    cumulative_window = Window.partitionBy("store_id").orderBy("pay_date")
    return (
        _get_unsettled_forecasts(entries)
        .where(col("entry_date") > as_of)
        .groupBy("store_id", col("entry_date").alias("pay_date"))
        .agg(
            count("*").alias("receivables"), sum_amount("amount").alias("expected_amt")
        )
        .withColumn(
            "cumulative_amt",
            F.sum("expected_amt").over(cumulative_window).cast(TOTAL_TYPE),
        )
    )


def days_to_cash(entries: DataFrame) -> DataFrame:
    """Compute the average days from sale to settlement by product and installment kind.

    Averages are weighted by the amount paid. agreed_days is measured to the original due date,
    so its difference from actual_days is the net effect of early and late settlements.
    """
    settlements = get_latest_entries(
        entries.where(~is_forecast()),
        "product",
        installment_kind().alias("installment_kind"),
        "entry_date",
        "due_date",
        paid_amount().alias("amount"),
    ).where(col("amount") > 0)

    def weighted_avg_days_until(date_col: str) -> Column:
        weighted_sum = F.sum(col("amount") * datediff(date_col, "txn_date"))
        return weighted_sum.cast("double") / F.sum("amount").cast("double")

    return settlements.groupBy("product", "installment_kind").agg(
        count("*").alias("receivables"),
        sum_amount("amount").alias("paid_amt"),
        weighted_avg_days_until("due_date").alias("agreed_days"),
        weighted_avg_days_until("entry_date").alias("actual_days"),
    )


def find_revised_entries(entries: DataFrame) -> DataFrame:
    """Find forecasts and settlements whose latest date or amount differs from the first version.

    The acquirer sends corrections without a reference to the original entry.
    """
    version = struct(*ENTRY_ORDER, "entry_date", due_amount().alias("amount"))
    side = when(is_forecast(), "forecast").otherwise("settlement")
    amount_change = col("newest.amount") - col("oldest.amount")
    days_moved = datediff("newest.entry_date", "oldest.entry_date")
    return (
        entries.groupBy(*order_keys_nsu_first(RECEIVABLE_KEY), side.alias("side"))
        .agg(
            count("*").alias("versions"),
            F.min(version).alias("oldest"),
            F.max(version).alias("newest"),
        )
        .where((amount_change != 0) | (days_moved != 0))
        .select(
            *RECEIVABLE_KEY,
            "side",
            "versions",
            amount_change.cast(TOTAL_TYPE).alias("amount_change"),
            days_moved.alias("days_moved"),
            col("newest.loaded_at").alias("revised_at"),
        )
    )


def find_invalid_installment_plans(entries: DataFrame) -> DataFrame:
    """Find sales whose installments are incomplete or do not sum to the gross amount."""
    plan_key = ["store_id", "txn_nsu", "txn_date"]
    plan_cols = ["installment_total", "gross_amt"]
    expected_numbers = sequence(lit(1), "newest.installment_total")
    is_incomplete = size("missing_installments") > 0
    # Installment numbers have two digits, which bounds the size of the collected list.
    return (
        get_latest_entries(
            entries.where(has_installments()), *plan_cols, "inst_gross_amt"
        )
        .groupBy(*order_keys_nsu_first(plan_key))
        .agg(
            latest_by(ENTRY_ORDER, *plan_cols).alias("newest"),
            count("*").alias("installments_seen"),
            sum_amount("inst_gross_amt").alias("installments_gross"),
            collect_list("installment_no").alias("numbers"),
        )
        .select(
            *plan_key,
            "newest.installment_total",
            "newest.gross_amt",
            "installments_seen",
            "installments_gross",
            array_except(expected_numbers, "numbers").alias("missing_installments"),
        )
        .where(is_incomplete | (col("installments_gross") != col("gross_amt")))
    )


def compute_early_settlement_rates(entries: DataFrame) -> DataFrame:
    """Compute the monthly interest rate implied by early-settlement fees, per store and month.

    This is the rate r at which the present value of the amounts due, discounted by
    (1 + r) ^ (days early / 30), equals the amount received. Receivables are pre-aggregated by
    days early to keep each row's `flows` array small for the solver.
    """
    received_amt = col("prepay_net_amt")
    early_fee = col("prepay_fee_amt")
    early_settlements = get_latest_entries(
        entries.where(is_early()),
        trunc("entry_date", "month").alias("pay_month"),
        datediff("due_date", "entry_date").alias("days"),
        received_amt,
        early_fee,
    ).where((received_amt > 0) & (early_fee >= 0) & (col("days") > 0))
    cash_flow = struct(
        (col("received") + col("charged")).cast("double").alias("due"),
        (col("days") / 30).alias("months"),
    )
    rate = expm1(_solve_log_rate(col("flows"), col("received_amt").cast("double")))
    return (
        early_settlements.groupBy("store_id", "pay_month", "days")
        .agg(
            count("*").alias("receivables"),
            F.sum(received_amt).alias("received"),
            F.sum(early_fee).alias("charged"),
        )
        .groupBy("store_id", "pay_month")
        .agg(
            F.sum("receivables").alias("receivables"),
            sum_amount("received").alias("received_amt"),
            sum_amount("charged").alias("early_fee"),
            sort_array(collect_list(cash_flow)).alias("flows"),
        )
        .withColumn(
            "monthly_percent", when(col("early_fee") == 0, 0.0).otherwise(100 * rate)
        )
        .drop("flows")
    )


def _solve_log_rate(flows: Column, target_pv: Column) -> Column:
    """Solve for x = ln(1 + r) such that the present value of `flows` equals `target_pv`.

    Uses Newton's method. The log present value is convex and decreasing in x, so iterates
    starting at 0 increase monotonically to the root without overshooting. The job fails if they
    do not converge within the iteration limit.
    """

    def newton_step(x: Column) -> Column:
        def present_value(flow: Column) -> Column:
            return flow["due"] * exp(-x * flow["months"])

        zero = lit(0.0)
        total_pv = aggregate(flows, zero, lambda acc, flow: acc + present_value(flow))
        neg_derivative = aggregate(
            flows, zero, lambda acc, flow: acc + present_value(flow) * flow["months"]
        )
        return log(total_pv / target_pv) * total_pv / neg_derivative

    def make_state(x: Column, previous_x: Column) -> Column:
        return struct(x.alias("x"), previous_x.alias("before"))

    def has_converged(state: Column) -> Column:
        return state["x"] - state["before"] < _NEWTON_TOLERANCE

    def update_state(state: Column, _: Column) -> Column:
        x = state["x"]
        return when(has_converged(state), state).otherwise(
            make_state(x + newton_step(x), x)
        )

    def get_root_or_raise(state: Column) -> Column:
        convergence_error = raise_error(
            lit("an early-settlement rate did not converge")
        )
        return when(has_converged(state), state["x"]).otherwise(convergence_error)

    iterations = sequence(lit(1), lit(_NEWTON_STEPS))
    return aggregate(
        iterations, make_state(lit(0.0), lit(-1.0)), update_state, get_root_or_raise
    )
