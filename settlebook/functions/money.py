"""Monetary column expressions. Amounts stay decimal; only ratios use floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"
RATE_TYPE = "decimal(9,4)"
# Wide enough to hold any total multiplied by any rate without rounding.
EXACT_FEE_TYPE = "decimal(35,8)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_total(amount: Column | str) -> Column:
    """Cast `amount` to TOTAL_TYPE, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_amount(amount: Column | str) -> Column:
    """Sum `amount` over a group, returning 0 if there are no non-null values."""
    return as_total(F.sum(amount))


def to_cents(amount: Column | str) -> Column:
    """Convert `amount` to integer cents."""
    return (_to_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to a TOTAL_TYPE amount."""
    return (_to_column(cents) * lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator for two amounts, or null when `denominator` is 0.

    Both are first scaled to integers, which a double represents exactly, so equal ratios of
    different amounts compare equal and ties can be broken by name.
    """
    return try_divide(
        (_to_column(numerator) * 10_000).cast("double"),
        (_to_column(denominator) * 100).cast("double"),
    )


def fee_at_rate(gross: Column | str, rate: Column | str) -> Column:
    """Compute the exact, unrounded fee on `gross` at a percentage `rate`."""
    return (
        _to_column(gross).cast(TOTAL_TYPE) * _to_column(rate) * lit(Decimal("0.01"))
    ).cast(EXACT_FEE_TYPE)
