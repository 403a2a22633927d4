"""Business keys, labels and column expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trunc, when

# Values of entry_type. Every type other than the forecast is a settlement.
FORECAST = "Previsão"
NORMAL_SETTLEMENT = "Liquidação Normal"
EARLY_SETTLEMENT = "Liquidação Antecipada"

# Values of installment_kind: a single payment or multiple installments.
SINGLE_PAYMENT = "a_vista"
INSTALLMENTS = "parcelado"

# Statuses of a load attempt in the control table.
STATUS_LOADED = "SUCESSO"
STATUS_FAILED = "ERRO"
STATUS_INTERRUPTED = "PROCESSANDO"

# A sale has multiple entries (a forecast and a settlement per installment, plus re-sent
# duplicates). These columns are identical across them and uniquely identify the sale.
SALE_KEY = [
    "store_id",
    "txn_nsu",
    "txn_date",
    "brand",
    "product",
    "installment_total",
    "gross_amt",
    "net_amt",
]
# Identifies one payment owed by the acquirer: an installment or an entire single-payment sale.
RECEIVABLE_KEY = ["store_id", "txn_nsu", "txn_date", "installment_no"]
BANK_ACCOUNT_KEY = ["bank", "branch", "account"]
# The acquirer batches all settlements for an account and day into one payout.
PAYOUT_KEY = [*BANK_ACCOUNT_KEY, "pay_date"]
# The grain at which rates are negotiated.
PRICE_KEY = ["store_id", "product", "installment_kind"]

# Ordering columns for entries or load attempts with the same key; the greatest is the latest.
ENTRY_ORDER = ["loaded_at", "entry_id"]
ATTEMPT_ORDER = ["processed_at", "file_id"]


def fee() -> Column:
    """Return the acquirer's fee on a sale: gross minus net."""
    return col("gross_amt") - col("net_amt")


def txn_month() -> Column:
    """Truncate the transaction date to the first day of its month."""
    return trunc("txn_date", "month")


def has_installments() -> Column:
    """Check whether a sale has multiple installments. Single payments are 0 of 0 or 1 of 1."""
    return col("installment_total") > 1


def installment_kind() -> Column:
    """Return the rate card label that distinguishes single payments from installment sales."""
    return when(has_installments(), INSTALLMENTS).otherwise(SINGLE_PAYMENT)


def due_amount() -> Column:
    """Return the net amount the acquirer owes for an entry's receivable."""
    return when(has_installments(), col("inst_net_amt")).otherwise(col("net_amt"))


def is_forecast() -> Column:
    """Check whether an entry is a payment forecast rather than a settlement."""
    return col("entry_type") == FORECAST


def is_early() -> Column:
    """Check whether an entry is an early settlement (a payment advanced for a fee)."""
    return col("entry_type") == EARLY_SETTLEMENT


def paid_amount() -> Column:
    """Return the amount actually paid: the amount due, less any early settlement fee."""
    return when(is_early(), col("prepay_net_amt")).otherwise(due_amount())


def is_credit() -> Column:
    """Check whether the product is a credit card."""
    return col("product").endswith("Crédito")


def is_debit() -> Column:
    """Check whether the product is a debit card."""
    return col("product").endswith("Débito")


def has_status(*statuses: str) -> Column:
    """Check whether a load attempt has one of `statuses`."""
    return col("status").isin(*statuses)


def latest_by(
    order_cols: list[str], *values: Column | str, where: Column | None = None
) -> Column:
    """Aggregate to a struct of `order_cols` and `values` from the latest row matching `where`.

    Unlike a ranking window, this uses map-side aggregation, so skewed keys add no extra cost.
    """
    row = struct(*order_cols, *values)
    return F.max(row if where is None else when(where, row))


def order_keys_nsu_first(key_cols: list[str]) -> list[str]:
    """Put txn_nsu first in a grouping key. Spark sorts fastest with high cardinality first."""
    return sorted(key_cols, key=lambda column: column != "txn_nsu")
