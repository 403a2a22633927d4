"""Default business settings for jobs. Callers can override them."""

from datetime import date

# Header values that an extract file must have in order to be loaded.
LAYOUT_VERSION = "002.0a"
RECIPIENT = "000084620"

# The last closed accounting period. Reports never use the current time, so reruns are reproducible.
CLOSING_DATE = date(2024, 12, 31)
CLOSING_MONTH = CLOSING_DATE.replace(day=1)

# Lower bounds of the sale amount buckets, in whole currency units. The first bucket starts at 0.
TICKET_BOUNDS = (20, 50, 100, 200, 500, 1_000)

# The rate card under negotiation: percent of gross by product and installment kind.
PROPOSED_RATE_CARD = {
    "Visa Débito": {"a_vista": 0.95},
    "Master Débito": {"a_vista": 0.95},
    "Elo Débito": {"a_vista": 1.30},
    "Visa Crédito": {"a_vista": 1.74, "parcelado": 2.05},
    "Master Crédito": {"a_vista": 1.74, "parcelado": 2.05},
    "Elo Crédito": {"a_vista": 2.04, "parcelado": 2.71},
}
