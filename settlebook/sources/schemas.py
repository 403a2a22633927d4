"""Schemas and constraints for the tables that the jobs read and write."""

from dataclasses import dataclass

from settlebook.functions.money import AMOUNT_TYPE, RATE_TYPE

ENTRIES = "settlement_entries"
FILE_LOG = "file_log"
DIMENSIONS = ("dim_date", "dim_store", "dim_product", "dim_payment")
WAREHOUSE_TABLES = (ENTRIES, FILE_LOG, *DIMENSIONS)
# Entries removed during cleaning, with their outcome and kept_entry_id.
QUARANTINE = "quarantined_entries"


@dataclass(frozen=True)
class Schema:
    """Column types in table order. Only the columns listed in `optional` are nullable."""

    types: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in table order."""
        return list(self.types)

    @property
    def key(self) -> str:
        """The first column, which is the primary key of a warehouse table."""
        return self.columns[0]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


SCHEMAS = {
    ENTRIES: Schema(
        {
            "entry_id": "bigint",
            "file_id": "bigint",
            "store_id": "string",
            "txn_nsu": "bigint",
            "txn_date": "date",
            "txn_time": "string",
            "entry_type": "string",
            "entry_date": "date",
            "product_kind": "string",
            "capture_mode": "string",
            "gross_amt": AMOUNT_TYPE,
            "discount_amt": AMOUNT_TYPE,
            "net_amt": AMOUNT_TYPE,
            "card_no": "string",
            "installment_no": "int",
            "installment_total": "int",
            "installment_nsu": "bigint",
            "inst_gross_amt": AMOUNT_TYPE,
            "inst_discount_amt": AMOUNT_TYPE,
            "inst_net_amt": AMOUNT_TYPE,
            "bank": "string",
            "branch": "string",
            "account": "string",
            "auth_code": "string",
            "brand": "string",
            "product": "string",
            "interchange_fee_amt": AMOUNT_TYPE,
            "admin_fee_amt": AMOUNT_TYPE,
            "inst_interchange_amt": AMOUNT_TYPE,
            "inst_admin_amt": AMOUNT_TYPE,
            "cross_border_reducer_amt": AMOUNT_TYPE,
            "prepay_fee_amt": AMOUNT_TYPE,
            "prepay_net_amt": AMOUNT_TYPE,
            "txn_type": "string",
            "order_code": "string",
            "country": "string",
            "due_date": "date",
            "debit_balance_flag": "string",
            "resend_flag": "string",
            "origin_nsu": "string",
            "recv_op_no": "string",
            "recv_op_seq": "string",
            "recv_op_type": "string",
            "recv_op_amt": AMOUNT_TYPE,
            "loaded_at": "timestamp_ntz",
        },
        optional=(
            "bank",
            "branch",
            "account",
            "order_code",
            "debit_balance_flag",
            "resend_flag",
            "origin_nsu",
            "recv_op_no",
            "recv_op_seq",
            "recv_op_type",
            "recv_op_amt",
        ),
    ),
    FILE_LOG: Schema(
        {
            "file_id": "bigint",
            "file_name": "string",
            "generated_on": "date",
            "processed_at": "timestamp_ntz",
            "status": "string",
            "error_text": "string",
            "archive_path": "string",
        },
        optional=("error_text", "archive_path"),
    ),
    "dim_date": Schema(
        {"cal_date": "date", "weekday": "string", "cal_month": "int", "cal_year": "int"}
    ),
    "dim_store": Schema(
        {
            "store_id": "string",
            "sale_merchant": "string",
            "pay_merchant": "string",
            "pay_tax_id": "string",
        }
    ),
    "dim_product": Schema({"product": "string", "description": "string"}),
    "dim_payment": Schema({"brand": "string", "payment_kind": "string"}),
    "extract_lines": Schema(
        {"file_name": "string", "line_no": "int", "line": "string"}
    ),
    "file_listing": Schema(
        {
            "file_name": "string",
            "place": "string",
            "is_folder": "boolean",
            "size_bytes": "bigint",
            "modified_at": "timestamp_ntz",
        },
        optional=("size_bytes", "modified_at"),
    ),
    "rate_scenarios": Schema(
        {
            "scenario": "string",
            "product": "string",
            "installment_kind": "string",
            "rate": RATE_TYPE,
        },
        optional=("product", "installment_kind", "rate"),
    ),
    "contract_rates": Schema(
        {
            "rate_id": "bigint",
            "store_id": "string",
            "product": "string",
            "installment_kind": "string",
            "valid_from": "date",
            "rate": RATE_TYPE,
        },
        optional=("rate",),
    ),
    "till_receipts": Schema(
        {
            "receipt_id": "bigint",
            "store_id": "string",
            "sold_at": "timestamp_ntz",
            "amount": AMOUNT_TYPE,
            "txn_nsu": "bigint",
            "auth_code": "string",
            "note": "string",
        },
        optional=("sold_at", "amount", "txn_nsu", "auth_code", "note"),
    ),
    "bank_credits": Schema(
        {
            "credit_id": "bigint",
            "bank": "string",
            "branch": "string",
            "account": "string",
            "credit_date": "date",
            "amount": AMOUNT_TYPE,
            "memo": "string",
        },
        optional=("amount", "memo"),
    ),
}

# Maximum string lengths that downstream systems accept in these columns.
ARCHIVE_PATH_LIMIT = 255
ENTRY_TEXT_LIMITS = {
    "store_id": 15,
    "txn_time": 6,
    "card_no": 19,
    "bank": 3,
    "branch": 6,
    "account": 11,
    "auth_code": 12,
    "order_code": 30,
    "country": 3,
    "origin_nsu": 6,
    "recv_op_no": 20,
}
