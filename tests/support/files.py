"""Builders for test extract files. The acquirer, store, card and account are synthetic."""

from pathlib import Path

# Fields of a valid detail record in file order, each padded to its fixed width.
DEFAULT_DETAIL = {
    "record_code": "CV",
    "store_id": "090000001000151",
    "txn_nsu": "000000000001",
    "txn_date": "20240305",
    "txn_time": "120000",
    "entry_type": "0",
    "entry_date": "20240404",
    "product_kind": "C",
    "capture_mode": "2",
    "gross_amt": "00000010000",
    "discount_amt": "00000000200",
    "net_amt": "00000009800",
    "card_no": "000999999******0001",
    "installment_no": "00",
    "installment_total": "00",
    "installment_nsu": "000000000000",
    "inst_gross_amt": "00000000000",
    "inst_discount_amt": "00000000000",
    "inst_net_amt": "00000000000",
    "bank": "900",
    "branch": "000001",
    "account": "111111     ",
    "auth_code": "000000123456",
    "brand": "002",
    "product": "001",
    "interchange_fee_amt": "00000000120",
    "admin_fee_amt": "00000000080",
    "inst_interchange_amt": "00000000000",
    "inst_admin_amt": "00000000000",
    "cross_border_reducer_amt": "00000000000",
    "prepay_fee_amt": "00000000000",
    "prepay_net_amt": "00000000000",
    "txn_type": "00",
    "order_code": " " * 30,
    "country": "BRA",
    "sale_merchant": "200000007",
    "pay_merchant": "200000007",
    "pay_tax_id": "90000001000151",
    "due_date": "20240404",
    "debit_balance_flag": " ",
    "resend_flag": " ",
    "origin_nsu": "42    ",
    "reserved_tail": "   ",
    "recv_op_no": " " * 20,
    "recv_op_seq": "00",
    "recv_op_type": " ",
    "recv_op_amt": "00000000000",
    "record_seq": "000002",
}


def detail(nsu: int = 1, **texts: str) -> str:
    """Build a detail line, overriding default fields with the left-aligned values in `texts`."""
    fields = DEFAULT_DETAIL | {"txn_nsu": f"{nsu:012}"} | texts
    return "".join(
        text.ljust(len(DEFAULT_DETAIL[name])) for name, text in fields.items()
    )


def make_header(
    day: str = "20240306", version: str = "002.0a", recipient: str = "000084620"
) -> str:
    """Build a header line."""
    return (
        f"A0{version}{day}013000000001{'ADQUIRÊNCIA DE TESTE':30}0001{recipient}N000001"
    )


def make_trailer(line_count: int = 3) -> str:
    """Build the trailer line for a file with `line_count` lines."""
    return f"A9{line_count:06}{line_count:06}"


def make_extract(*details: str, **header_fields: str) -> list[str]:
    """Return the lines of an extract file: header, `details` and trailer."""
    return [make_header(**header_fields), *details, make_trailer(len(details) + 2)]


def to_line_rows(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    """Convert file contents to rows of the extract_lines table."""
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def write_files(output_dir: Path, lines_by_file: dict[str, list[str]]) -> str:
    """Write Latin-1 encoded files to `output_dir` and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_file.items():
        (output_dir / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode("latin-1")
        )
    return str(output_dir)
