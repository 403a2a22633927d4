"""Random tables with low-cardinality values to force all kinds of ties and key collisions.

All data is synthetic, and many extract lines are deliberately malformed.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from settlebook.functions.terms import EARLY_SETTLEMENT, FORECAST, NORMAL_SETTLEMENT
from tests.support import files
from tests.support.rows import make_attempt, make_entry, write_tables

STORES = ["S1", "S1", "S1", "S2", "S3", "s1", "", "S1 "]
PRODUCTS = ["Visa Crédito", "Visa Crédito", "Elo Débito", "Outros", "visa crédito", ""]
KINDS = ["a_vista", "parcelado"]
DAYS = [
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 3, 10),
    date(2024, 10, 2),
    date(2024, 11, 30),
    date(2024, 12, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
TIMES = [
    "000000",
    "000001",
    "000200",
    "023000",
    "115900",
    "120000",
    "120400",
    "120500",
    "235900",
]
RECEIPT_TIMES = [
    "00:00",
    "02:31",
    "12:02",
    "12:10",
    "12:10:00.000001",
    "11:53:59.999999",
]
BAD_TIMES = ["240000", "126000", "12000", "1200000", "12:00:", "120000\n"]
AMOUNTS = list(
    map(Decimal, ["100", "100", "100", "0", "-100", "0.25", "200", "9999999.99"])
)
AUTH_CODES = [
    "000000ab12",
    "AB12",
    " a b12",
    "0 0ab12",
    "0000",
    "",
    "é1",
    "É1",
    "77",
    "78",
    "79",
]
STATUSES = ["SUCESSO", "SUCESSO", "ERRO", "ERRO", "PROCESSANDO", "sucesso", "SUCESSO "]
FILE_NAMES = [
    *(
        f"EXTRATO_AB_{feed}_20240301_{seq:05}"
        for feed in ("7", "007")
        for seq in range(1, 40, 3)
    ),
    "EXTRATO_AB_7_20240230_00099",
    "EXTRATO_AB_7_20240301_00002 (cópia)",
    "EXTRATO_AB_7_20240301_00003.gz",
    "EXTRATO_AB_7_20240301_00005\n",
    "EXTRATO it's 100%+[x]*",
    "_EXTRATO",
    ".EXTRATO",
    "extrato_ab_7_20240301_00050",
]
NOISE_CHARACTERS = " \t\x01\x1f\xa0\x85\r09.-+²éAD"


def random_corrupt_detail(rng: Random) -> str:
    """Return a detail line that is truncated, extended, or has one character or field replaced."""
    line = files.detail(rng.randrange(5))
    choice = rng.random()
    if choice < 0.1:
        return line[: rng.randrange(2, len(line))]
    if choice < 0.15:
        return line + rng.choice([" ", "\r", "7", " tail"])
    if choice < 0.5:
        position = rng.randrange(2, len(line))
        return line[:position] + rng.choice(NOISE_CHARACTERS) + line[position + 1 :]
    field_name = rng.choice(list(files.DEFAULT_DETAIL)[1:])
    numeric_variants = [
        "",
        "1",
        " 2",
        "\t7",
        "1.005",
        ".5",
        "7.",
        ".",
        "-1",
        "1e2",
        "1 1",
        "\xa01",
    ]
    replacement = rng.choice([*numeric_variants, "20230229", "19991231", "00000101"])
    return files.detail(
        rng.randrange(5),
        **{field_name: replacement[: len(files.DEFAULT_DETAIL[field_name])]},
    )


def _random_valid_detail(rng: Random) -> str:
    return files.detail(
        rng.randrange(4),
        store_id=rng.choice(["090000001000151", "90000002000105", "X90000003000150"]),
        pay_merchant=rng.choice(["200000007", "200000007", "20000000é"]),
        txn_date=rng.choice(["20240229", "20241201", "20250607"]),
        gross_amt=rng.choice(["00000010000", "100.", "99.995", "5"]),
        product=rng.choice(["001", "6", "007", "012"]),
        brand=rng.choice(["002", "7"]),
        order_code=rng.choice(["", "PEDIDO Nº 1", "\xa0ação\t"]),
    )


def _random_file_lines(rng: Random) -> list[str]:
    lines = [files.make_header(rng.choice(["20240306"] * 6 + ["20240305", "20240231"]))]
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        details = [_random_valid_detail(rng) for _ in range(rng.randrange(1, 6))]
        details += [
            random_corrupt_detail(rng) for _ in range(rng.choice([0, 0, 0, 1, 9]))
        ]
        lot_trailer = f"L9{len(details):06}{10_000 * len(details):014}000009"
        lines += [
            "L020240306RE000002",
            *details,
            lot_trailer[: rng.choice([28, 28, 12])],
        ]
    lines += rng.choice(
        [[], [], [], [""], ["cv"], [files.make_header()], [files.make_trailer()]]
    )
    lines.append(files.make_trailer(len(lines) + 1))
    return rng.choice([lines] * 9 + [lines[2:], lines[:-2], [*lines, ""], lines[2:3]])


def _random_extract_files(rng: Random) -> dict[str, list[str]]:
    lines_by_file = {name: _random_file_lines(rng) for name in FILE_NAMES[2:]}
    detail_a = files.detail(1)
    detail_b = files.detail(2)
    return lines_by_file | {
        "EXTRATO_twin_a": files.make_extract(detail_a, detail_a, detail_b),
        "EXTRATO_twin_b": files.make_extract(
            detail_b, detail_a, files.detail(1, record_seq="000009")
        ),
        "EXTRATO_near_twin": files.make_extract(detail_a, detail_b, detail_b),
        "EXTRATO_bad_edges": ["CV", detail_a, "CV"],
    }


def _random_entry(rng: Random, entry_id: int) -> dict:
    choice = rng.choice
    txn_date = choice(DAYS)
    gross_amt = choice(AMOUNTS)
    return make_entry(
        entry_id=entry_id,
        file_id=rng.randrange(1, 70),
        store_id=choice(STORES),
        txn_nsu=rng.randrange(4),
        txn_date=txn_date,
        txn_time=choice(TIMES * 3 + BAD_TIMES),
        entry_type=choice(
            [FORECAST] * 4 + [NORMAL_SETTLEMENT, EARLY_SETTLEMENT, "other"]
        ),
        entry_date=txn_date + timedelta(choice([0, 1, 1, 30])),
        due_date=txn_date + timedelta(choice([0, 1, 30, 31, 300])),
        brand=choice(["Visa", "Visa", "Amex"]),
        product=choice(PRODUCTS),
        card_no=choice(["1", "1", "", "2" * 20]),
        auth_code=choice(AUTH_CODES),
        gross_amt=gross_amt,
        net_amt=gross_amt - choice([2, 2, 0, -1]),
        installment_no=choice([0, 1, 1, 2]),
        installment_total=choice([0, 1, 2, 2, 10]),
        inst_gross_amt=choice([50, 50, 49]),
        inst_net_amt=choice([49, 49, 50]),
        interchange_fee_amt=choice([0, 1]),
        admin_fee_amt=choice([0, 1]),
        prepay_fee_amt=choice([0, 1, 40, -1]),
        prepay_net_amt=choice([0, 48, 97]),
        bank=choice(["900", "900", "", None]),
        order_code=choice([None, "", "😀" * 30, "x" * 31]),
        loaded_at=choice([datetime(2024, 11, 30, 23, 59), datetime(2024, 12, 1)]),
    )


def _random_receipt(rng: Random, receipt_id: int) -> tuple:
    choice = rng.choice
    timestamp = datetime.combine(
        choice(DAYS), time.fromisoformat(choice(RECEIPT_TIMES))
    )
    sold_at = choice([timestamp] * 9 + [None])
    nsu = choice([None] * 4 + [0, 1, 9])
    auth_code = choice([*AUTH_CODES, *[None] * 15])
    return (
        receipt_id,
        choice(STORES),
        sold_at,
        choice([*AMOUNTS, None]),
        nsu,
        auth_code,
        None,
    )


def _random_attempt(rng: Random, file_id: int) -> dict:
    return make_attempt(
        file_id,
        rng.choice([*FILE_NAMES, "EXTRATO_gone"]),
        rng.choice(STATUSES),
        day=rng.choice([1, 1, 2, 7, 8, 20]),
        generated_on=rng.choice(
            [date(2024, 3, 31)] * 5 + [date(2024, 4, 1), date(2024, 6, 30)]
        ),
        error_text=rng.choice([None, "", "b\na", "a\n\nb\nb", "é", " a"]),
        archive_path=rng.choice([None, "p" * 255, "p" * 256]),
    )


def _random_stores(rng: Random) -> list[tuple]:
    merchant_codes = [*map(str, range(30)), ""]
    tax_ids = [
        "1" * 14,
        "",
        "11.111.111/001",
        "1" * 14 + "\n",
        *(f"{n:014}" for n in range(40)),
    ]
    store_ids = [
        "S1",
        "S2",
        "",
        "090000001000151",
        *(f"T{number}" for number in range(25)),
    ]
    stores = []
    for store_id in store_ids:
        sale_merchant = rng.choice(merchant_codes)
        pay_merchant = rng.choice([sale_merchant, *rng.choices(merchant_codes, k=3)])
        stores.append((store_id, sale_merchant, pay_merchant, rng.choice(tax_ids)))
    return [*stores, ("U1", "u", "v", ""), ("U2", "v", "u", ""), ("U3", "w", "u", "")]


def _make_scenarios() -> list[tuple]:
    rate_key = ("Visa Crédito", "a_vista")
    return [
        ("twin_b", *rate_key, "1.2345"),
        ("twin_a", *rate_key, "1.2345"),
        ("free", "Elo Débito", "parcelado", 0),
        ("free", "Outros", "a_vista", -1),
        ("misspelt", "Visa Credito", "avista", 1),
        ("repeated", *rate_key, 1),
        ("repeated", *rate_key, 1),
        ("no_rate", *rate_key, None),
        ("no_key", None, "a_vista", 1),
        ("no_key", None, "a_vista", 1),
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write edge-case data for every table to `data_dir` and return its path."""
    rng = Random(seed)
    choice = rng.choice
    receipts = [_random_receipt(rng, receipt_id) for receipt_id in range(400)]
    credits = [
        (
            credit_id,
            choice(["900", ""]),
            "000001",
            "111111",
            choice(DAYS),
            choice([*AMOUNTS, None]),
            None,
        )
        for credit_id in range(40)
    ]
    return write_tables(
        data_dir,
        settlement_entries=[_random_entry(rng, entry_id) for entry_id in range(900)],
        file_log=[_random_attempt(rng, file_id) for file_id in range(1, 60)],
        file_listing=[
            (name, location, rng.random() < 0.1, choice([None, 0, 5]), None)
            for name in FILE_NAMES
            for location in choice([["archive"], ["archive", "landing"], ["landing"]])
        ],
        extract_lines=files.to_line_rows(_random_extract_files(rng)),
        dim_store=_random_stores(rng),
        dim_date=[
            (date(1999, 1, 1), "Friday", 13, 1999),
            *((day, "Someday", day.month, day.year) for day in DAYS[1:]),
        ],
        dim_product=[
            ("Visa Crédito", "credit"),
            ("Elo Débito", ""),
            ("Outros", "other"),
        ],
        dim_payment=[("Visa", "Special")],
        rate_scenarios=_make_scenarios(),
        contract_rates=[
            (
                rate_id,
                choice(STORES),
                choice(PRODUCTS),
                choice(KINDS),
                choice(DAYS),
                choice([None, 0, 2, 6]),
            )
            for rate_id in range(150)
        ],
        till_receipts=receipts + receipts[:60],
        bank_credits=credits + credits[:10],
    )
