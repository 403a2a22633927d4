"""Fixed-width layout of an extract file: field offsets and validation rules.

A file consists of a header (A0), lots (L0, CV details, L9) and a trailer (A9). Character offsets
are zero-based and end-exclusive. The reader, the validator and the typed detail record are all
generated from the definitions in this module.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from settlebook.functions.dates import VALID_DATE_PATTERN
from settlebook.functions.terms import EARLY_SETTLEMENT, FORECAST, NORMAL_SETTLEMENT

HEADER = "A0"
LOT_HEADER = "L0"
DETAIL = "CV"
LOT_TRAILER = "L9"
TRAILER = "A9"

# Field offsets in the header, lot header, lot trailer and trailer records.
HEADER_FIELDS = {
    "layout_version": (2, 8),
    "generated_on": (8, 16),
    "generated_time": (16, 22),
    "movement_id": (22, 28),
    "acquirer": (28, 58),
    "sender": (58, 62),
    "recipient": (62, 71),
    "processing_type": (71, 72),
    "header_seq": (72, 78),
}
LOT_HEADER_FIELDS = {"lot_date": (2, 10), "lot_type": (10, 12), "lot_seq": (12, 18)}
LOT_TRAILER_FIELDS = {"lot_details": (2, 8), "lot_gross": (8, 22), "lot_seq": (22, 28)}
TRAILER_FIELDS = {"total_records": (2, 8), "trailer_seq": (8, 14)}

# Mappings from the acquirer's codes to the labels stored in the warehouse.
ENTRY_TYPES = {"0": FORECAST, "1": NORMAL_SETTLEMENT, "2": EARLY_SETTLEMENT}
CAPTURE_MODES = {
    "1": "Manual",
    "2": "Pos",
    "3": "Pdv",
    "4": "Trn Off",
    "5": "Internet",
    "6": "URA",
    "8": "Indefinido",
    "9": "Outros",
}
BRANDS = {"001": "Master", "002": "Visa", "007": "Elo"}
PRODUCTS = {
    "001": "Visa Crédito",
    "002": "Master Crédito",
    "003": "Visa Débito",
    "004": "Master Débito",
    "005": "Elo Crédito",
    "006": "Elo Débito",
    **{f"{code:03}": "Outros" for code in range(7, 13)},
}
TXN_TYPES = {"00": "Normal"}
# Transaction types that the layout defines but that the merchant never uses.
UNUSED_TXN_TYPES = ("01", "02", "03", "04")

# The two amount formats used in extracts.
CENTS_PATTERN = "[0-9]+"
DECIMAL_PATTERN = r"[0-9]+\.[0-9]*|\.[0-9]+"

_DIGIT = "[0-9]"
_VISIBLE_ASCII = "[!-~]"


@dataclass(frozen=True)
class FieldRule:
    """Validation rule for a field.

    `pattern` matches every valid value. `usual` lists the common ASCII formats as
    (pattern, length) pairs, all of them valid; lines that use only these formats take the
    validator's fast path.
    """

    description: str
    pattern: str
    usual: tuple[tuple[str, int], ...]


def _fixed_length_patterns(
    char_class: str, *lengths: int
) -> tuple[tuple[str, int], ...]:
    return tuple((f"{char_class}{{{length}}}", length) for length in lengths)


def _digits_rule(longest: int, shortest: int | None = None) -> FieldRule:
    shortest = shortest or longest
    length_text = str(longest) if shortest == longest else f"{shortest} to {longest}"
    fast_path_patterns = _fixed_length_patterns(
        _DIGIT, *range(longest, shortest - 1, -1)
    )
    return FieldRule(
        f"{length_text} digits", f"{_DIGIT}{{{shortest},{longest}}}", fast_path_patterns
    )


def _padded_digits_rule(width: int) -> FieldRule:
    """Build the rule for a zero-padded number, which the acquirer may send unpadded or blank."""
    return FieldRule(
        f"{width} digits",
        f"{_DIGIT}{{{width}}}",
        _fixed_length_patterns(_DIGIT, *range(width, -1, -1)),
    )


def _length_rule(*lengths: int) -> FieldRule:
    description = f"{' or '.join(map(str, lengths))} characters"
    pattern = "|".join(f".{{{length}}}" for length in lengths)
    return FieldRule(
        description, pattern, _fixed_length_patterns(_VISIBLE_ASCII, *lengths)
    )


def _enum_rule(*codes: str) -> FieldRule:
    description = f"one of {', '.join(code or 'blank' for code in codes)}"
    return FieldRule(
        description, "|".join(codes), tuple((code, len(code)) for code in codes)
    )


# Most amounts in a detail record are zero, and a literal is the fastest pattern to match.
_MONEY_RULE = FieldRule(
    "an unsigned amount",
    f"{CENTS_PATTERN}|{DECIMAL_PATTERN}",
    (("0" * 11, 11), *_fixed_length_patterns(_DIGIT, 11)),
)
_DATE_RULE = FieldRule(
    "a real date yyyymmdd", VALID_DATE_PATTERN, ((VALID_DATE_PATTERN, 8),)
)
_RECENT_DATE_PATTERN = f"(?![01]){VALID_DATE_PATTERN}"
_RECENT_DATE_RULE = FieldRule(
    "a real date yyyymmdd from 2000 on",
    _RECENT_DATE_PATTERN,
    ((_RECENT_DATE_PATTERN, 8),),
)
_STORE_ID_RULE = FieldRule(
    "an id that ends in 14 digits",
    f".{_DIGIT}{{14}}",
    _fixed_length_patterns(_DIGIT, 15, 14),
)


@dataclass(frozen=True)
class Field:
    """A detail record field. Its value is the trimmed substring, zero-padded if `zero_filled`.

    `kind` is the target type in the warehouse: text, money, date, int, bigint, or filled
    for text that is zero-padded only after passing validation.
    """

    name: str
    start: int
    end: int
    rule: FieldRule | None = None
    kind: str = "text"
    zero_filled: bool = False
    labels: Mapping[str, str] | None = None

    @property
    def width(self) -> int:
        return self.end - self.start


def _money_field(name: str, start: int, end: int) -> Field:
    return Field(name, start, end, _MONEY_RULE, "money")


def _coded_field(
    name: str,
    start: int,
    end: int,
    labels: Mapping[str, str],
    zero_filled: bool = False,
) -> Field:
    return Field(
        name, start, end, _enum_rule(*labels), zero_filled=zero_filled, labels=labels
    )


DETAIL_FIELDS = (
    Field("record_code", 0, 2, _length_rule(2)),
    Field("store_id", 2, 17, _STORE_ID_RULE, zero_filled=True),
    Field("txn_nsu", 17, 29, _digits_rule(12), "bigint"),
    Field("txn_date", 29, 37, _RECENT_DATE_RULE, "date"),
    Field("txn_time", 37, 43, _digits_rule(6)),
    _coded_field("entry_type", 43, 44, ENTRY_TYPES),
    Field("entry_date", 44, 52, _DATE_RULE, "date"),
    Field("product_kind", 52, 53, _enum_rule("C", "D", "V")),
    _coded_field("capture_mode", 53, 54, CAPTURE_MODES),
    _money_field("gross_amt", 54, 65),
    _money_field("discount_amt", 65, 76),
    _money_field("net_amt", 76, 87),
    Field("card_no", 87, 106, _length_rule(19), zero_filled=True),
    Field("installment_no", 106, 108, _padded_digits_rule(2), "int", zero_filled=True),
    Field(
        "installment_total", 108, 110, _padded_digits_rule(2), "int", zero_filled=True
    ),
    Field(
        "installment_nsu", 110, 122, _padded_digits_rule(12), "bigint", zero_filled=True
    ),
    _money_field("inst_gross_amt", 122, 133),
    _money_field("inst_discount_amt", 133, 144),
    _money_field("inst_net_amt", 144, 155),
    Field("bank", 155, 158, _length_rule(3)),
    Field("branch", 158, 164, _length_rule(6)),
    Field("account", 164, 175, _length_rule(6)),
    Field("auth_code", 175, 187, _length_rule(12), zero_filled=True),
    _coded_field("brand", 187, 190, BRANDS, zero_filled=True),
    _coded_field("product", 190, 193, PRODUCTS, zero_filled=True),
    _money_field("interchange_fee_amt", 193, 204),
    _money_field("admin_fee_amt", 204, 215),
    _money_field("inst_interchange_amt", 215, 226),
    _money_field("inst_admin_amt", 226, 237),
    _money_field("cross_border_reducer_amt", 237, 248),
    _money_field("prepay_fee_amt", 248, 259),
    _money_field("prepay_net_amt", 259, 270),
    _coded_field("txn_type", 270, 272, TXN_TYPES),
    Field("order_code", 272, 302),
    Field("country", 302, 305, _enum_rule("BRA")),
    Field("reserved", 305, 356),
    Field("sale_merchant", 305, 314, _length_rule(9)),
    Field("pay_merchant", 314, 323, _length_rule(9)),
    Field("pay_tax_id", 323, 337, _digits_rule(14)),
    Field("due_date", 337, 345, _DATE_RULE, "date"),
    Field("debit_balance_flag", 345, 346, _enum_rule("D", "")),
    Field("resend_flag", 346, 347, _enum_rule("R", "")),
    Field("origin_nsu", 347, 353, _digits_rule(6, shortest=1), "filled"),
    Field("reserved_tail", 353, 356),
    Field("recv_op_no", 356, 376, _length_rule(20, 0)),
    Field("recv_op_seq", 376, 378, _length_rule(2)),
    Field(
        "recv_op_type", 378, 379, _enum_rule("C", "G", "P", "R", "A", "F", "E", "U", "")
    ),
    _money_field("recv_op_amt", 379, 390),
    Field("record_seq", 390, 397, _length_rule(6)),
)
FIELDS = {field.name: field for field in DETAIL_FIELDS}
VALIDATED_FIELDS = tuple(field for field in DETAIL_FIELDS if field.rule)


def _build_fast_path_pattern() -> str:
    """Build a regex for details whose validated fields all use a common, left-aligned format."""
    *leading_fields, last_field = VALIDATED_FIELDS
    parts, offset = [], 0
    for field in leading_fields:
        if field.start > offset:
            gap_width = field.start - offset
            parts.append(f"(?>{' ' * gap_width}|.{{{gap_width}}})")
        alternatives = (
            pattern + " " * (field.width - length)
            for pattern, length in field.rule.usual
        )
        parts.append(f"(?>{'|'.join(alternatives)})")
        offset = field.end
    last_field_pattern = "|".join(pattern for pattern, _ in last_field.rule.usual)
    return f"{''.join(parts)}(?:{last_field_pattern})"


DETAIL_FAST_PATH_PATTERN = _build_fast_path_pattern()
