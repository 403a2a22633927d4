"""Parse, validate and cast the fields of fixed-width detail lines.

All expressions are generated from the layout. They are written as SQL strings because building
49 of them with the Column API would take thousands of JVM calls.
"""

from collections.abc import Iterable
from string import ascii_letters

from pyspark.sql import DataFrame

from settlebook.functions.money import AMOUNT_TYPE
from settlebook.functions.text import WHITESPACE, anchor_pattern, sql_literal
from settlebook.sources.layout import FIELDS, CENTS_PATTERN, DECIMAL_PATTERN, Field

# The only free-text field, and so the only one that commonly contains accented characters.
_FREE_TEXT_FIELD = FIELDS["order_code"]

# Up to this many fields are sliced directly from the string. The optimisations below only pay
# off for wider projections.
_FIELD_COUNT_THRESHOLD = 5

# With this many fields, whole-stage codegen produces a method too large for the JVM to JIT-compile.
# A lambda excludes the projection from whole-stage codegen, making it twice as fast.
_UNFUSED_LINE_NO_SQL = "transform(array(line_no), same -> same)[0] AS line_no"

_PRINTABLE_ASCII = "[ -~]*"
# Spark evaluates this cast once per row, whereas a binary column would be copied for every field.
_PLAIN_BYTES_SQL = "CAST(plain_line AS BINARY)"


def _matches_sql(text_sql: str, pattern: str) -> str:
    return f"({text_sql} RLIKE {sql_literal(anchor_pattern(pattern))})"


def _with_plain_line(lines: DataFrame) -> DataFrame:
    """Add plain_line: the line if its byte and character offsets match, otherwise null.

    String slicing rescans the line from the start for every field, which is many times slower
    than byte slicing. A line qualifies if it is printable ASCII outside the free-text field.
    That field is replaced with spaces unless the whole line is printable (`is_printable`).
    """
    blanked_sql = f"overlay(line PLACING space({_FREE_TEXT_FIELD.width}) FROM {_FREE_TEXT_FIELD.start + 1})"
    plain_line_sql = f"""CASE
        WHEN is_printable THEN line
        WHEN {_matches_sql(blanked_sql, _PRINTABLE_ASCII)} THEN {blanked_sql} END"""
    flagged_lines = lines.selectExpr(
        "*", f"{_matches_sql('line', _PRINTABLE_ASCII)} AS is_printable"
    )
    return flagged_lines.selectExpr("*", f"{plain_line_sql} AS plain_line")


def _trimmed_slice_sql(
    position: int | str, width: int | str, line_bytes: str | None
) -> str:
    text_slice_sql = (
        f"btrim(trim(substring(line, {position}, {width})), {sql_literal(WHITESPACE)})"
    )
    byte_slice_sql = (
        f"trim(CAST(substring({line_bytes}, {position}, {width}) AS STRING))"
    )
    return (
        f"coalesce({byte_slice_sql}, {text_slice_sql})"
        if line_bytes
        else text_slice_sql
    )


def _field_text_sql(field: Field, from_bytes: bool) -> str:
    """Build SQL that slices and trims a field, zero-padding it if the layout requires."""
    line_bytes = (
        f"IF(is_printable, {_PLAIN_BYTES_SQL}, NULL)"
        if field is _FREE_TEXT_FIELD
        else _PLAIN_BYTES_SQL
    )
    text_sql = _trimmed_slice_sql(
        field.start + 1, field.width, line_bytes if from_bytes else None
    )
    return f"lpad({text_sql}, {field.width}, '0')" if field.zero_filled else text_sql


def _parse_amount_sql(field: Field) -> str:
    """Build SQL that parses a money field, rounding half up to cents. Invalid values become null."""
    if field.kind != "money":
        return field.name
    cents_sql = f"CAST(try_cast({field.name} AS BIGINT) AS DECIMAL(12,0))"
    # Most amounts in a detail record are zero, so the first branch is a fast path.
    return f"""CASE
        WHEN {field.name} = repeat('0', {field.width}) THEN 0
        WHEN {_matches_sql(field.name, CENTS_PATTERN)} THEN CAST({cents_sql} * 0.01 AS {AMOUNT_TYPE})
        WHEN {_matches_sql(field.name, DECIMAL_PATTERN)} THEN try_cast({field.name} AS {AMOUNT_TYPE}) END"""


def _cast_field_sql(field: Field) -> str:
    """Build SQL that converts a parsed, validated field to its warehouse representation."""
    name = field.name
    if field.labels:
        when_clauses = (
            f"WHEN '{code}' THEN {sql_literal(label)}"
            for code, label in field.labels.items()
        )
        return f"CASE {name} {' '.join(when_clauses)} END"
    if field.kind == "date":
        date_parts = (
            f"substring({name}, 1, 4), substring({name}, 5, 2), substring({name}, 7, 2)"
        )
        return f"try_cast(concat_ws('-', {date_parts}) AS DATE)"
    if field.kind in ("int", "bigint"):
        return f"try_cast({name} AS {field.kind})"
    if field.kind == "filled":
        return f"lpad({name}, {field.width}, '0')"
    return name


def parse_fields(lines: DataFrame, field_names: Iterable[str] = FIELDS) -> DataFrame:
    """Replace `line` with the given fields: amounts as decimals (null if invalid), others as strings."""
    fields = [FIELDS[name] for name in field_names]
    is_wide = len(fields) > _FIELD_COUNT_THRESHOLD
    passthrough_cols = [
        _UNFUSED_LINE_NO_SQL if is_wide and column == "line_no" else column
        for column in lines.columns
        if column != "line"
    ]
    return (
        (_with_plain_line(lines) if is_wide else lines)
        .selectExpr(
            *passthrough_cols,
            *(f"{_field_text_sql(field, is_wide)} AS {field.name}" for field in fields),
        )
        .selectExpr(
            *passthrough_cols,
            *(f"{_parse_amount_sql(field)} AS {field.name}" for field in fields),
        )
    )


def to_warehouse_schema(details: DataFrame) -> DataFrame:
    """Cast the parsed fields of valid detail records and map codes to labels."""
    return details.selectExpr(
        *(
            (
                f"{_cast_field_sql(FIELDS[column])} AS {column}"
                if column in FIELDS
                else column
            )
            for column in details.columns
        )
    )


def with_validation_errors(
    lines: DataFrame, field_names: Iterable[str] = FIELDS
) -> DataFrame:
    """Add `faults`: the field_name and value of each given field that is invalid, sorted by name.

    Iterating over the layout as an array keeps the expression small. One branch per field would
    take Spark longer to optimise and compile than most batches take to validate.
    Spark compiles a regex once only if it is a constant, so all rules are combined into one
    pattern, and a letter prefixed to each value selects the rule that applies.
    """
    fields = [FIELDS[name] for name in sorted(field_names) if FIELDS[name].rule]
    rule_prefixes = dict(
        zip(dict.fromkeys(field.rule.pattern for field in fields), ascii_letters)
    )
    combined_pattern = "|".join(
        f"{prefix}(?:{pattern})" for pattern, prefix in rule_prefixes.items()
    )
    layout_sql = ", ".join(
        f"('{field.name}' AS name, {field.start + 1} AS position, {field.width} AS width,"
        f" {field.zero_filled} AS is_filled, '{rule_prefixes[field.rule.pattern]}' AS letter)"
        for field in fields
    )
    text_sql = _trimmed_slice_sql("field.position", "field.width", _PLAIN_BYTES_SQL)
    value_sql = f"IF(field.is_filled, lpad({text_sql}, field.width, '0'), {text_sql})"
    is_valid_sql = _matches_sql(f"concat(field.letter, {value_sql})", combined_pattern)
    errors_sql = f"""transform(
        filter(array({layout_sql}), field -> NOT {is_valid_sql}),
        field -> (field.name AS field_name, {value_sql} AS value))"""
    return _with_plain_line(lines).selectExpr(*lines.columns, f"{errors_sql} AS faults")
