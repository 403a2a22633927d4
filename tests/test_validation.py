"""Tests for detail record parsing, field validation rules and file-level validation."""

import re
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from settlebook.functions.dates import VALID_DATE_PATTERN
from settlebook.operators import records, validation
from settlebook.operators.validation import ExpectedHeader
from settlebook.plans import extracts
from settlebook.plans.crosscheck import build_job_sql
from tests.support.awkward import random_corrupt_detail
from tests.support.crosscheck import assert_matches_sql
from tests.support.files import (
    DEFAULT_DETAIL,
    detail,
    make_extract,
    make_header,
    to_line_rows,
    make_trailer,
)
from tests.support.rows import make_df, collect_sorted_tuples, write_tables

ZERO_PADDED_FIELDS = {
    "store_id",
    "card_no",
    "installment_no",
    "installment_total",
    "installment_nsu",
    "auth_code",
    "brand",
    "product",
}
# Synthetic test data: one value per field that violates its validation rule.
INVALID_VALUES = {
    **{name: "-100" for name in DEFAULT_DETAIL if name.endswith("_amt")},
    "store_id": "09000000100015X",
    "txn_nsu": "123",
    "txn_date": "19991231",
    "txn_time": "12000²",
    "entry_type": "3",
    "entry_date": "20240231",
    "product_kind": "c",
    "capture_mode": "7",
    "installment_no": "A",
    "installment_total": "-1",
    "installment_nsu": "1 2",
    "bank": "90",
    "branch": "",
    "account": "1234567",
    "brand": "003",
    "product": "013",
    "txn_type": "01",
    "country": "ARG",
    "sale_merchant": "1",
    "pay_merchant": "",
    "pay_tax_id": "90.000.001/151",
    "due_date": "2024-4-4",
    "debit_balance_flag": "C",
    "resend_flag": "r",
    "origin_nsu": "",
    "recv_op_no": "1",
    "recv_op_seq": "1",
    "recv_op_type": "X",
    "record_seq": "0000020",
}


def create_lines_df(spark, **files):
    return make_df(spark, "extract_lines", to_line_rows(files))


def parse_line_reference(line: str) -> dict:
    values = {"reserved": line[305:356].strip()}
    start = 0
    for name, default_value in DEFAULT_DETAIL.items():
        width = len(default_value) + (name == "record_seq")
        value = line[start : start + width].strip()
        start += width
        if name in ZERO_PADDED_FIELDS:
            value = value.rjust(width, "0")
        values[name] = parse_amount_reference(value) if name.endswith("_amt") else value
    return values


def parse_amount_reference(text: str) -> Decimal | None:
    if not (text.isascii() and text.replace(".", "", 1).isdigit()):
        return None
    amount = Decimal(text) if "." in text else Decimal(text) / 100
    return amount.quantize(Decimal("0.01"), "ROUND_HALF_UP")


def test_parse_details_matches_reference_parser_on_corrupt_records(spark):
    rng = Random(1)
    details = [random_corrupt_detail(rng) for _ in range(1_500)]
    parsed_df = records.parse_details(
        create_lines_df(spark, file=make_extract(*details))
    )
    rows = parsed_df.orderBy("line_no").drop("file_name", "line_no").collect()
    assert [row.asDict() for row in rows] == [
        parse_line_reference(line) for line in details
    ]


def test_validation_fast_path_does_not_miss_invalid_records(spark, tmp_path):
    # Synthetic test data: overwrite each position of a line with each of these characters.
    line = detail()
    details = [
        line[:pos] + char + line[pos + 1 :]
        for pos in range(2, 396)
        for char in " X9\xa0"
    ]
    data_dir = write_tables(
        tmp_path, extract_lines=to_line_rows({"file": make_extract(*details)})
    )
    job = extracts.quarantine_bad_records
    assert_matches_sql(job(spark, data_dir), build_job_sql(job), data_dir)


def test_field_violations_are_reported_independently(spark):
    files = {
        name: make_extract(detail(), detail(**{name: value}))
        for name, value in INVALID_VALUES.items()
    }
    violations_df = validation.summarize_field_violations(
        create_lines_df(spark, **files)
    )
    actual = collect_sorted_tuples(
        violations_df, "file_name", "field_name", "bad_details", "first_line_no"
    )
    assert actual == sorted((name, name, 1, 3) for name in INVALID_VALUES)


def test_date_pattern_matches_only_valid_calendar_dates():
    for year in (1, 1900, 2000, 2023, 2024, 2100, 2400):
        days = (date(year, 1, 1) + timedelta(offset) for offset in range(366))
        valid_dates = {f"{year:04}{day:%m%d}" for day in days if day.year == year}
        candidates = (f"{year:04}{month_and_day:04}" for month_and_day in range(10_000))
        assert {
            text for text in candidates if re.fullmatch(VALID_DATE_PATTERN, text)
        } == valid_dates
    assert not re.fullmatch(VALID_DATE_PATTERN, "00000101")


def test_validate_files_classifies_by_first_error_and_reports_all_errors(spark):
    invalid_detail = detail(product="099")
    lines_df = create_lines_df(
        spark,
        ok=make_extract(detail()),
        no_header=[detail(), invalid_detail, detail()],
        no_trailer=[make_header(version="001.0a"), detail(), make_trailer(), ""],
        bad_header=make_extract(invalid_detail, day="20240231", recipient="000000001"),
        no_details=make_extract("L020240306RE000002"),
        bad_fields=make_extract(detail(), invalid_detail),
    )
    results_by_file = {
        row.file_name: row for row in validation.validate_files(lines_df).collect()
    }
    assert all(row.verdict == name for name, row in results_by_file.items())
    assert results_by_file["ok"].error_text is None
    recipient_error, date_error, product_error = results_by_file[
        "bad_header"
    ].error_text.split("\n")
    assert "recipient" in recipient_error and "date" in date_error
    assert product_error.startswith("product:") and 'line 2 with "099"' in product_error
    assert collect_sorted_tuples(validation.get_accepted_files(lines_df)) == [
        ("ok", date(2024, 3, 6))
    ]


def test_expected_header_is_configurable(spark):
    custom_extract = make_extract(detail(), version="003.0b", recipient="000000001")
    lines_df = create_lines_df(
        spark, ours=make_extract(detail()), theirs=custom_extract
    )
    accepted_df = validation.get_accepted_files(
        lines_df, ExpectedHeader("003.0b", "000000001")
    )
    assert collect_sorted_tuples(accepted_df, "file_name") == [("theirs",)]


def test_require_layout_rejects_schema_mismatch(spark):
    parsed_df = records.parse_details(
        create_lines_df(spark, file=make_extract(detail()))
    )
    assert validation.require_layout(parsed_df) is parsed_df
    for mismatched_df in (
        parsed_df.drop("bank"),
        parsed_df.select(*reversed(parsed_df.columns[2:])),
        parsed_df.withColumn("gross_amt", parsed_df.gross_amt.cast("double")),
    ):
        with pytest.raises(ValueError, match="differ from the layout"):
            validation.require_layout(mismatched_df)


def test_validation_writes_typed_details_for_valid_files(spark, tmp_path):
    files = {
        "clean": make_extract(detail(7, product="9")),
        "dirty": make_extract(detail(), detail(bank="")),
    }
    data_dir = write_tables(tmp_path, extract_lines=to_line_rows(files))
    extracts.validate_extract_fields(spark, data_dir, output_dir=f"{tmp_path}/out")
    clean_df = spark.read.parquet(f"{tmp_path}/out/clean_details")
    assert collect_sorted_tuples(
        clean_df, "file_name", "txn_nsu", "txn_date", "product", "origin_nsu"
    ) == [("clean", 7, date(2024, 3, 5), "Outros", "000042")]
