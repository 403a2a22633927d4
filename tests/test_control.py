"""Tests for reports on files, loads and stored entries, with hand-computed expected rows."""

from datetime import date
from decimal import Decimal

from settlebook.functions.terms import (
    EARLY_SETTLEMENT,
    STATUS_FAILED,
    STATUS_INTERRUPTED,
)
from settlebook.plans import audits, control, extracts
from tests.support.files import detail, make_extract, to_line_rows
from tests.support.rows import (
    make_attempt,
    make_entry,
    collect_sorted_tuples,
    write_tables,
)


def test_preview_returns_first_five_raw_detail_records(spark, tmp_path):
    # Synthetic data: a file with no header or trailer, and an unparseable amount.
    files = {
        "bare": [detail(9), detail(1, gross_amt="x", product="7"), "L0", detail(8)],
        "long": make_extract(*[detail(2)] * 7),
        "none": make_extract(),
    }
    data_dir = write_tables(tmp_path, extract_lines=to_line_rows(files))
    preview_df = extracts.preview_extract_details(spark, data_dir)
    assert collect_sorted_tuples(
        preview_df, "file_name", "detail_no", "line_no", "product", "gross_amt"
    ) == [
        ("bare", 1, 2, "007", None),
        *(("long", detail_no, detail_no + 1, "001", 100) for detail_no in range(1, 6)),
    ]


def test_invalid_code_report_lists_all_line_numbers(spark, tmp_path):
    # Synthetic data: codes outside the allowed values.
    invalid_detail = detail(product="", product_kind="c")
    lines = make_extract(
        invalid_detail,
        detail(txn_type="04"),
        invalid_detail,
        detail(txn_type="05", entry_type=""),
    )
    data_dir = write_tables(
        tmp_path, extract_lines=to_line_rows({"f": lines, "edge": [invalid_detail]})
    )
    assert collect_sorted_tuples(extracts.invalid_code_report(spark, data_dir)) == [
        ("f", "entry_type", "", "unknown", 1, [5]),
        ("f", "product", "000", "unknown", 2, [2, 4]),
        ("f", "product_kind", "c", "unknown", 2, [2, 4]),
        ("f", "txn_type", "04", "unused", 1, [3]),
        ("f", "txn_type", "05", "unknown", 1, [5]),
    ]


def test_detects_sequence_gaps_per_feed_from_valid_file_names(spark, tmp_path):
    def make_file_name(sequence_no, feed="7", day="20240301"):
        return f"EXTRATO_AB_{feed}_{day}_{sequence_no:05}"

    file_names = [
        make_file_name(3),
        make_file_name(4),
        make_file_name(9),
        make_file_name(5, feed="07"),
        make_file_name(6, day="20240230"),
    ]
    listing = [(name, "archive", False) for name in file_names] + [
        (make_file_name(5), "archive", True)
    ]
    data_dir = write_tables(
        tmp_path, file_listing=listing, file_log=[make_attempt(1, make_file_name(7))]
    )
    assert collect_sorted_tuples(control.missing_file_sequences(spark, data_dir)) == [
        ("7", 5, 6, 2),
        ("7", 8, 8, 1),
    ]


def test_failure_rate_uses_seven_calendar_day_window(spark, tmp_path):
    file_log = [
        make_attempt(1, "a", STATUS_FAILED, 1, error_text="b\n\n\na"),
        make_attempt(2, "a", "erro", 1),
        make_attempt(3, "b", day=7, error_text="z\ny\nz"),
        make_attempt(4, "c", day=8),
    ]
    assert collect_sorted_tuples(
        control.load_quality_monitor(spark, write_tables(tmp_path, file_log=file_log))
    ) == [
        (date(2024, 3, 1), 2, 1, 0, 1, 1 / 2, "a"),
        (date(2024, 3, 7), 1, 1, 1, 0, 1 / 3, "z"),
        (date(2024, 3, 8), 1, 1, 1, 0, 0.0, None),
    ]


def test_flags_entries_not_from_latest_successful_load(spark, tmp_path):
    file_log = [
        make_attempt(1, "a"),
        make_attempt(2, "a"),
        make_attempt(3, "a", STATUS_INTERRUPTED),
        make_attempt(4, "b", STATUS_FAILED),
    ]
    entries = [make_entry(file_id=file_id) for file_id in (1, 1, 2, 3, 9)]
    data_dir = write_tables(tmp_path, file_log=file_log, settlement_entries=entries)
    assert collect_sorted_tuples(audits.audit_stray_entries(spark, data_dir)) == [
        (1, "a", "superseded", 2, 200),
        (3, "a", "unfinished", 1, 100),
        (9, None, "unlogged", 1, 100),
    ]


def test_amount_checks_run_only_on_applicable_entries(spark, tmp_path):
    installment_fields = {
        "inst_gross_amt": 50,
        "inst_discount_amt": 1,
        "inst_net_amt": 48,
    }
    prepay_fields = {
        "entry_type": EARLY_SETTLEMENT,
        "prepay_fee_amt": 3,
        "prepay_net_amt": 40,
    }
    entries = [
        make_entry(entry_id=1, prepay_fee_amt=9, **installment_fields),
        make_entry(entry_id=2, net_amt="98.01", admin_fee_amt=3),
        make_entry(
            entry_id=3, installment_total=2, **installment_fields, **prepay_fields
        ),
    ]
    violations_df = audits.entry_amount_check(
        spark, write_tables(tmp_path, settlement_entries=entries)
    )
    assert collect_sorted_tuples(violations_df) == [
        (2, "fee_components", 1, -1),
        (2, "sale_net", 1, Decimal("-0.01")),
        (3, "early_net", 1, 5),
        (3, "installment_net", 1, 1),
    ]
