"""Tests for extract completeness, record sequence and duplicate file checks."""

from settlebook.operators import deliveries
from tests.support.files import (
    detail,
    make_extract,
    make_header,
    to_line_rows,
    make_trailer,
)
from tests.support.rows import make_df, collect_sorted_tuples


def build_lot_trailer(detail_count: int, total_cents: int) -> str:
    return f"L9{detail_count:06}{total_cents:014}000000"


def test_lot_totals_detect_errors_that_cancel_out_at_file_level(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "LINES_PER_BLOCK", 2)
    lines = make_extract(
        *[detail(), build_lot_trailer(1, 10_000)],
        *[detail(), detail(), build_lot_trailer(2, 25_000)],
        *[detail(), build_lot_trailer(1, 5_000)],
    )
    lines_df = make_df(spark, "extract_lines", to_line_rows({"file": lines}))
    assert collect_sorted_tuples(
        deliveries.control_totals(lines_df), "is_balanced"
    ) == [(True,)]
    lots = collect_sorted_tuples(
        deliveries.lot_totals(lines_df), "lot_no", "details", "is_balanced"
    )
    assert lots == [(1, 1, True), (2, 2, False), (3, 1, False)]


def test_record_sequence_gap_locates_missing_line(spark):
    all_lines = [
        make_header(),
        *(detail(record_seq=f"{seq_no:06}") for seq_no in (2, 3, 4)),
        make_trailer(5),
    ]
    files = {"whole": all_lines, "gap": all_lines[:2] + all_lines[3:]}
    misnumbered_df = deliveries.find_misnumbered_files(
        make_df(spark, "extract_lines", to_line_rows(files))
    )
    assert collect_sorted_tuples(misnumbered_df) == [("gap", 2, 0, 3, 4)]


def test_duplicate_file_detection_ignores_record_order_but_not_frequency(spark):
    detail_1, detail_2 = detail(1), detail(2)
    files = {
        "a": make_extract(detail_1, detail_1, detail_2),
        "b": make_extract(
            detail_2, detail(1, record_seq="000077"), detail_1, day="20240401"
        ),
        "c": make_extract(detail_1, detail_2, detail_2),
    }
    duplicates_df = deliveries.find_duplicate_files(
        make_df(spark, "extract_lines", to_line_rows(files))
    )
    assert collect_sorted_tuples(duplicates_df) == [("a", "a", 2, 3), ("b", "a", 2, 3)]


def test_totals_keep_lot_without_trailer_separate_and_exclude_first_and_last_lines(
    spark,
):
    lines = [
        detail(),
        "L0",
        detail(),
        "L0",
        detail(),
        build_lot_trailer(1, 10_000),
        detail(),
        detail(),
    ]
    lines_df = make_df(spark, "extract_lines", to_line_rows({"file": lines}))
    lots = collect_sorted_tuples(
        deliveries.lot_totals(lines_df), "lot_no", "details", "is_balanced"
    )
    assert lots == [(1, 1, False), (2, 1, True), (3, 1, False)]
    assert collect_sorted_tuples(deliveries.control_totals(lines_df), "details") == [
        (3,)
    ]
