"""Completeness, ordering and duplicate checks for extracts, regardless of validation result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    count_if,
    equal_null,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sha2,
    when,
)

from settlebook.functions.money import as_total, from_cents, sum_amount
from settlebook.functions.text import slice_text, matches_regex
from settlebook.operators.fields import parse_fields
from settlebook.operators.joins import lookup_join
from settlebook.operators.ordering import BLOCK_COLUMN, with_running_total
from settlebook.operators.records import (
    LINE_KEY,
    filter_detail_lines,
    is_record_type,
    sum_over_details,
)
from settlebook.sources import layout
from settlebook.sources.scratch import materialize

_DETAIL_SEQ_START = layout.FIELDS["record_seq"].start
# Offsets of the six-digit record number (its position in the file) for each record type.
_RECORD_NUMBER_SPANS = {
    layout.DETAIL: (_DETAIL_SEQ_START, _DETAIL_SEQ_START + 6),
    layout.HEADER: layout.HEADER_FIELDS["header_seq"],
    layout.LOT_HEADER: layout.LOT_HEADER_FIELDS["lot_seq"],
    layout.LOT_TRAILER: layout.LOT_TRAILER_FIELDS["lot_seq"],
    layout.TRAILER: layout.TRAILER_FIELDS["trailer_seq"],
}
# Block size used to number a file's lots in parallel, with one task per block.
LINES_PER_BLOCK = 50_000
_HASH_WORDS = 4


def _parse_stated_number(code: str, span: tuple[int, int]) -> Column:
    """Parse the number at `span` in records of type `code`; null unless digits fill the span."""
    start, end = span
    text = slice_text("line", start, end)
    is_valid = is_record_type(code) & matches_regex(text, f"[0-9]{{{end - start}}}")
    return when(is_valid, text.try_cast("bigint"))


def _extract_control_values(lines: DataFrame) -> DataFrame:
    """Extract each line's contribution to the actual and stated counts and totals."""
    lot_trailer_fields = layout.LOT_TRAILER_FIELDS
    control_values = lines.withColumns(
        {
            "is_cv": is_record_type(layout.DETAIL).cast("int"),
            "opens_lot": is_record_type(layout.LOT_HEADER).cast("int"),
            "ends_lot": is_record_type(layout.LOT_TRAILER).cast("int"),
            "stated_lines": _parse_stated_number(
                layout.TRAILER, layout.TRAILER_FIELDS["total_records"]
            ),
            "stated_details": _parse_stated_number(
                layout.LOT_TRAILER, lot_trailer_fields["lot_details"]
            ),
            "stated_gross": from_cents(
                _parse_stated_number(
                    layout.LOT_TRAILER, lot_trailer_fields["lot_gross"]
                )
            ),
        }
    )
    return parse_fields(control_values, ["gross_amt"]).withColumn(
        "gross_amt", when(col("is_cv") == 1, col("gross_amt"))
    )


def _stated_lot_totals() -> tuple[Column, Column]:
    gross = F.sum("stated_gross")
    return (
        F.sum("stated_details").alias("stated_details"),
        when(gross.isNotNull(), as_total(gross)).alias("stated_gross"),
    )


def _lot_totals_match() -> Column:
    counts_match = equal_null("details", "stated_details")
    return counts_match & equal_null("gross_total", "stated_gross")


def control_totals(lines: DataFrame) -> DataFrame:
    """Reconcile each file's line count, detail count and gross total against its trailers."""
    stated_details, stated_gross = _stated_lot_totals()
    return (
        _extract_control_values(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            max_by("stated_lines", "line_no").alias("stated_lines"),
            sum_over_details("is_cv").alias("details"),
            stated_details,
            as_total(sum_over_details("gross_amt")).alias("gross_total"),
            stated_gross,
        )
        .withColumn(
            "is_balanced",
            equal_null("line_count", "stated_lines") & _lot_totals_match(),
        )
    )


def lot_totals(lines: DataFrame) -> DataFrame:
    """Reconcile each lot's detail count and gross total against its trailer.

    A lot starts with a header and ends with a trailer; either one marks a lot boundary.
    Detail records outside any lot form a separate lot with no stated totals.
    """
    boundary_lines = lines.where(
        is_record_type(layout.LOT_HEADER) | is_record_type(layout.LOT_TRAILER)
    )
    control_values = _extract_control_values(
        filter_detail_lines(lines).unionByName(boundary_lines)
    ).withColumns(
        {
            "border": col("opens_lot") + col("ends_lot"),
            BLOCK_COLUMN: floor(col("line_no") / LINES_PER_BLOCK),
        }
    )
    boundary_counts = with_running_total(
        control_values, ["file_name"], ["line_no"], "border", "borders"
    )
    stated_details, stated_gross = _stated_lot_totals()
    lots = materialize(
        boundary_counts.groupBy(
            "file_name", (col("borders") - col("ends_lot")).alias("stretch")
        ).agg(
            F.min(BLOCK_COLUMN).alias(BLOCK_COLUMN),
            F.max("line_no").alias("last_line_no"),
            F.sum("is_cv").alias("details"),
            stated_details,
            sum_amount("gross_amt").alias("gross_total"),
            stated_gross,
        )
    )
    return with_running_total(
        lots, ["file_name"], ["stretch"], lit(1), "lot_no"
    ).select(
        "file_name",
        col("lot_no").cast("int"),
        *("last_line_no", "details", "stated_details", "gross_total", "stated_gross"),
        _lot_totals_match().alias("is_balanced"),
    )


def find_misnumbered_files(lines: DataFrame) -> DataFrame:
    """Find files whose record numbers differ from their line numbers, with the first mismatch.

    The first mismatch shows where records were dropped, duplicated or reordered. Lines with an
    unknown record type or an unparseable number also count as misnumbered.
    """
    record_no = coalesce(
        *(
            _parse_stated_number(code, span)
            for code, span in _RECORD_NUMBER_SPANS.items()
        )
    )
    return (
        lines.select(*LINE_KEY, record_no.alias("record_no"))
        .where(~equal_null("record_no", "line_no"))
        .groupBy("file_name")
        .agg(
            count("*").alias("misnumbered_lines"),
            count_if(isnull("record_no")).alias("unreadable_lines"),
            F.min("line_no").alias("first_line_no"),
            min_by("record_no", "line_no").alias("first_record_no"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that have the same detail records as another file, in any order.

    Files are compared by fingerprint: 128 bits of each record's SHA-256 are split into four
    words, each summed per file. Sums are order-independent, reflect duplicate records and avoid
    collecting a file in one place. Each record is hashed only up to its record number, which
    changes when the record is resent in another file.
    """
    digest = when(
        is_record_type(layout.DETAIL),
        sha2(slice_text("line", 0, _DETAIL_SEQ_START), 256),
    )
    hash_words = {
        f"word_{i}": conv(slice_text("digest", 8 * i, 8 * i + 8), 16, 10).cast("bigint")
        for i in range(_HASH_WORDS)
    }
    fingerprint_cols = ["details", *hash_words]
    fingerprints = materialize(
        lines.select(*LINE_KEY, digest.alias("digest"))
        .withColumns({"details": isnotnull("digest").cast("int"), **hash_words})
        .groupBy("file_name")
        .agg(*(sum_over_details(column).alias(column) for column in fingerprint_cols))
        .where(col("details") > 0)
    )
    duplicates = (
        fingerprints.groupBy(*fingerprint_cols)
        .agg(F.min("file_name").alias("original_name"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return lookup_join(
        fingerprints, duplicates, fingerprint_cols, spread_by=["file_name"]
    ).select("file_name", "original_name", "copies", "details")
