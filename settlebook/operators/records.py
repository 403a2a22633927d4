"""Parse extract file lines into header, trailer and detail records.

`lines` always has the columns file_name, line_no and line. The header is a file's first line
and the trailer its last, so a CV line in either position is not a detail record.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from settlebook.functions.dates import parse_compact_date
from settlebook.functions.text import slice_text, strip
from settlebook.operators.fields import parse_fields
from settlebook.sources import layout
from settlebook.sources.scratch import materialize

LINE_KEY = ["file_name", "line_no"]


def is_record_type(code: str) -> Column:
    """Check whether a line starts with the given record type code."""
    return col("line").startswith(code)


def exclude_boundary_lines(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop rows of a small `df` that refer to a file's first or last line in `lines`."""
    boundary_lines = (
        lines.groupBy("file_name")
        .agg(array(F.min("line_no"), F.max("line_no")).alias("edges"))
        .select(
            "file_name", explode("edges").alias("line_no"), lit(True).alias("is_edge")
        )
    )
    # Spark would push an anti join below the operations that produce `df` and shuffle the raw text.
    return (
        df.join(boundary_lines, LINE_KEY, "left")
        .where(isnull("is_edge"))
        .drop("is_edge")
    )


def _find_misplaced_lines(lines: DataFrame) -> DataFrame:
    """Return the keys of CV lines in the header or trailer position of their file.

    These only occur in malformed files. The result is materialized so that Spark knows it is
    small and can drop these lines without shuffling the raw text.
    """
    boundary_line_nos = array(
        min_by("cv_line_no", "line_no"), max_by("cv_line_no", "line_no")
    )
    cv_line_no = when(is_record_type(layout.DETAIL), col("line_no"))
    return materialize(
        lines.select(*LINE_KEY, cv_line_no.alias("cv_line_no"))
        .groupBy("file_name")
        .agg(array_compact(boundary_line_nos).alias("edges"))
        .select("file_name", explode("edges").alias("line_no"))
    )


def filter_detail_lines(lines: DataFrame) -> DataFrame:
    """Return all detail lines."""
    cv_lines = lines.where(is_record_type(layout.DETAIL))
    return cv_lines.join(_find_misplaced_lines(lines), LINE_KEY, "left_anti")


def parse_details(lines: DataFrame) -> DataFrame:
    """Parse all fields of every detail record, without validation."""
    return parse_fields(filter_detail_lines(lines))


def get_first_details(
    lines: DataFrame, limit: int, field_names: Iterable[str]
) -> DataFrame:
    """Parse `field_names` from each file's first `limit` detail records, numbered by detail_no."""
    row_number = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    # Spark also applies the rank limit before the shuffle. Keep one extra row in case the file
    # starts with a CV line.
    first_cv_lines = (
        lines.where(is_record_type(layout.DETAIL))
        .withColumn("cv_no", row_number)
        .where(col("cv_no") <= limit + 1)
    )
    details = (
        exclude_boundary_lines(first_cv_lines, lines)
        .select("file_name", row_number.alias("detail_no"), "line_no", "line")
        .where(col("detail_no") <= limit)
    )
    return parse_fields(details, field_names)


def sum_over_details(column: str) -> Column:
    """Build a per-file aggregate that sums `column`, set only on CV lines, over detail records.

    Subtracting the values of the first and last lines avoids a join to identify them.
    """
    value = coalesce(column, lit(0))
    last_value = when(count("*") > 1, max_by(value, "line_no")).otherwise(0)
    return F.sum(value) - min_by(value, "line_no") - last_value


def _record(code: str, fields: dict[str, tuple[int, int]]) -> Column:
    """Return the line prefix covering `fields`, or null if the record type is not `code`."""
    return when(
        is_record_type(code),
        slice_text("line", 0, max(end for _, end in fields.values())),
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header fields, trailer fields and line counts.

    Fields are raw strings, except for the parsed generated_on and the trimmed acquirer. They are
    null if the record is missing.
    """
    header_cols = {
        name: slice_text("header", *span) for name, span in layout.HEADER_FIELDS.items()
    }
    header_cols["generated_on"] = parse_compact_date(header_cols["generated_on"])
    header_cols["acquirer"] = strip(header_cols["acquirer"])
    trailer_cols = {
        name: slice_text("trailer", *span)
        for name, span in layout.TRAILER_FIELDS.items()
    }
    presence_flags = {
        "has_header": isnotnull("header"),
        "has_trailer": isnotnull("trailer"),
    }
    return (
        lines.select(
            *LINE_KEY,
            _record(layout.HEADER, layout.HEADER_FIELDS).alias("header"),
            _record(layout.TRAILER, layout.TRAILER_FIELDS).alias("trailer"),
            is_record_type(layout.DETAIL).cast("int").alias("is_cv"),
        )
        .groupBy("file_name")
        .agg(
            min_by("header", "line_no").alias("header"),
            max_by("trailer", "line_no").alias("trailer"),
            count("*").alias("line_count"),
            sum_over_details("is_cv").alias("details"),
        )
        .withColumns({**presence_flags, **header_cols, **trailer_cols})
        .drop("header", "trailer")
    )
