"""Field-level and file-level validation of extract files.

Files are loaded atomically, so one invalid field in one detail record rejects the whole file.
Nearly all records match a fast-path regex that validates them in one step; individual field
rules are evaluated only for the rest.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    size,
    sort_array,
    when,
)

from settlebook import defaults
from settlebook.functions.money import AMOUNT_TYPE
from settlebook.functions.text import matches_regex, sql_literal
from settlebook.operators import fields, records
from settlebook.operators.joins import lookup_join
from settlebook.operators.records import LINE_KEY, is_record_type
from settlebook.sources import layout

OK = "ok"
NO_HEADER = "no_header"

CODE_FIELDS = (
    "entry_type",
    "product_kind",
    "capture_mode",
    "brand",
    "product",
    "txn_type",
)


@dataclass(frozen=True)
class ExpectedHeader:
    """Header values a file must have to be accepted for loading."""

    layout_version: str = defaults.LAYOUT_VERSION
    recipient: str = defaults.RECIPIENT


DEFAULT_EXPECTED_HEADER = ExpectedHeader()


def require_layout(parsed: DataFrame) -> DataFrame:
    """Return `parsed` if its schema matches the layout, in order; otherwise raise ValueError.

    Columns before the first layout field, such as file_name and line_no, are ignored.
    """
    expected_dtypes = [
        (field.name, AMOUNT_TYPE if field.kind == "money" else "string")
        for field in layout.DETAIL_FIELDS
    ]
    actual_dtypes = list(
        dropwhile(lambda column: column[0] not in layout.FIELDS, parsed.dtypes)
    )
    if actual_dtypes != expected_dtypes:
        difference = sorted(set(actual_dtypes) ^ set(expected_dtypes)) or "their order"
        raise ValueError(
            f"the columns of the parsed details differ from the layout: {difference}"
        )
    return parsed


def _explode_violations(
    lines: DataFrame, names: Iterable[str] = layout.FIELDS
) -> DataFrame:
    """Return one row per rule a CV line violates, indexed from 0, with all the line's `faults`."""
    slow_path_lines = lines.where(
        is_record_type(layout.DETAIL)
        & ~matches_regex("line", layout.DETAIL_FAST_PATH_PATTERN)
    )
    # An outer explode keeps Spark from evaluating `faults` a second time in an inferred filter.
    return (
        fields.with_validation_errors(slow_path_lines, names)
        .select("*", posexplode_outer("faults").alias("fault_no", "fault"))
        .where(isnotnull("fault_no"))
        .select(
            *LINE_KEY, "line", "faults", "fault_no", "fault.field_name", "fault.value"
        )
    )


def find_invalid_records(lines: DataFrame) -> DataFrame:
    """Return each invalid detail record with its raw text and the names of its invalid fields."""
    invalid_lines = (
        _explode_violations(lines)
        .where(col("fault_no") == 0)
        .select(
            *LINE_KEY,
            array_join("faults.field_name", ",").alias("bad_fields"),
            size("faults").alias("bad_field_count"),
            "line",
        )
    )
    return records.exclude_boundary_lines(invalid_lines, lines)


def _aggregate_violations_by_field(violations: DataFrame) -> DataFrame:
    return violations.groupBy("file_name", "field_name").agg(
        count("*").alias("bad_details"),
        F.min("line_no").alias("first_line_no"),
        min_by("value", "line_no").alias("first_value"),
        count_if(col("fault_no") == 0).alias("first_faults"),
    )


def summarize_field_violations(details: DataFrame) -> DataFrame:
    """Return the violation count and first occurrence for each file and invalid field."""
    return _aggregate_violations_by_field(_explode_violations(details)).drop(
        "first_faults"
    )


def find_invalid_codes(lines: DataFrame) -> DataFrame:
    """Return the line numbers of invalid codes, grouped by file, field and value."""
    value = col("value")
    is_unused = (col("field_name") == "txn_type") & value.isin(*layout.UNUSED_TXN_TYPES)
    problem = when(is_unused, "unused").otherwise("unknown")
    return (
        records.exclude_boundary_lines(_explode_violations(lines, CODE_FIELDS), lines)
        .groupBy(
            "file_name",
            "field_name",
            value.alias("bad_value"),
            problem.alias("problem"),
        )
        .agg(
            count("*").alias("occurrences"),
            sort_array(collect_list("line_no")).alias("line_nos"),
        )
    )


class _FileCheck(NamedTuple):
    verdict: str
    fails: Column
    message: str


def _build_file_checks(expected: ExpectedHeader) -> list[_FileCheck]:
    """Build the checks on a file summary, in order of verdict precedence."""
    return [
        _FileCheck(NO_HEADER, ~col("has_header"), "the first line is not a header"),
        _FileCheck("no_trailer", ~col("has_trailer"), "the last line is not a trailer"),
        _FileCheck(
            "bad_header",
            col("layout_version") != expected.layout_version,
            f"the layout version is not {expected.layout_version}",
        ),
        _FileCheck(
            "bad_header",
            col("recipient") != expected.recipient,
            f"the recipient is not {expected.recipient}",
        ),
        _FileCheck(
            "bad_header",
            col("has_header") & isnull("generated_on"),
            "the header has no real date",
        ),
        _FileCheck("no_details", col("details") == 0, "the file has no details"),
    ]


def _first_failure(checks: list[_FileCheck]) -> Column:
    return coalesce(*(when(check.fails, check.verdict) for check in checks))


def _aggregate_violations_by_file(lines: DataFrame) -> DataFrame:
    """Return the invalid record count, field names and error messages per file with violations."""
    rule_descriptions_sql = ", ".join(
        f"'{field.name}', {sql_literal(field.rule.description)}"
        for field in layout.VALIDATED_FIELDS
    )
    message = format_string(
        '%s: must be %s; broken by %d details, first on line %d with "%s"',
        "field_name",
        expr(f"map({rule_descriptions_sql})[field_name]"),
        "bad_details",
        "first_line_no",
        "first_value",
    )
    # The collected lists are bounded: at most one item per layout field.
    return (
        _aggregate_violations_by_field(
            records.exclude_boundary_lines(_explode_violations(lines), lines)
        )
        .groupBy("file_name")
        .agg(
            F.sum("first_faults").alias("bad_details"),
            sort_array(collect_list("field_name")).alias("bad_fields"),
            sort_array(collect_list(message)).alias("field_messages"),
        )
    )


def validate_files(
    lines: DataFrame, expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER
) -> DataFrame:
    """Return each file's summary with its verdict and all validation errors.

    The verdict is the first that applies of no_header, no_trailer, bad_header, no_details,
    bad_fields and ok. bad_fields is an array of names; error_text has one message per line.
    """
    checks = _build_file_checks(expected)
    field_verdict = when(isnull("bad_fields"), OK).otherwise("bad_fields")
    messages = [
        when(check.fails, f"{check.verdict}: {check.message}") for check in checks
    ]
    return (
        records.summarize_files(lines)
        .join(_aggregate_violations_by_file(lines), "file_name", "left")
        .withColumns(
            {
                "verdict": coalesce(_first_failure(checks), field_verdict),
                "bad_details": coalesce("bad_details", lit(0)),
                "error_text": nullif(
                    concat_ws("\n", *messages, "field_messages"), lit("")
                ),
            }
        )
        .drop("field_messages")
    )


def get_accepted_files(
    lines: DataFrame, expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER
) -> DataFrame:
    """Return the name and header date of every file that passes validation.

    An accepted file has a header and a trailer, so all of its CV lines are detail records.
    """
    files_with_violations = _explode_violations(lines).select("file_name").distinct()
    return (
        records.summarize_files(lines)
        .where(_first_failure(_build_file_checks(expected)).isNull())
        .join(
            files_with_violations.withColumn("is_bad", lit(True)), "file_name", "left"
        )
        .where(isnull("is_bad"))
        .select("file_name", "generated_on")
    )


def _parse_and_cast(details: DataFrame) -> DataFrame:
    return fields.to_warehouse_schema(require_layout(fields.parse_fields(details)))


def parse_accepted_details(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse the detail records of the accepted `files` into the warehouse schema.

    The result includes the columns of `files`, which covers a single batch and is broadcast to
    avoid shuffling the raw text.
    """
    details = lines.where(is_record_type(layout.DETAIL))
    return _parse_and_cast(details.join(broadcast(files), "file_name"))


def clean_details(details: DataFrame, violations: DataFrame) -> DataFrame:
    """Parse the detail records of files with no field violations into the warehouse schema."""
    invalid_files = violations.select("file_name")
    return _parse_and_cast(
        lookup_join(
            details, invalid_files, ["file_name"], "left_anti", spread_by=["line_no"]
        )
    )


def field_combinations(
    lines: DataFrame, files: DataFrame, names: list[str]
) -> DataFrame:
    """Return the distinct combinations of the named fields for each of the accepted `files`.

    Rows use the warehouse schema and include the columns of `files`, the record count (`details`)
    and the first line_no. Aggregating before the join avoids shuffling the raw text.
    """
    combinations = (
        fields.parse_fields(lines.where(is_record_type(layout.DETAIL)), names)
        .groupBy("file_name", *names)
        .agg(count("*").alias("details"), F.min("line_no").alias("line_no"))
    )
    return fields.to_warehouse_schema(combinations.join(files, "file_name"))
