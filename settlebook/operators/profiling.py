"""Compute an exact profile of every column in the star schema.

Tables are unpivoted into (column, value) rows and counted in one aggregation, which reads
each column once and combines repeated values before the shuffle.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnull,
    length,
    lit,
    stack,
    substring_index,
    unix_date,
    when,
)

from settlebook.functions.dates import to_epoch_microseconds
from settlebook.functions.money import AMOUNT_TYPE, to_cents
from settlebook.operators.audits import Warehouse
from settlebook.operators.frames import union_all
from settlebook.sources.schemas import SCHEMAS, WAREHOUSE_TABLES

# Every column as `table.column`. The `column_no` of an unpivoted row is an index into this list.
_PROFILED_COLUMNS = [
    f"{table}.{column}"
    for table in WAREHOUSE_TABLES
    for column in SCHEMAS[table].columns
]
_NULLABLE_COLUMNS = [
    f"{table}.{name}" for table in WAREHOUSE_TABLES for name in SCHEMAS[table].optional
]
# Wide tables are read in several narrow scans to limit the distinct values held per task.
_COLUMNS_PER_SCAN = 8


def _encode_as_integer(column: str, dtype: str) -> Column:
    """Encode a non-string column as integers, preserving distinctness."""
    if dtype == "date":
        return unix_date(column).cast("bigint")
    if dtype == "timestamp_ntz":
        return to_epoch_microseconds(col(column))
    return to_cents(column) if dtype == AMOUNT_TYPE else col(column).cast("bigint")


def _unpivot_table(table: str, df: DataFrame) -> Iterator[DataFrame]:
    """Unpivot each batch of columns to (column_no, text, number), with the unused value null."""
    null_text = lit(None).cast("string")
    null_number = lit(None).cast("bigint")
    columns = list(SCHEMAS[table].types.items())
    for start in range(0, len(columns), _COLUMNS_PER_SCAN):
        batch = columns[start : start + _COLUMNS_PER_SCAN]
        stack_args = []
        for name, dtype in batch:
            stack_args.append(lit(_PROFILED_COLUMNS.index(f"{table}.{name}")))
            stack_args += (
                [name, null_number]
                if dtype == "string"
                else [null_text, _encode_as_integer(name, dtype)]
            )
        yield df.select(
            stack(lit(len(batch)), *stack_args).alias("column_no", "text", "number")
        )


def profile_columns(tables: Warehouse) -> DataFrame:
    """Compute row, null and distinct counts and max length per column, including empty tables."""
    is_null = isnull("text") & isnull("number")
    stats = (
        union_all(
            df
            for table in WAREHOUSE_TABLES
            for df in _unpivot_table(table, tables[table])
        )
        .groupBy("column_no", "text", "number")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(length("text")).alias("max_length"),
        )
    )
    column_names = stats.sparkSession.tvf.posexplode(lit(_PROFILED_COLUMNS)).select(
        col("pos").alias("column_no"),
        substring_index("col", ".", 1).alias("table_name"),
        substring_index("col", ".", -1).alias("column_name"),
    )
    profile = column_names.join(stats, "column_no", "left").drop("column_no")
    return profile.fillna(0, ["row_count", "null_count", "distinct_count"])


def find_null_violations(profile: DataFrame) -> DataFrame:
    """Return the profile rows of non-nullable columns that contain nulls."""
    is_nullable = concat_ws(".", "table_name", "column_name").isin(_NULLABLE_COLUMNS)
    return profile.where((col("null_count") > 0) & ~is_nullable)
