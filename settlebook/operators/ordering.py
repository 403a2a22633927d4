"""Order-dependent aggregates over groups that are too large for one task.

Each group is range-partitioned into consecutive blocks. Blocks are processed in parallel, and
only the per-block totals are combined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from settlebook.operators.joins import lookup_join
from settlebook.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def assign_range_blocks(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Range-partition `df` into balanced blocks and add the partition ID as BLOCK_COLUMN.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))


def with_running_total(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the running total of `value_col` per group, including the current row.

    `df` must have a BLOCK_COLUMN that is non-decreasing along `order_cols`. `df` is read twice.
    """
    block_key = [*group_cols, BLOCK_COLUMN]
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        df.groupBy(*block_key)
        .agg(F.sum(value_col).alias("_carried"))
        .withColumn("_carried", F.sum("_carried").over(preceding_blocks))
        .dropna(subset="_carried")
    )
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(output_col, F.sum(value_col).over(running_window))
        .join(block_offsets, block_key, "left")
        .withColumn(output_col, col(output_col) + coalesce("_carried", lit(0)))
        .drop("_carried")
    )


def with_exact_median(
    df: DataFrame, group_cols: list[str], value_col: str, tie_break_cols: list[str]
) -> DataFrame:
    """Add `median`, the exact median of `value_col` in the row's group, and `group_size`.

    Spark's built-in median collects each group in one task. This uses block sizes to locate the
    blocks containing the middle rows and ranks only those. `tie_break_cols` keeps the blocks
    balanced when many values are equal.
    """
    blocks = assign_range_blocks(df, group_cols, [value_col, *tie_break_cols])
    block_key = [*group_cols, BLOCK_COLUMN]
    group_window = Window.partitionBy(*group_cols)
    block_size = col("count")
    rows_before = col("rows_before")
    median_rank = (col("group_size") + 1) / 2
    median_blocks = (
        blocks.groupBy(*block_key)
        .count()
        .withColumns(
            {
                "group_size": F.sum(block_size).over(group_window),
                "rows_before": F.sum(block_size).over(
                    group_window.orderBy(BLOCK_COLUMN)
                )
                - block_size,
            }
        )
        .where(
            (rows_before < median_rank) & (median_rank < rows_before + block_size + 1)
        )
    )
    rank = rows_before + row_number().over(
        Window.partitionBy(*block_key).orderBy(value_col)
    )
    medians = materialize(
        blocks.select(*block_key, value_col)
        .join(median_blocks, block_key)
        .withColumn("is_middle", F.abs(rank - median_rank) < 1)
        .where(col("is_middle"))
        .groupBy(*group_cols, "group_size")
        .agg(avg(value_col).alias("median"))
    )
    return lookup_join(
        blocks.drop(BLOCK_COLUMN), medians, group_cols, spread_by=tie_break_cols
    )
