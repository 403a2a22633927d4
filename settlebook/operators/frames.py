"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame

# Use multiple tasks per core so that cores finishing early do not sit idle.
_TASKS_PER_CORE = 2


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_tasks(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` using the full shuffle partition count, before a CPU-heavy step.

    Without an explicit count, Spark would coalesce by data size into just a few partitions.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Like `repartition_across_tasks`, but capped at enough partitions to keep all cores busy.

    Intended for steps that stream their rows and run once per batch. The shuffle partition count
    is sized for the full input, so every batch would otherwise pay to launch that many tasks.
    """
    max_partitions = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(get_shuffle_partitions(df), max_partitions), *keys)
