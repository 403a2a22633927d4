"""Intermediate tables and default outputs, stored in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, and gives the optimizer
accurate size statistics, so that Spark broadcasts it only when it really is small.
"""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from settlebook.sources.filesystem import ManagedFolder

log = logging.getLogger(__name__)

# A function that evaluates a DataFrame once and returns the materialized result.
MaterializeFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single machine may do without one."""
    spark_context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="settlebook-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for use as a default output location."""
    return ManagedFolder(spark, get_checkpoint_dir(spark), prefix).uri


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str
) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_output(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write `rows` as Parquet to `<output_dir>/<name>/run=<timestamp>-<id>` and read them back.

    Each run gets its own folder, so a job can be rerun without overwriting anything.
    If `output_dir` is not set, the checkpoint directory is used.
    """
    spark = rows.sparkSession
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid4().hex[:8]}"
    path = f"{output_dir or get_checkpoint_dir(spark)}/{name}/run={run_id}"
    output_df = _materialize_to_parquet(spark, rows, path)
    log.info("wrote %s", path)
    return output_df


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a temporary table that is deleted when the application exits."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "table")
    materialized_df = _materialize_to_parquet(spark, rows, folder.uri)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "scratch")
    try:
        yield lambda rows: _materialize_to_parquet(
            spark, rows, ManagedFolder(spark, folder.uri, "table").uri
        )
    finally:
        folder.remove()
