"""Streaming ingestion of extract files."""

from pyspark.sql import DataFrame, SparkSession

from settlebook.operators import control
from settlebook.operators.validation import DEFAULT_EXPECTED_HEADER, ExpectedHeader
from settlebook.plans.loading.batch import (
    FILES_PER_BATCH,
    BatchLoader,
    iter_file_batches,
)
from settlebook.sources.schemas import ENTRIES, FILE_LOG
from settlebook.sources.scratch import scratch_tables
from settlebook.sources.tables import open_warehouse
from settlebook.streaming.runner import run_micro_batches
from settlebook.streaming.sources import stream_listings


def ingest_extracts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    *,
    follow: bool = False,
    expected: ExpectedHeader = DEFAULT_EXPECTED_HEADER,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Watch a folder and load each new file into the star schema exactly once.

    The control table tracks processed files: any file already loaded or rejected by this or
    another job is skipped, so replaying a micro-batch is idempotent. Returns every file's status.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    loader = BatchLoader(warehouse, input_dir, expected)

    def load_micro_batch(listing_df: DataFrame, _: int) -> None:
        warehouse.catch_up()
        pending_df = control.find_pending_files(listing_df, warehouse.read(FILE_LOG))
        with (
            scratch_tables(spark) as materialize_fn,
            loader.prepare(
                iter_file_batches(pending_df, files_per_batch, materialize_fn),
                materialize_fn,
            ) as batches,
        ):
            for batch in batches:
                loader.load(batch, materialize_fn)
                warehouse.publish()

    run_micro_batches(
        stream_listings(spark, input_dir),
        warehouse,
        "arrivals",
        load_micro_batch,
        follow,
    )
    return control.summarize_stored_files(
        warehouse.read(ENTRIES), warehouse.read(FILE_LOG)
    )
