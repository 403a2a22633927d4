"""Write a stream to a `TableStore`, applying each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from settlebook.operators.frames import get_shuffle_partitions
from settlebook.session import session_settings
from settlebook.sources.scratch import MaterializeFn, scratch_tables
from settlebook.sources.store import TableStore

# Trigger interval for jobs running with `follow=True`.
POLL_INTERVAL = "1 minute"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    stage_changes: Callable[[DataFrame, MaterializeFn], object],
    follow: bool = False,
) -> None:
    """Call `stage_changes` on each micro-batch of `stream_df` and commit the changes to the store.

    The batch ID is committed with the changes. If the job fails before Spark checkpoints the
    batch as complete, Spark replays it, and the stored ID prevents it from being applied twice.
    """
    last_batch_key = f"{name}_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.catch_up()
        if batch_id <= store.notes.get(last_batch_key, -1):
            # A replayed batch must still be evaluated so that Spark's state store is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_tables(store.spark) as materialize:
            stage_changes(batch_df, materialize)
        store.notes[last_batch_key] = batch_id
        store.publish()

    run_micro_batches(stream_df, store, name, process_batch, follow)


def run_micro_batches(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    follow: bool,
) -> None:
    """Pass each micro-batch and its ID to `process_batch` at least once, checkpointing in the store."""
    trigger = {"processingTime": POLL_INTERVAL} if follow else {"availableNow": True}
    # By default Spark starts a task for each file of a batch, just to look up its size.
    settings = _STATE_SETTINGS | {
        _LISTING_PARALLELISM_KEY: str(get_shuffle_partitions(stream_df))
    }
    with session_settings(store.spark, settings):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
