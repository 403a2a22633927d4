"""Streaming alerts for settlements that deviate from their forecast."""

from pyspark.sql import DataFrame, SparkSession

from settlebook.functions.terms import ENTRY_ORDER, RECEIVABLE_KEY, txn_month
from settlebook.operators import receivables
from settlebook.sources.schemas import ENTRIES
from settlebook.sources.scratch import MaterializeFn
from settlebook.sources.store import (
    TableStore,
    get_schema_ddl,
    collect_distinct_labels,
    repartition_for_write,
)
from settlebook.streaming.runner import run_stream
from settlebook.streaming.sources import stream_table

ALERTS = "settlement_alerts"
ALERT_INPUT_COLUMNS = [
    *RECEIVABLE_KEY,
    *ENTRY_ORDER,
    *("entry_type", "entry_date", "installment_total", "inst_net_amt", "net_amt"),
]


def track_settlement_alerts(
    spark: SparkSession, input_dir: str, store_dir: str, *, follow: bool = False
) -> DataFrame:
    """Maintain a table of receivables that settled late or for a different amount than forecast.

    The stream keeps each receivable's latest forecast and settlement in state, so they can arrive
    in either order. When one is superseded, the alert is updated or deleted. The table is
    partitioned by sale month, and a micro-batch overwrites only the affected partitions.
    """
    store = TableStore(spark, store_dir)
    entries_df = stream_table(spark, input_dir, ENTRIES, ALERT_INPUT_COLUMNS)
    paired_df = receivables.pair_forecast_and_settlement(entries_df)
    store.declare(ALERTS, get_schema_ddl(receivables.settlement_alerts(paired_df)))

    def update_alerts(updates_df: DataFrame, materialize_fn: MaterializeFn) -> None:
        # A receivable still missing its forecast or settlement cannot have an existing alert.
        updates_df = materialize_fn(
            updates_df.dropna(subset=["expected_date", "settled_date"])
        )
        affected_months = collect_distinct_labels(updates_df, txn_month())
        unchanged_df = store.read(ALERTS, affected_months).join(
            updates_df, RECEIVABLE_KEY, "left_anti"
        )
        merged_df = unchanged_df.unionByName(receivables.settlement_alerts(updates_df))
        store.replace(
            ALERTS,
            repartition_for_write(merged_df, txn_month()),
            txn_month(),
            only=affected_months,
        )

    run_stream(paired_df, store, ALERTS, update_alerts, follow)
    return store.read(ALERTS)
