"""Streaming jobs that derive sales and their fees from entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from settlebook.functions.terms import SALE_KEY, txn_month
from settlebook.operators.sales import (
    aggregate_fee_totals,
    mdr_percent,
    sale_fee,
    fee_rollup_aggregates,
)
from settlebook.sources.schemas import ENTRIES
from settlebook.sources.scratch import MaterializeFn
from settlebook.sources.store import MAX_FOLDERS, TableStore, get_schema_ddl
from settlebook.streaming.runner import run_stream
from settlebook.streaming.sources import stream_table

NEW_SALES = "new_sales"
MONTHLY_MDR = "live_monthly_mdr"


def deduplicate_sales_stream(entries: DataFrame) -> DataFrame:
    """Emit each sale once, in the micro-batch where it first appears. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a sale to one task, whereas an aggregation
    combines them map-side. The batch timestamp is constant within a micro-batch and preserved on
    replay, so a sale is new as long as it has been seen with only one timestamp.
    """
    return (
        entries.select(*SALE_KEY, current_timestamp().alias("batch_time"))
        .groupBy(*SALE_KEY)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where(col("is_new"))
        .drop("is_new")
    )


def announce_sales(
    spark: SparkSession, input_dir: str, store_dir: str, *, follow: bool = False
) -> DataFrame:
    """Append each sale to the `new_sales` table once, when its first entry arrives."""
    store = TableStore(spark, store_dir)
    sales = deduplicate_sales_stream(
        stream_table(spark, input_dir, ENTRIES, SALE_KEY)
    ).select("*", sale_fee())
    store.declare(NEW_SALES, get_schema_ddl(sales))
    run_stream(
        sales,
        store,
        NEW_SALES,
        lambda batch_df, _: _append_sales(store, batch_df),
        follow,
    )
    return store.read(NEW_SALES)


def _append_sales(store: TableStore, sales: DataFrame) -> None:
    """Append sales and periodically compact new folders, labelling the output to avoid recompaction."""
    store.append(NEW_SALES, sales)
    uncompacted = [
        path for path, label in store.folders(NEW_SALES).items() if label is None
    ]
    if len(uncompacted) > MAX_FOLDERS:
        compacted = store.write(
            NEW_SALES, store.read_folders(NEW_SALES, uncompacted), lit("merged")
        )
        store.attach(NEW_SALES, compacted, instead_of=uncompacted)


def _compute_monthly_totals(sales: DataFrame) -> DataFrame:
    return aggregate_fee_totals(sales, txn_month().alias("txn_month"), "product")


def track_monthly_mdr(
    spark: SparkSession, input_dir: str, store_dir: str, *, follow: bool = False
) -> DataFrame:
    """Incrementally update fee totals by month and product, however late the entries arrive."""
    store = TableStore(spark, store_dir)
    sales = deduplicate_sales_stream(stream_table(spark, input_dir, ENTRIES, SALE_KEY))
    store.declare(MONTHLY_MDR, get_schema_ddl(_compute_monthly_totals(sales)))

    def merge_monthly_totals(new_sales: DataFrame, _: MaterializeFn) -> None:
        subtotals = _compute_monthly_totals(new_sales).unionByName(
            store.read(MONTHLY_MDR)
        )
        store.replace(
            MONTHLY_MDR,
            subtotals.groupBy("txn_month", "product").agg(*fee_rollup_aggregates()),
        )

    run_stream(sales, store, MONTHLY_MDR, merge_monthly_totals, follow)
    return store.read(MONTHLY_MDR).select("*", mdr_percent())
