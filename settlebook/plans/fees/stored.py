"""Tables derived from the entries, partitioned by month and kept in a separate table store."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    last_day,
    lit,
    xxhash64,
)

from settlebook import defaults
from settlebook.functions.dates import timestamp_ntz_literal
from settlebook.functions.terms import txn_month
from settlebook.operators import fees, sales
from settlebook.operators.frames import union_all
from settlebook.sources.filesystem import plain_uri
from settlebook.sources.schemas import ENTRIES, SCHEMAS
from settlebook.sources.scratch import new_scratch_path
from settlebook.sources.store import (
    TableStore,
    create_empty_table,
    repartition_for_write,
)
from settlebook.sources.tables import Tables

SALES, MONTHLY_MDR = "sales", "monthly_mdr"

_REPORTED_MONTHS_TABLE = "monthly_mdr_months"
# Caches entry counts and checksums per Parquet file and month, so no file is scanned twice.
_SOURCES_TABLE = "monthly_mdr_sources"
_SOURCE_FILE_KEY = ["file_path", "file_size", "file_modification_time"]
_SOURCES_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp,"
    " month date, entries bigint, checksum bigint"
)


def build_monthly_sales_table(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the entries into the `sales` table, one row per sale. A rerun overwrites it."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, SALES))
    sales_df = sales.build_sales_table(Tables(spark, data_dir)[ENTRIES])
    store.replace(
        SALES, repartition_for_write(sales_df, txn_month()), label=txn_month()
    )
    store.publish()
    return store.read(SALES)


def read_monthly_sales(
    spark: SparkSession, store_dir: str, *, month: date
) -> DataFrame:
    """Read one monthly partition of the `sales` table without opening any other."""
    return TableStore(spark, store_dir).read(SALES, [month.isoformat()])


def refresh_monthly_mdr(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    first_cutoff: date = defaults.CLOSING_MONTH,
) -> DataFrame:
    """Incrementally refresh the stored monthly report and flag restated figures.

    If the report does not exist, it is first built from the entries loaded before `first_cutoff`.
    """
    store = TableStore(spark, store_dir or new_scratch_path(spark, MONTHLY_MDR))
    tables = Tables(spark, data_dir)
    if is_first_run := MONTHLY_MDR not in store:
        initial_entries = tables[ENTRIES].where(
            col("loaded_at") < timestamp_ntz_literal(first_cutoff)
        )
        _merge_changed_months(
            store, initial_entries, _compute_month_checksums(initial_entries)
        )
        store.publish()
    previous_report = store.read(MONTHLY_MDR)
    _update_sources(store, list(tables.folders(ENTRIES)))
    if (
        _merge_changed_months(store, tables[ENTRIES], store.read(_SOURCES_TABLE))
        or is_first_run
    ):
        store.publish()
    return fees.flag_restatements(store.read(MONTHLY_MDR), previous_report)


def _compute_month_checksums(entries: DataFrame, *group_keys: str) -> DataFrame:
    return entries.groupBy(*group_keys, txn_month().alias("month")).agg(
        count("*").alias("entries"), bit_xor(xxhash64("entry_id")).alias("checksum")
    )


def _update_sources(store: TableStore, entry_dirs: list[str]) -> None:
    """Refresh the source file table, reading only new or modified files."""
    spark = store.spark
    metadata_cols = [f"_metadata.{name}" for name in _SOURCE_FILE_KEY]
    sources = create_empty_table(spark, _SOURCES_SCHEMA)
    pending_paths = entry_dirs
    if _SOURCES_TABLE in store and entry_dirs:
        existing_sources = store.read(_SOURCES_TABLE)
        files = spark.read.format("binaryFile").load(entry_dirs).select(*metadata_cols)
        new_files = files.join(
            existing_sources, _SOURCE_FILE_KEY, "left_anti"
        ).collect()
        sources = existing_sources.join(files, _SOURCE_FILE_KEY, "left_semi")
        pending_paths = [plain_uri(file.file_path) for file in new_files]
    if pending_paths:
        new_entries = spark.read.schema(SCHEMAS[ENTRIES].ddl).parquet(*pending_paths)
        # A row with a null month marks a file as processed, even if it has no entries.
        file_markers = (
            spark.read.format("binaryFile").load(pending_paths).select(*metadata_cols)
        )
        sources = union_all(
            [
                sources,
                _compute_month_checksums(new_entries, *metadata_cols),
                file_markers,
            ]
        )
    store.replace(_SOURCES_TABLE, sources)


def _merge_changed_months(
    store: TableStore, entries: DataFrame, checksums: DataFrame
) -> bool:
    """Recompute the months whose entry count or checksum changed, and return whether any did.

    A late-arriving entry may duplicate a sale that is already counted, so its month is rebuilt
    from all entries rather than appended to. Other months are neither computed nor written.
    """
    checksums_by_month = checksums.dropna(subset="month").groupBy(
        col("month").cast("string")
    )
    current = dict(
        checksums_by_month.agg(
            concat_ws(":", F.sum("entries"), bit_xor("checksum"))
        ).collect()
    )
    previous = store.notes.get(_REPORTED_MONTHS_TABLE, {})
    changed_months = sorted(
        month
        for month in previous | current
        if previous.get(month) != current.get(month)
    )
    if changed_months or MONTHLY_MDR not in store:
        affected_entries = (
            entries
            if current.keys() <= set(changed_months)
            else entries.where(_in_months(changed_months))
        )
        store.replace(
            MONTHLY_MDR,
            fees.build_monthly_report(affected_entries),
            col("txn_month"),
            only=changed_months,
        )
        store.notes[_REPORTED_MONTHS_TABLE] = current
    return bool(changed_months)


def _in_months(months: list[str]) -> Column:
    """Build a filter with one txn_date range per month, to allow Parquet predicate pushdown."""
    txn_date = col("txn_date")
    month_starts = (lit(month).cast("date") for month in months)
    return reduce(
        or_, (txn_date.between(start, last_day(start)) for start in month_starts)
    )
