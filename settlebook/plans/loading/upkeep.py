"""Insert, delete and compaction operations on warehouse tables, staged for the caller to publish."""

import logging
from collections import Counter
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, pmod

from settlebook.functions.money import sum_amount
from settlebook.operators import dimensions
from settlebook.operators.joins import lookup_join
from settlebook.operators.sales import aggregate_fee_totals
from settlebook.session import run_concurrently
from settlebook.sources.filesystem import plain_uri
from settlebook.sources.schemas import DIMENSIONS, ENTRIES, FILE_LOG
from settlebook.sources.scratch import MaterializeFn
from settlebook.sources.store import MAX_FOLDERS, TableStore, repartition_for_write

log = logging.getLogger(__name__)

# Entries are partitioned into folders by file id range, so a file lookup scans only one range.
# Range numbers wrap around, which caps the folders per write however far apart the ids are.
FILES_PER_RANGE = 10_000
RANGES = 1_024
# Sort order within each Parquet file, so that date filters can skip most pages.
ENTRY_LAYOUT = ["txn_date"]


def file_range() -> Column:
    """Return the range number of a file_id, which labels the folders that hold its entries."""
    return pmod(floor(col("file_id") / FILES_PER_RANGE), lit(RANGES))


def extend_dimension(
    warehouse: TableStore, name: str, candidates: DataFrame
) -> DataFrame:
    """Insert and return the candidates with new keys. Existing rows are never updated."""
    new_folders = warehouse.write(
        name, dimensions.find_new_dimension_rows(candidates, warehouse.read(name))
    )
    inserted = warehouse.read_folders(name, new_folders)
    num_inserted = inserted.count()
    if num_inserted:
        warehouse.attach(name, new_folders)
    log.info("%d rows added to %s", num_inserted, name)
    return inserted


def extend_label_dimensions(warehouse: TableStore, entries: DataFrame) -> None:
    """Insert new dates, products and brands from `entries` into their dimensions."""
    extend = partial(extend_dimension, warehouse)
    run_concurrently(
        warehouse.spark,
        partial(extend, "dim_date", dimensions.build_dim_date(entries)),
        partial(extend, "dim_product", dimensions.build_dim_product(entries)),
        partial(extend, "dim_payment", dimensions.build_dim_payment(entries)),
    )


def read_entries_with_source_file(
    warehouse: TableStore, ranges: Collection[str] | None = None
) -> DataFrame:
    """Read entries with their Parquet path as `stored_in`, optionally pruning folders by `ranges`."""
    has_files = bool(warehouse.folders(ENTRIES, ranges))
    file_path = col("_metadata.file_path") if has_files else lit("")
    return warehouse.read(ENTRIES, ranges).withColumn("stored_in", file_path)


def compute_stored_totals(
    warehouse: TableStore, attempts: DataFrame, keep: MaterializeFn
) -> DataFrame:
    """Return entry counts and amount totals per load attempt and Parquet file."""
    ranges, min_file_id, max_file_id = attempts.agg(
        collect_set(file_range().cast("string")), F.min("file_id"), F.max("file_id")
    ).first()
    entries = read_entries_with_source_file(warehouse, ranges).where(
        col("file_id").between(min_file_id, max_file_id)
    )
    totals = aggregate_fee_totals(
        entries, "file_id", "stored_in", count_as="entries"
    ).join(attempts.select("file_id", "file_name"), "file_id")
    # Most files have no previous attempt, and a plan known to be empty needs no Spark job.
    return keep(totals) if ranges else totals


def remove_entries(
    warehouse: TableStore, attempts: DataFrame, keep: MaterializeFn
) -> DataFrame:
    """Delete the entries written by `attempts`.

    Returns entries_removed and fee_removed for each file name that had entries deleted.
    """
    removed_totals = compute_stored_totals(warehouse, attempts, keep)
    delete_entries(warehouse, removed_totals, "file_id")
    return removed_totals.groupBy("file_name").agg(
        F.sum("entries").alias("entries_removed"),
        sum_amount("fee_total").alias("fee_removed"),
    )


def delete_entries(
    warehouse: TableStore, to_delete: DataFrame, join_key: str
) -> DataFrame:
    """Delete entries matching `to_delete` on `join_key` by rewriting their `stored_in` files.

    All other Parquet files stay in place. Returns the original contents of the replaced files.
    """
    files_to_replace = {
        plain_uri(path)
        for (path,) in to_delete.select("stored_in").distinct().collect()
    }
    original_entries = warehouse.read_folders(ENTRIES, files_to_replace)
    if not files_to_replace:
        return original_entries
    remaining = lookup_join(
        original_entries,
        to_delete.select(join_key),
        [join_key],
        "left_anti",
        spread_by=["entry_id"],
    )
    new_folders = warehouse.write(ENTRIES, remaining, file_range(), ENTRY_LAYOUT)

    affected_paths = files_to_replace | {
        path.rpartition("/")[0] for path in files_to_replace
    }
    for folder, label in warehouse.folders(ENTRIES).items():
        if folder in affected_paths:
            folder_files = set(
                map(plain_uri, warehouse.read_folders(ENTRIES, [folder]).inputFiles())
            )
            warehouse.attach(
                ENTRIES,
                dict.fromkeys(sorted(folder_files - files_to_replace), label),
                [folder],
            )
            files_to_replace -= folder_files
    if files_to_replace:
        raise ValueError(
            f"entries in nested folders, such as {min(files_to_replace)}, cannot be replaced"
        )
    warehouse.attach(ENTRIES, new_folders)
    return original_entries


def remove_attempts(warehouse: TableStore, files: DataFrame) -> None:
    """Delete all load attempts for `files` from the control table."""
    file_log = warehouse.read(FILE_LOG)
    file_names = files.select("file_name")
    remaining = lookup_join(
        file_log, file_names, ["file_name"], "left_anti", spread_by=["file_id"]
    )
    warehouse.replace(FILE_LOG, remaining)


def compact_fragmented_tables(
    warehouse: TableStore, max_folders: int = MAX_FOLDERS
) -> None:
    """Compact each control or dimension table that exceeds `max_folders` into a single folder."""
    for name in (FILE_LOG, *DIMENSIONS):
        if len(warehouse.folders(name)) > max_folders:
            warehouse.replace(name, warehouse.read(name).hint("rebalance"))


def compact_entry_folders(warehouse: TableStore) -> None:
    """Compact the entries of each file id range into one folder of well-sized files.

    Ranges with a single folder are skipped, unless an unlabeled folder may hold entries for them.
    """
    folders = warehouse.folders(ENTRIES)
    label_counts = Counter(folders.values())
    folders_to_compact = [
        path
        for path, label in folders.items()
        if label_counts[label] > 1 or None in label_counts
    ]
    if folders_to_compact:
        entries = repartition_for_write(
            warehouse.read_folders(ENTRIES, folders_to_compact), file_range()
        )
        warehouse.attach(
            ENTRIES,
            warehouse.write(ENTRIES, entries, file_range()),
            instead_of=folders_to_compact,
        )
