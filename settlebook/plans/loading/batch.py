"""Batch loading of extract files into the star schema.

This module only stages changes in a `TableStore`. The caller publishes them, so that a
file's entries, dimension rows and control row are committed atomically.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import Enum, auto
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from settlebook.functions.dates import timestamp_ntz_literal
from settlebook.functions.money import TOTAL_TYPE
from settlebook.functions.terms import STATUS_FAILED, STATUS_LOADED, has_status
from settlebook.operators import control, dimensions, validation
from settlebook.operators.frames import union_all
from settlebook.operators.sales import aggregate_fee_totals
from settlebook.operators.validation import NO_HEADER, OK, ExpectedHeader
from settlebook.plans.loading import upkeep
from settlebook.session import run_ahead, run_concurrently
from settlebook.sources.extract_files import ExtractFiles
from settlebook.sources.schemas import ENTRIES, FILE_LOG, QUARANTINE
from settlebook.sources.scratch import MaterializeFn, materialize, scratch_tables
from settlebook.sources.store import FolderLabels, TableStore

log = logging.getLogger(__name__)

# Caps the file names numbered in one task or broadcast in a join, and the work lost if a job stops.
FILES_PER_BATCH = 50_000

UNREADABLE = "unreadable"

OUTCOME_SCHEMA = (
    f"file_name string, status string, reason string, entries_removed bigint, fee_removed {TOTAL_TYPE},"
    f" entries bigint, gross_total {TOTAL_TYPE}, fee_total {TOTAL_TYPE}"
)

_LAST_IDS_KEY = "last_ids"
# One id per possible line number, which leaves room for four billion files.
_ENTRY_IDS_PER_FILE = 2**31


class ReloadPolicy(Enum):
    """How a load handles the entries and control rows of a file's previous attempts.

    DROP_ENTRIES_AND_LOG applies only to files that have lines, as no others count as reissued.
    """

    REPLACE_IF_LOADED = auto()
    DROP_ENTRIES = auto()
    DROP_ENTRIES_AND_LOG = auto()


def iter_file_batches(
    files: DataFrame, batch_size: int, materialize_fn: MaterializeFn
) -> Iterator[DataFrame]:
    """Materialize the file names and yield range-partitioned batches of about `batch_size`."""
    file_names = materialize_fn(files.select("file_name"))
    num_batches = math.ceil(file_names.count() / batch_size)
    if num_batches == 1:
        yield file_names
    elif num_batches:
        partitioned = file_names.repartitionByRange(num_batches, "file_name")
        batched = materialize_fn(partitioned.withColumn("batch", spark_partition_id()))
        yield from (
            batched.where(col("batch") == batch_id) for batch_id in range(num_batches)
        )


class PreparedBatch(NamedTuple):
    """Batch data that has been written but not yet added to the warehouse tables."""

    attempts: DataFrame
    new_entries: FolderLabels
    stores: DataFrame
    labels: DataFrame
    last_ids: dict[str, int]


class _WarehouseSnapshot(NamedTuple):
    """Warehouse state at the start of a batch, with the highest ids of all preceding batches."""

    file_log: DataFrame
    stores: DataFrame
    last_ids: dict[str, int]


@dataclass(frozen=True)
class BatchLoader:
    """Stages a folder's extract files in a warehouse, batch by batch."""

    warehouse: TableStore
    folder: str
    expected: ExpectedHeader
    earlier: ReloadPolicy = ReloadPolicy.REPLACE_IF_LOADED

    def prepare(
        self, batches: Iterable[DataFrame], materialize_fn: MaterializeFn = materialize
    ) -> AbstractContextManager[Iterator[PreparedBatch]]:
        """Validate each batch and write its valid files. Pass the results to `load` in order.

        A file name must not appear in more than one batch. Two batches are prepared concurrently,
        so that the many small steps of a single batch do not leave cores idle.
        """

        def iter_prepare_actions() -> Iterator[Callable[[], PreparedBatch]]:
            read = self.warehouse.read
            last_ids = None
            previous_batch = None
            for file_names in batches:
                last_ids = (
                    _advance_last_ids(last_ids, previous_batch.count())
                    if last_ids
                    else self._last_ids()
                )
                snapshot = _WarehouseSnapshot(
                    read(FILE_LOG), read("dim_store"), last_ids
                )
                yield partial(self._prepare, file_names, snapshot, materialize_fn)
                previous_batch = file_names

        return run_ahead(self.warehouse.spark, iter_prepare_actions())

    def load(
        self, batch: PreparedBatch, materialize_fn: MaterializeFn = materialize
    ) -> DataFrame:
        """Add a batch's valid files to the tables, and record every file in the control table.

        Empty or missing files fail with NO_HEADER, and files that cannot be read fail as
        `unreadable`. Returns one OUTCOME_SCHEMA row per file. The result stays readable as long
        as the tables created by `materialize_fn`, here and in `prepare`, exist.
        """
        attempts, new_entries, stores, labels, last_ids = batch
        # These steps write to separate tables. New entries are attached after the old are removed.
        removed_totals, *_ = run_concurrently(
            self.warehouse.spark,
            partial(
                upkeep.remove_entries,
                self.warehouse,
                self._superseded(attempts),
                materialize_fn,
            ),
            partial(upkeep.extend_dimension, self.warehouse, "dim_store", stores),
            partial(upkeep.extend_label_dimensions, self.warehouse, labels),
            partial(self._record, attempts, last_ids),
        )
        self.warehouse.attach(ENTRIES, new_entries)
        upkeep.compact_fragmented_tables(self.warehouse)

        loaded_entries = self.warehouse.read_folders(ENTRIES, new_entries)
        return (
            attempts.select("file_id", "file_name", "status", "reason")
            .join(removed_totals, "file_name", "left")
            .join(
                aggregate_fee_totals(loaded_entries, "file_id", count_as="entries"),
                "file_id",
                "left",
            )
            .drop("file_id")
            .fillna(0)
        )

    def _prepare(
        self,
        file_names: DataFrame,
        snapshot: _WarehouseSnapshot,
        materialize_fn: MaterializeFn,
    ) -> PreparedBatch:
        spark = self.warehouse.spark
        with scratch_tables(spark) as materialize_scratch:
            extracts = ExtractFiles(file_names, self.folder, materialize_scratch)
            # Materialize the lines so that validation and loading see the same data.
            lines = materialize_scratch(extracts.lines())
            files = _assign_file_ids(extracts.files(), snapshot.last_ids)
            attempts = materialize_fn(
                self._new_attempts(files, lines, snapshot.file_log)
            )
            accepted = attempts.where(has_status(STATUS_LOADED))
            new_entries = self._write_entries(lines, accepted)
            entries = self.warehouse.read_folders(ENTRIES, new_entries)
            first_files = dimensions.find_first_files_for_new_stores(
                entries, accepted, snapshot.stores
            )
            stores, labels = run_concurrently(
                spark,
                partial(materialize_fn, _extract_stores(first_files, lines)),
                partial(
                    materialize_fn, entries.select(*dimensions.LABEL_FIELDS).distinct()
                ),
            )
        return PreparedBatch(attempts, new_entries, stores, labels, snapshot.last_ids)

    def _last_ids(self) -> dict[str, int]:
        """Return the highest ids in use. Entries are checked too, as some may lack a control row."""
        if _LAST_IDS_KEY in self.warehouse.notes:
            return self.warehouse.notes[_LAST_IDS_KEY]
        table_names = (
            name for name in (ENTRIES, QUARANTINE, FILE_LOG) if name in self.warehouse
        )
        used_ids = union_all(map(self.warehouse.read, table_names)).select(
            "file_id", "entry_id"
        )
        max_id_exprs = (
            greatest(F.max(name), lit(0)).alias(name) for name in used_ids.columns
        )
        return used_ids.agg(*max_id_exprs).first().asDict()

    def _new_attempts(
        self, files: DataFrame, lines: DataFrame, file_log: DataFrame
    ) -> DataFrame:
        """Build each file's control row, including its entry_id_base and failure reason."""
        now = timestamp_ntz_literal(datetime.now(UTC))
        read_error = concat(lit(f"{UNREADABLE}: "), "read_error")
        fallback_verdict = when(read_error.isNotNull(), UNREADABLE).otherwise(NO_HEADER)
        verdict = coalesce("verdict", fallback_verdict)
        no_lines_error = when(
            isnull("verdict"), f"{NO_HEADER}: the file is empty or missing"
        )
        latest_attempts = (
            control.get_load_attempts(file_log, files)
            .groupBy("file_name")
            .agg(F.max("processed_at").alias("last_try"))
        )
        return (
            files.join(
                validation.validate_files(lines, self.expected), "file_name", "left"
            )
            .join(latest_attempts, "file_name", "left")
            .select(
                *files.columns,
                coalesce("generated_on", now.cast("date")).alias("generated_on"),
                # The new attempt must be the latest even if another loader's clock ran ahead.
                greatest(now, "last_try").alias("processed_at"),
                when(verdict == OK, STATUS_LOADED)
                .otherwise(STATUS_FAILED)
                .alias("status"),
                coalesce(read_error, no_lines_error, "error_text").alias("error_text"),
                concat(lit(f"{self.folder}/"), "file_name").alias("archive_path"),
                when(verdict != OK, verdict).alias("reason"),
                isnotnull("verdict").alias("has_lines"),
            )
        )

    def _superseded(self, attempts: DataFrame) -> DataFrame:
        """Return the previous attempts whose entries are superseded by the new `attempts`."""
        if self.earlier is ReloadPolicy.REPLACE_IF_LOADED:
            attempts = attempts.where(has_status(STATUS_LOADED))
        elif self.earlier is ReloadPolicy.DROP_ENTRIES_AND_LOG:
            attempts = attempts.where(col("has_lines"))
        return control.get_load_attempts(self.warehouse.read(FILE_LOG), attempts)

    def _record(self, attempts: DataFrame, last_ids: dict[str, int]) -> None:
        """Append the attempts to the control table, advance the last ids, and log the counts."""
        if self.earlier is ReloadPolicy.DROP_ENTRIES_AND_LOG:
            upkeep.remove_attempts(self.warehouse, attempts.where(col("has_lines")))
        self.warehouse.append(FILE_LOG, attempts)
        num_accepted, num_attempts = attempts.agg(
            count_if(has_status(STATUS_LOADED)), count("*")
        ).first()
        self.warehouse.notes[_LAST_IDS_KEY] = _advance_last_ids(last_ids, num_attempts)
        log.info(
            "%d files accepted, %d rejected", num_accepted, num_attempts - num_accepted
        )

    def _write_entries(self, lines: DataFrame, accepted: DataFrame) -> FolderLabels:
        """Write the entries of the accepted files to new folders.

        Entry ids are derived from the file and line number, so they are stable across task retries.
        """
        files = accepted.select("file_name", "file_id", "entry_id_base", "processed_at")
        entries = validation.parse_accepted_details(lines, files).select(
            "*",
            (col("entry_id_base") + col("line_no")).alias("entry_id"),
            col("processed_at").alias("loaded_at"),
        )
        return self.warehouse.write(
            ENTRIES, entries, upkeep.file_range(), upkeep.ENTRY_LAYOUT
        )


def _extract_stores(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Build store dimension rows from the lines of `files`, since entries lack merchant codes."""
    file_dates = broadcast(files.select("file_name", "generated_on"))
    file_lines = lines.join(file_dates, "file_name", "left_semi")
    combinations = validation.field_combinations(
        file_lines, file_dates, dimensions.STORE_FIELDS
    )
    return dimensions.build_dim_store(combinations)


def _advance_last_ids(last_ids: dict[str, int], num_files: int) -> dict[str, int]:
    """Return the highest ids in use after allocating ids for `num_files` more files."""
    return {
        "file_id": last_ids["file_id"] + num_files,
        "entry_id": last_ids["entry_id"] + num_files * _ENTRY_IDS_PER_FILE,
    }


def _assign_file_ids(files: DataFrame, last_ids: dict[str, int]) -> DataFrame:
    """Assign each file a position in the batch, a file_id, and an entry_id_base for its lines."""
    position = row_number().over(Window.orderBy("file_name")).cast("bigint")
    return files.withColumns(
        {
            "place": position,
            "file_id": last_ids["file_id"] + position,
            "entry_id_base": last_ids["entry_id"]
            + (position - 1) * _ENTRY_IDS_PER_FILE,
        }
    )
