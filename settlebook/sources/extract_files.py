"""List extract files in a folder and read them as numbered lines.

Every regular file directly in the folder is included, regardless of its name; subfolders are
skipped. Gzip and bzip2 files are detected by content and decompressed. File names and lines
are not collected to the driver.
"""

import logging
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from settlebook.operators.frames import (
    repartition_across_cores,
    repartition_across_tasks,
)
from settlebook.operators.rows import map_partition_rows, iter_arrow_rows
from settlebook.sources.filesystem import Location
from settlebook.sources.raw_files import RawFolder, FileSplit
from settlebook.sources.schemas import SCHEMAS
from settlebook.sources.scratch import MaterializeFn, materialize
from settlebook.sources.store import create_empty_table

log = logging.getLogger(__name__)

ARCHIVE, LANDING = "archive", "landing"

# Files larger than this are split across multiple tasks.
SPLIT_BYTES = 16 * 2**20


def create_file_names_df(
    spark: SparkSession, names: Iterable[str] | str | DataFrame
) -> DataFrame:
    """Return a single-column DataFrame of distinct, non-null file_name values."""
    if not isinstance(names, DataFrame):
        name_array = pa.array(
            [names] if isinstance(names, str) else list(names), pa.string()
        )
        names = spark.createDataFrame(pa.table({"file_name": name_array}))
    return names.select("file_name").dropna().distinct()


def _flat_map_with_folder(
    rows: DataFrame, uri: str, row_fn: Callable[..., Iterable], ddl: str
) -> DataFrame:
    """Flat-map `rows` with `row_fn`, passing it the RawFolder at `uri` and each row's values."""

    def map_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        raw_folder = RawFolder(uri)
        return (result for row in partition for result in row_fn(raw_folder, *row))

    return map_partition_rows(rows, map_partition, ddl)


def list_folder(spark: SparkSession, folder: str, place: str = ARCHIVE) -> DataFrame:
    """Return the files directly in `folder` as file_listing rows, or no rows if it is missing.

    The listing runs in a Spark task and is repeated each time the result is evaluated.
    """
    location = Location(spark, folder)
    ddl = SCHEMAS["file_listing"].ddl
    if not location.exists():
        log.warning("the %s folder %s does not exist", place, folder)
        return create_empty_table(spark, ddl)

    def list_files(raw_folder: RawFolder, _: int) -> Iterator[tuple]:
        return (
            (name, place, False, size, modified_at)
            for name, size, modified_at in raw_folder.listing()
        )

    return _flat_map_with_folder(
        spark.range(1, numPartitions=1), location.uri, list_files, ddl
    )


def list_archive_and_landing(
    spark: SparkSession, archive_dir: str, landing_dir: str | None
) -> DataFrame:
    """List the files in the archive and, if it is reachable, the landing area.

    The acquirer owns the landing area; an outage there must not block archived files.
    """
    archive_df = list_folder(spark, archive_dir, ARCHIVE)
    if landing_dir is None:
        return archive_df
    try:
        return archive_df.unionByName(
            materialize(list_folder(spark, landing_dir, LANDING))
        )
    except (Py4JJavaError, PySparkException) as error:
        log.warning(
            "cannot list %s, going on with the archive alone: %s", landing_dir, error
        )
        return archive_df


def with_presence_flag(names: DataFrame, folder: str) -> DataFrame:
    """Return each file_name with an `is_present` flag, checked without listing `folder`."""
    return _flat_map_with_folder(
        repartition_across_tasks(names.select("file_name"), "file_name"),
        Location(names.sparkSession, folder).uri,
        lambda raw_folder, name: [(name, raw_folder.has(name))],
        "file_name string, is_present boolean",
    )


class ExtractFiles:
    """Reader for the Latin-1 files in a folder given by `names`, which must be distinct.

    No other files are listed or opened. A first pass counts the lines in each split and detects
    unreadable files. Each task then knows its starting line number, so the text is never shuffled.
    """

    def __init__(
        self, names: DataFrame, folder: str, materialize_fn: MaterializeFn = materialize
    ):
        self._uri = Location(names.sparkSession, folder).uri
        split_bytes = SPLIT_BYTES
        split_ddl = "file_name string, start bigint, end bigint"
        splits_df = _flat_map_with_folder(
            repartition_across_cores(names.select("file_name"), "file_name"),
            self._uri,
            lambda raw_folder, name: raw_folder.splits(name, split_bytes),
            split_ddl,
        )
        line_counts_df = _flat_map_with_folder(
            repartition_across_cores(splits_df, "file_name", "start"),
            self._uri,
            lambda raw_folder, *split: [
                (*split, *raw_folder.measure(FileSplit(*split)))
            ],
            f"{split_ddl}, line_count bigint, read_error string",
        )
        # Each window partition has only one row per split of a file.
        file_window = Window.partitionBy("file_name")
        line_count = col("line_count")
        self._splits = materialize_fn(
            line_counts_df.select(
                *FileSplit._fields,
                (
                    F.sum(line_count).over(file_window.orderBy("start"))
                    - line_count
                    + 1
                ).alias("first_line_no"),
                F.max("read_error").over(file_window).alias("read_error"),
            )
        )

    def files(self) -> DataFrame:
        """Return each file_name with its read_error, which is null unless reading failed."""
        return self._splits.where(col("start") == 0).select("file_name", "read_error")

    def lines(self) -> DataFrame:
        """Return extract_lines rows. Empty, missing and unreadable files produce no rows."""
        uri = self._uri

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return RawFolder(uri).lines(
                (FileSplit(*split), line_no)
                for *split, line_no in iter_arrow_rows(batches)
            )

        readable_splits_df = self._splits.where(isnull("read_error")).drop("read_error")
        return (
            repartition_across_cores(readable_splits_df, "file_name", "start")
            .sortWithinPartitions("file_name", "start")
            .mapInArrow(read_splits, SCHEMAS["extract_lines"].ddl)
        )


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder, logging a warning if any file is unreadable."""
    extract_files = ExtractFiles(list_folder(spark, folder), folder)
    unreadable_df = extract_files.files().dropna()
    unreadable_count, example = unreadable_df.agg(
        count("*"), F.min(struct("*"))
    ).first()
    if unreadable_count:
        log.warning(
            "%d files in %s cannot be read, such as %s (%s)",
            unreadable_count,
            folder,
            *example,
        )
    return extract_files.lines()
