"""Streaming sources for directory listings, Parquet files, and rows committed to a warehouse.

This module is pickled by value, so it is shipped to the executors with the tasks that use it.
"""

import json
import re
import sys
import time
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from settlebook.operators.frames import repartition_across_tasks
from settlebook.operators.rows import map_partition_rows, iter_arrow_rows
from settlebook.sources.filesystem import Location
from settlebook.sources.raw_files import RawFolder, resolve_file_system
from settlebook.sources.schemas import SCHEMAS
from settlebook.sources.store import VERSIONS_DIR

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit the micro-batch size when a job has a long backlog to catch up on.
MAX_BYTES_PER_BATCH = 256 * 2**30
MAX_VERSIONS_PER_BATCH = 32

# Files retain their original timestamps, so `maxFileAge` could otherwise skip late arrivals.
_UNLIMITED_FILE_AGE = "36500d"
_STORE_FOLDER_PATTERN = re.compile("[0-9]{8}-[0-9a-f]{32}")


class _FolderReader(DataSourceStreamReader):
    """Stream reader that uses a folder's mtime as its offset and lists the folder in a task."""

    def __init__(self, uri: str):
        self._uri, self._changed = uri, time.time_ns()

    def initialOffset(self) -> dict:
        return {"changed": None}

    def latestOffset(self) -> dict:
        fs, path = resolve_file_system(self._uri)
        # Object stores have no directory mtime, so every poll counts as a change there.
        previous_mtime, self._changed = (
            self._changed,
            fs.get_file_info(path).mtime_ns or time.time_ns(),
        )
        # Including the previous mtime forces one extra listing after every start and change. This
        # catches files that arrive within the same tick of a low-resolution clock.
        return {"changed": self._changed, "before": previous_mtime}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._uri)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        return ((name,) for name, *_ in RawFolder(partition.value).listing())


class _FolderSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "settlebook_folder"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderReader(self.options["uri"])


def stream_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Emit the file_name of every file directly in `folder` whenever files are added or removed.

    Spark's file source would skip empty files and names that start with `_` or `.`.
    """
    spark.dataSource.register(_FolderSource)
    reader = spark.readStream.format(_FolderSource.name()).schema("file_name string")
    return reader.option("uri", Location(spark, folder).uri).load()


def stream_table(
    spark: SparkSession, input_dir: str, table: str, columns: list[str]
) -> DataFrame:
    """Stream the given columns from `input_dir` with at-least-once delivery.

    If `input_dir` is a warehouse root or its folder for `table`, rows are read once committed.
    Any other folder is watched for Parquet files.
    """
    schema = StructType.fromDDL(
        ", ".join(f"{c} {SCHEMAS[table].types[c]}" for c in columns)
    )
    if root := _find_store_root(spark, input_dir, table):
        return _stream_published_rows(spark, root, table, schema)
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
        maxFileAge=_UNLIMITED_FILE_AGE,
        recursiveFileLookup=True,
    )
    return reader.parquet(input_dir)


def _find_store_root(spark: SparkSession, folder: str, table: str) -> str | None:
    """Return the store root if `folder` is that root or its folder for `table`, otherwise None."""
    root = Location(spark, folder).uri.removesuffix(f"/{table}")
    if Location(spark, f"{root}/{VERSIONS_DIR}").exists():
        return root
    table_dir = Location(spark, f"{root}/{table}")
    has_uncommitted_data = table_dir.exists() and any(
        map(_STORE_FOLDER_PATTERN.match, table_dir.child_names())
    )
    return root if has_uncommitted_data else None


def _stream_published_rows(
    spark: SparkSession, root: str, table: str, schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def list_added_files(versions: Iterator[tuple[int]]) -> Iterator[tuple[str]]:
        return (
            (uri,)
            for (version,) in versions
            for uri in _iter_added_files(root, table, version)
        )

    def read_parquet_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (uri,) in iter_arrow_rows(batches):
            fs, path = resolve_file_system(uri)
            with pq.ParquetFile(path, filesystem=fs) as file:
                for batch in file.iter_batches(columns=arrow_schema.names):
                    yield batch.select(arrow_schema.names).cast(arrow_schema)

    versions = (
        spark.readStream.options(
            maxFilesPerTrigger=MAX_VERSIONS_PER_BATCH, maxFileAge=_UNLIMITED_FILE_AGE
        )
        .text(f"{root}/{VERSIONS_DIR}/*.json", wholetext=True)
        .select(
            substring_index("_metadata.file_name", ".", 1).cast("int").alias("version")
        )
    )
    uris = map_partition_rows(versions, list_added_files, "uri string")
    return repartition_across_tasks(uris, "uri").mapInArrow(read_parquet_files, schema)


def _iter_added_files(root: str, table: str, version: int) -> Iterator[str]:
    """Yield the URIs of the Parquet files that a version added to a table, skipping deleted files."""
    previous_paths = (
        _get_version_paths(root, table, version - 1) if version > 1 else set()
    )
    for uri in _get_version_paths(root, table, version):
        if uri in previous_paths or uri.rpartition("/")[0] in previous_paths:
            continue
        fs, path = resolve_file_system(uri)
        if fs.get_file_info(path).is_file:
            yield uri
            continue
        for info in fs.get_file_info(FileSelector(path, allow_not_found=True)):
            if info.is_file and not info.base_name.startswith(("_", ".")):
                yield f"{uri}/{info.base_name}"


def _get_version_paths(root: str, table: str, version: int) -> set[str]:
    fs, path = resolve_file_system(f"{root}/{VERSIONS_DIR}/{version:08}.json")
    with fs.open_input_stream(path) as stream:
        folders = json.loads(stream.read())["folders"].get(table, {})
    return {root + folder if folder.startswith("/") else folder for folder in folders}
