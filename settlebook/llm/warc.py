"""Write indexed WARC archives and read selected records using coalesced byte ranges.

The index is a Parquet table, so selecting records is an ordinary filter or join. It also acts as
the archive's manifest: files are named by content hash, so those from a failed or retried task
are either identical or never listed. Executors access the files through PyArrow, which supports
mounted folders, HDFS, S3, GCS and Azure.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from settlebook.llm.warc_format import RESPONSE, REVISIT, Record, decode, encode
from settlebook.operators.frames import get_shuffle_partitions
from settlebook.operators.joins import lookup_join
from settlebook.operators.rows import iter_arrow_rows
from settlebook.sources.filesystem import Location
from settlebook.sources.raw_files import resolve_file_system
from settlebook.sources.scratch import MaterializeFn, materialize, scratch_tables

_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(_FIELDS + _LOCATION_FIELDS)
_RECORD_SCHEMA = pa.schema([*_FIELDS, ("payload", pa.binary())])
# A file's index rows are buffered in memory until its name is known.
_MAX_RECORDS_PER_FILE = 100_000
# A read may decompress to 1000x its size, so payloads are emitted in batches of about this size.
_PAYLOAD_BYTES_PER_BATCH = 8 * 2**20


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 2**30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row (page_id, url, html) to a new directory and return the index.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the smallest page_id gets a response record and the others
    get revisit records that refer to it. Duplicate rows produce duplicate records, and a row with a
    null page_id is always a response. Extra columns are ignored. An existing index is never
    overwritten.
    """
    spark = pages.sparkSession
    archive_dir = Location(spark, archive_dir).uri
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = map(Record._make, iter_arrow_rows(batches))
        members = (
            (record, encode(record, warc_date, compression_level)) for record in records
        )
        for first_member in members:
            yield _write_file(
                archive_dir, chain([first_member], members), max_file_bytes
            )

    with scratch_tables(spark) as materialize_fn:
        records = _build_records(pages, min_revisit_bytes, materialize_fn).select(
            *Record._fields
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's page ID, URL, type, payload size and digest, file, offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def _build_records(
    pages: DataFrame, min_revisit_bytes: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Build a response or revisit record for each page.

    Revisits are detected from digests alone and joined back by page ID, which is never a hot key.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        octet_length(payload).cast("long").alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
    join_key = ["page_id", "payload_digest"]
    digests = materialize_fn(
        pages.where(col("payload_bytes") >= min_revisit_bytes).select(*join_key)
    )
    originals = materialize_fn(
        digests.groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last_id"))
        .where(col("last_id") > col("refers_to"))
    )
    revisits = materialize_fn(
        lookup_join(digests, originals, ["payload_digest"], spread_by=["page_id"])
        .where(col("page_id") > col("refers_to"))
        .select(*join_key, "refers_to")
        .distinct()
    )
    is_revisit = isnotnull("refers_to")
    return pages.join(revisits, join_key, "left").withColumns(
        {
            "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
            "record_id": _record_id("page_id"),
            "refers_to_record": when(is_revisit, _record_id("refers_to")),
            "payload": when(~is_revisit, col("payload")),
        }
    )


def _record_id(page_id_col: str) -> Column:
    """Derive a version 8 UUID from the page ID and payload digest, so revisits can reference it."""
    digest = md5(concat_ws(" ", page_id_col, "payload_digest"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _write_file(
    archive_dir: str, members: Iterator[tuple[Record, bytes]], max_bytes: int
) -> pa.RecordBatch:
    """Write gzip members to one file, up to its size or record limit, and return its index rows."""
    fs, path = resolve_file_system(archive_dir)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid4().hex}.open"
    hasher = xxhash.xxh3_128()
    index_rows = []
    offset = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for record, member in members:
            stream.write(member)
            hasher.update(member)
            row = {name: getattr(record, name) for name, _ in _FIELDS}
            index_rows.append({**row, "offset": offset, "length": len(member)})
            offset += len(member)
            if offset >= max_bytes or len(index_rows) == _MAX_RECORDS_PER_FILE:
                break
    name = f"{hasher.hexdigest()}.warc.gz"
    fs.move(temp_path, f"{path}/{name}")
    return pa.RecordBatch.from_pylist(
        [{**row, "file": name} for row in index_rows], _INDEX_SCHEMA
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges (start, end) into reads; only a single range may exceed `max_read`."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def read_records(
    index_rows: DataFrame,
    archive_dir: str,
    *,
    max_gap: int = 2**18,
    max_read: int = 2**21,
) -> DataFrame:
    """Read the record referenced by each row of `index_rows`.

    Returns page_id, url, record_type, payload_bytes, payload_digest, refers_to and payload, all
    read from the WARC files; the payload of a revisit is null. Records within `max_gap` bytes of
    each other are fetched together. A corrupt record or a payload digest mismatch fails the job.
    """
    archive_dir = Location(index_rows.sparkSession, archive_dir).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(archive_dir)
        for file_name, file_rows in groupby(
            iter_arrow_rows(batches), lambda row: row[0]
        ):
            ranges = ((offset, offset + length) for _, offset, length in file_rows)
            with fs.open_input_file(f"{path}/{file_name}") as file:
                for range_group in coalesce_ranges(ranges, max_gap, max_read):
                    yield from _batch_records(_read_coalesced_ranges(file, range_group))

    return (
        index_rows.select("file", "offset", "length")
        .repartitionByRange(get_shuffle_partitions(index_rows), "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _read_coalesced_ranges(
    file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Iterator[Record]:
    base_offset = ranges[0][0]
    data = memoryview(file.read_at(ranges[-1][1] - base_offset, base_offset))
    for start, end in ranges:
        record = decode(data[start - base_offset : end - base_offset])
        is_valid = record.payload is None or (
            hashlib.sha256(record.payload).hexdigest() == record.payload_digest
        )
        if not is_valid:
            raise ValueError(
                f"the payload of {record.record_id} does not match its digest"
            )
        yield record


def _batch_records(records: Iterator[Record]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record._asdict())
        batch_bytes += len(record.payload or b"")
        if batch_bytes >= _PAYLOAD_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)


def read_pages(index_rows: DataFrame, archive_dir: str) -> DataFrame:
    """Return page_id, url and html per index row, resolving revisits. Each payload is read once."""
    first_location = F.min(struct("file", "offset", "length")).alias("place")
    responses = (
        read_index(index_rows.sparkSession, archive_dir)
        .where(col("record_type") == RESPONSE)
        .groupBy("payload_digest")
        .agg(first_location)
        .join(
            index_rows.select("payload_digest").distinct(),
            "payload_digest",
            "left_semi",
        )
    )
    records = read_records(responses.select("place.*"), archive_dir)
    # Until the payloads are materialized, Spark estimates them to be as small as their index rows.
    payloads = materialize(records.select("payload_digest", "payload"))
    pages = index_rows.select("page_id", "url", "payload_digest")
    return lookup_join(
        pages, payloads, ["payload_digest"], spread_by=["page_id", "url"]
    ).select("page_id", "url", col("payload").cast("string").alias("html"))
