"""Exact round-trip tests for WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import re
from datetime import UTC, datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from settlebook.llm import queries
from settlebook.llm.warc import coalesce_ranges, read_pages, read_records, write_archive
from settlebook.session import session_settings
from tests.llm.corpus import assert_agrees_with_sql, get_physical_plan
from tests.support.crosscheck import data_folder
from tests.support.rows import collect_sorted_tuples

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 9
PAGES = [
    (1, "https://a.example/é x\r\nWARC-Type: revisit", "é" * 50),
    (2, "https://b.example/", "é" * 50),
    (2, "https://b.example/", "é" * 50),
    (3, None, None),
    (4, "", ""),
    (5, "https://c.example/", "s" * 99),
    (6, "https://d.example/", "s" * 99),
    (7, "https://e.example/", RECORD_LIKE_PAYLOAD),
    (8, "https://f.example/", "long " * 1_000_000),
    (None, "https://g.example/", "é" * 50),
]


def make_pages(spark, rows=PAGES):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "'clash' AS offset", "'clash' AS refers_to")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    return archive_dir, write_archive(
        make_pages(spark).coalesce(2), str(archive_dir), max_file_bytes=1000
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(archive):
    archive_dir, index_df = archive
    records_df = read_records(index_df, str(archive_dir))
    assert collect_sorted_tuples(records_df.drop("url")) == [
        (
            page_id,
            record_type,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            refers_to,
            stored_payload,
        )
        for page_id, _, html in PAGES
        for payload in [(html or "").encode()]
        for record_type, refers_to, stored_payload in [
            ("revisit", 1, None) if page_id == 2 else ("response", None, payload)
        ]
    ]


def test_pages_round_trip_even_when_only_revisits_are_selected(archive):
    archive_dir, index_df = archive
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert collect_sorted_tuples(read_pages(index_df, str(archive_dir))) == expected
    assert (
        collect_sorted_tuples(
            read_pages(index_df.where("page_id = 2"), str(archive_dir))
        )
        == PAGES[1:3]
    )


def test_large_payloads_are_not_broadcast_when_index_is_small(spark, tmp_path, capsys):
    rows = [(n, None, Random(n).randbytes(200_000).hex()) for n in range(10)]
    index_df = write_archive(make_pages(spark, rows).coalesce(1), str(tmp_path))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        # Make the selection itself too large to broadcast.
        selection_df = (
            spark.range(10**6)
            .selectExpr("id % 10 AS page_id")
            .join(index_df, "page_id")
        )
        plan = get_physical_plan(read_pages(selection_df, str(tmp_path)), capsys)
    assert re.search(r"SortMergeJoin \[payload_digest#.*Inner", plan)


def test_index_points_to_contiguous_gzip_members_covering_each_file(archive):
    archive_dir, index_df = archive
    end_offsets, headers = {}, {}
    for name, offset, length, page_id in collect_sorted_tuples(
        index_df, "file", "offset", "length", "page_id"
    ):
        assert offset == end_offsets.get(name, 0)
        end_offsets[name] = offset + length
        record = gzip.decompress(
            (archive_dir / name).read_bytes()[offset : offset + length]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        headers[page_id] = dict(
            re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii"))
        )
        assert len(block) == int(headers[page_id]["Content-Length"]) + 4
    assert len(end_offsets) > 2 and end_offsets == {
        f.name: f.stat().st_size for f in archive_dir.glob("*.warc.gz")
    }
    assert headers[2]["WARC-Refers-To"] == headers[1]["WARC-Record-ID"]


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (0, 10), (12, 20), (26, 30), (30, 70), (70, 200), (200, 201)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_read=50)) == [
        ranges[:3],
        ranges[3:5],
        ranges[5:6],
        ranges[6:],
    ]


def test_highly_compressible_pages_are_read_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    compressible_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS page_id", "'' AS url", "concat(id, space(1000000)) AS html"
    )
    index_df = write_archive(compressible_df, str(tmp_path))
    original_map_in_arrow = type(index_df).mapInArrow

    def map_to_batch_sizes(df, read_batches, _):
        def measure_batches(batches):
            for batch in read_batches(batches):
                yield pa.record_batch(
                    {"rows": [batch.num_rows], "bytes": [batch.nbytes]}
                )

        return original_map_in_arrow(df, measure_batches, "rows long, bytes long")

    monkeypatch.setattr(type(index_df), "mapInArrow", map_to_batch_sizes)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        row_counts, byte_sizes = zip(*read_records(index_df, str(tmp_path)).collect())
    assert sum(row_counts) == 100 and max(byte_sizes) < 20 * 2**20


def test_write_is_deterministic_and_does_not_overwrite_index(spark, tmp_path):
    captured_at = datetime(2024, 5, 1, tzinfo=UTC)
    first_index_df, second_index_df = (
        write_archive(
            make_pages(spark, PAGES[:5]), f"{tmp_path}/{name}", captured_at=captured_at
        )
        for name in ("first", "second")
    )
    assert collect_sorted_tuples(first_index_df) == collect_sorted_tuples(
        second_index_df
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(make_pages(spark), f"{tmp_path}/first")


def test_worker_failures_after_write_do_not_duplicate_records(
    spark, dying_workers, tmp_path
):
    index_df = write_archive(
        make_pages(spark, PAGES[5:8]).coalesce(2), str(tmp_path), max_file_bytes=1
    )
    assert collect_sorted_tuples(read_pages(index_df, str(tmp_path))) == PAGES[5:8]
    assert collect_sorted_tuples(index_df, "file") == sorted(
        (file.name,) for file in tmp_path.glob("*.warc.gz")
    )


def test_read_fails_only_when_corrupt_record_is_selected(spark, as_if_large, tmp_path):
    index_df = write_archive(make_pages(spark, PAGES[5:8]), str(tmp_path))
    target_record = index_df.where("page_id = 7").first()
    # Simulate corruption by overwriting a few bytes of one record.
    with open(tmp_path / target_record.file, "r+b") as file:
        file.seek(target_record.offset + 40)
        file.write(b"damage")
    assert (
        len(read_records(index_df.where("page_id < 7"), str(tmp_path)).collect()) == 2
    )
    with pytest.raises(PythonException):
        read_records(index_df, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert read_records(
        write_archive(make_pages(spark, []), str(tmp_path)), str(tmp_path)
    ).isEmpty()


def test_report_matches_reference_sql(spark):
    report_df = queries.archived_pages(spark, data_folder("sf0.01"))
    assert_agrees_with_sql(report_df, queries.ARCHIVED_PAGES_SQL, data_folder("sf0.01"))
