"""Tests for listing and reading extract files on disk."""

import bz2
import gzip
import re

import pytest

from settlebook.plans import control, extracts
from settlebook.session import session_settings
from settlebook.sources import extract_files
from settlebook.sources.extract_files import (
    ExtractFiles,
    read_folder_lines,
    list_archive_and_landing,
    create_file_names_df,
)
from tests.support.files import detail, make_extract, to_line_rows, write_files
from tests.support.rows import collect_sorted_tuples


def test_file_round_trip_preserves_lines(spark, tmp_path):
    # Synthetic data: unusual file names, every Latin-1 byte, and a file with a UTF-8 BOM.
    latin1_chars = "".join(chr(code) for code in range(256) if chr(code) != "\n")
    files = {
        "plain": make_extract(detail(order_code="ação nº 1")),
        "it's 100% a+b": ["", latin1_chars, "with\rreturn\r", ""],
        "marked": ["\xef\xbb\xbfA0", "second"],
        **{
            name: [name]
            for name in ("_a", ".b", "c.gz", "d:e", "[f]*", "ação", "g._COPYING_")
        },
    }
    lines_df = read_folder_lines(spark, write_files(tmp_path, files))
    assert collect_sorted_tuples(lines_df) == sorted(to_line_rows(files))


@pytest.mark.parametrize("split_bytes", [1, 7, 400])
def test_preserves_line_numbers_across_input_splits(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(extract_files, "SPLIT_BYTES", split_bytes)
    files = {
        "large": ["", "", *make_extract(*map(detail, range(4))), "", "x"],
        "small": ["one"],
    }
    assert collect_sorted_tuples(
        read_folder_lines(spark, write_files(tmp_path, files))
    ) == sorted(to_line_rows(files))


def test_read_partition_count_does_not_grow_with_shuffle_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    files = {"a": ["one"], "b": ["two"]}
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(10 * cores)}):
        lines_df = read_folder_lines(spark, write_files(tmp_path, files))
        assert cores <= lines_df.rdd.getNumPartitions() <= 2 * cores
        assert collect_sorted_tuples(lines_df) == to_line_rows(files)


def test_reads_compressed_files_and_files_without_trailing_newline(spark, tmp_path):
    (tmp_path / "packed.gz").write_bytes(gzip.compress("um\nação\n".encode("latin-1")))
    (tmp_path / "squeezed").write_bytes(bz2.compress(b"dois\n"))
    (tmp_path / "unended").write_bytes(b"one\ntwo")
    files = {
        "packed.gz": ["um", "ação"],
        "squeezed": ["dois"],
        "unended": ["one", "two"],
    }
    assert collect_sorted_tuples(
        read_folder_lines(spark, str(tmp_path))
    ) == to_line_rows(files)


def test_reads_only_requested_top_level_files(spark, tmp_path):
    extract_dir = write_files(tmp_path, {"wanted one": ["line"], "other": ["line"]})
    write_files(tmp_path / "inner", {"file": ["line"]})
    file_names_df = create_file_names_df(
        spark, ["wanted one", "absent", "inner", "inner/file"]
    )
    assert collect_sorted_tuples(ExtractFiles(file_names_df, extract_dir).lines()) == [
        ("wanted one", 1, "line")
    ]


def test_skips_entire_unreadable_file_with_warning(spark, tmp_path, caplog):
    # Synthetic data: a truncated gzip file.
    (tmp_path / "cut").write_bytes(gzip.compress(b"line\n" * 2_000_000)[:-9])
    assert collect_sorted_tuples(
        read_folder_lines(spark, write_files(tmp_path, {"good": ["x"]}))
    ) == [("good", 1, "x")]
    assert "cut (EOFError" in caplog.text


def test_rejects_file_with_oversized_line_without_affecting_others(spark, tmp_path):
    # Synthetic data: a small gzip file that decompresses to 3 GiB of zeros.
    (tmp_path / "zeros").write_bytes(gzip.compress(bytes(2**24)) * 192)
    extract_dir = write_files(tmp_path, {"long": ["x" * 5_000_000]})
    reader = ExtractFiles(create_file_names_df(spark, ["long", "zeros"]), extract_dir)
    assert collect_sorted_tuples(
        reader.lines().selectExpr("file_name", "length(line)")
    ) == [("long", 5_000_000)]
    assert "no line feed" in dict(collect_sorted_tuples(reader.files()))["zeros"]


@pytest.mark.parametrize(
    "job", [extracts.read_extract_summaries, extracts.check_extract_files]
)
def test_summary_and_validation_jobs_do_not_shuffle_raw_lines(
    spark, as_if_large, tmp_path, capsys, job
):
    job(spark, write_files(tmp_path, {"a": make_extract(detail())})).explain(
        "formatted"
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        re.search(r"\bline#", columns) for columns in shuffle_inputs
    )


def test_summaries_parse_header_and_trailer_from_first_and_last_lines(spark, tmp_path):
    all_lines = make_extract(detail(1), detail(2))
    extract_dir = write_files(
        tmp_path, {"whole": all_lines, "cut": all_lines[:-1], "late": ["", *all_lines]}
    )
    summaries_df = extracts.read_extract_summaries(spark, extract_dir)
    assert collect_sorted_tuples(
        summaries_df, "file_name", "acquirer", "total_records", "line_count", "details"
    ) == [
        ("cut", "ADQUIRÊNCIA DE TESTE", None, 3, 1),
        ("late", None, "000004", 5, 2),
        ("whole", "ADQUIRÊNCIA DE TESTE", "000004", 4, 2),
    ]


def test_archive_inventory_includes_empty_files_and_excludes_directories(
    spark, tmp_path
):
    archive_dir = write_files(
        tmp_path, {"EXTRATO_AB_7_20240301_00012": ["four"], "EXTRATO.txt": []}
    )
    write_files(tmp_path, {"_hidden": ["x"]})
    for subdir in ("EXTRATO_old", "year=2023"):
        write_files(tmp_path / subdir, {"EXTRATO_inner": ["line"]})
    inventory_df = control.archive_file_inventory(
        spark, archive_dir, archive_dir=archive_dir
    )
    assert collect_sorted_tuples(
        inventory_df, "file_name", "name_class", "sequence_no", "size_bytes"
    ) == [
        ("EXTRATO.txt", "irregular", None, 0),
        ("EXTRATO_AB_7_20240301_00012", "regular", 12, 5),
        ("_hidden", "other", None, 2),
    ]


def test_missing_archive_returns_empty_inventory(spark, tmp_path):
    missing_dir = f"{tmp_path}/missing"
    assert control.archive_file_inventory(
        spark, str(tmp_path), archive_dir=missing_dir
    ).isEmpty()


def test_lists_only_archive_when_landing_area_is_unreachable(spark, tmp_path, caplog):
    archive_dir = write_files(tmp_path, {"EXTRATO_1": ["line"]})
    listing_df = list_archive_and_landing(spark, archive_dir, "no-such-scheme://outbox")
    assert collect_sorted_tuples(listing_df, "file_name", "place") == [
        ("EXTRATO_1", "archive")
    ]
    assert "archive alone" in caplog.text
