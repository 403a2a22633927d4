"""Tests for the streaming jobs, including restarts between input batches."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import count
from time import sleep

import pytest

from settlebook import streaming
from settlebook.functions.terms import STATUS_FAILED, STATUS_LOADED
from settlebook.plans import loading
from settlebook.sources.schemas import ENTRIES, FILE_LOG
from settlebook.sources.tables import Tables, open_warehouse
from tests.support.files import detail, make_extract, write_files
from tests.support.rows import (
    make_attempt,
    make_entry,
    make_settlement,
    make_df,
    collect_sorted_tuples,
    write_table,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a job's input, runs the job and returns its output table."""
    batch_ids = count()

    def append_and_run(job, table_name, *rows):
        if rows:
            write_table(
                tmp_path / "input" / f"{next(batch_ids)}.parquet", table_name, rows
            )
        return job(spark, f"{tmp_path}/input", f"{tmp_path}/store")

    return append_and_run


def delete_last_commit(store_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was published."""
    (commits_dir,) = store_dir.glob("_checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def test_sales_are_emitted_exactly_once_on_batch_replay(deliver, tmp_path, monkeypatch):
    monkeypatch.setattr("settlebook.streaming.sales.MAX_FOLDERS", 1)
    job = streaming.announce_sales
    assert collect_sorted_tuples(
        deliver(job, ENTRIES, make_entry(), make_entry()), "txn_nsu", "fee"
    ) == [(1, 2)]
    delete_last_commit(tmp_path / "store")
    assert deliver(job, ENTRIES).count() == 1
    late_settlement = make_settlement(loaded_at=datetime(2025, 3, 6))
    sales_df = deliver(
        job, ENTRIES, late_settlement, make_entry(net_amt=97), make_entry(txn_nsu=2)
    )
    assert collect_sorted_tuples(sales_df, "txn_nsu", "fee") == [(1, 2), (1, 3), (2, 2)]
    assert all("merged" in file for file in sales_df.inputFiles())


def test_monthly_mdr_includes_late_sales_and_ignores_duplicates(deliver):
    job = streaming.track_monthly_mdr
    deliver(job, ENTRIES, make_entry())
    late_entry = make_entry(txn_date=date(2020, 1, 9))
    report_df = deliver(
        job, ENTRIES, make_settlement(), make_entry(txn_nsu=2, net_amt=96), late_entry
    )
    assert collect_sorted_tuples(
        report_df, "txn_month", "sales", "fee_total", "mdr_percent"
    ) == [
        (date(2020, 1, 1), 1, 2, 2.0),
        (date(2024, 3, 1), 2, 6, 3.0),
    ]


def test_follow_mode_processes_new_rows_until_stopped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("settlebook.streaming.runner.POLL_INTERVAL", "1 second")
    write_table(tmp_path / "input" / "first.parquet", ENTRIES, [make_entry()])
    write_table(tmp_path / "second.parquet", ENTRIES, [make_entry(txn_nsu=2)])
    job_dirs = f"{tmp_path}/input", f"{tmp_path}/store"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(streaming.track_monthly_mdr, spark, *job_dirs, follow=True)
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "second.parquet").rename(tmp_path / "input" / "second.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_tuples(future.result(), "sales") == [(2,)]


def test_settlement_alerts_are_raised_updated_and_cleared(deliver):
    def run_and_collect_alerts(*rows):
        alerts_df = deliver(streaming.track_settlement_alerts, ENTRIES, *rows)
        return collect_sorted_tuples(alerts_df, "txn_nsu", "alert", "days_late")

    late_date = date(2024, 4, 7)
    stale_entry = make_settlement(txn_nsu=2, loaded_at=datetime(2020, 1, 1))
    assert (
        run_and_collect_alerts(
            *(
                make_settlement(txn_nsu=nsu, entry_date=late_date)
                for nsu in (1, 2, 3, 4)
            )
        )
        == []
    )
    assert (
        len(run_and_collect_alerts(*(make_entry(txn_nsu=nsu) for nsu in (1, 2, 3, 4))))
        == 4
    )
    assert run_and_collect_alerts(
        make_settlement(net_amt=90),
        stale_entry,
        make_entry(txn_nsu=3, entry_date=late_date),
    ) == [
        (1, "amount", 0),
        (2, "late", 3),
        (4, "late", 3),
    ]


def test_late_arriving_success_resolves_only_earlier_failures(deliver):
    job = streaming.track_file_status
    dated_file = "EXTRATO_AB_7_20240301_00001"
    undated_file = "undated"
    failures = [make_attempt(day, dated_file, STATUS_FAILED, day) for day in (1, 3, 4)]
    deliver(
        job, FILE_LOG, *failures, make_attempt(9, undated_file, STATUS_FAILED, day=9)
    )
    assert collect_sorted_tuples(
        deliver(job, FILE_LOG, make_attempt(2, dated_file, STATUS_LOADED, day=2))
    ) == [
        (
            dated_file,
            STATUS_FAILED,
            datetime(2024, 3, 4, 2),
            4,
            2,
            datetime(2024, 3, 3, 2),
        ),
        (
            undated_file,
            STATUS_FAILED,
            datetime(2024, 3, 9, 2),
            1,
            1,
            datetime(2024, 3, 9, 2),
        ),
    ]


def test_glob_characters_in_file_name_do_not_duplicate_attempts(deliver, tmp_path):
    write_table(
        tmp_path / "input" / "copy[1].parquet", FILE_LOG, [make_attempt(1, "a")]
    )
    files_df = deliver(streaming.track_file_status, FILE_LOG, make_attempt(2, "b"))
    assert collect_sorted_tuples(files_df, "file_name", "attempts") == [
        ("a", 1),
        ("b", 1),
    ]


def test_glob_characters_in_file_name_do_not_duplicate_entries(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "input", dict.fromkeys(["a", "b[1]"], make_extract(detail()))
    )
    files_df = streaming.ingest_extracts(spark, input_dir, f"{tmp_path}/store")
    assert collect_sorted_tuples(files_df, "file_name", "entries") == [
        ("a", 1),
        ("b[1]", 1),
    ]


def test_extracts_are_ingested_exactly_once(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path / "store", file_log=[make_attempt(1, "known")]
    )
    input_dir = write_files(
        tmp_path / "input", {"first": make_extract(detail(1), detail(2))}
    )
    streaming.ingest_extracts(spark, input_dir, warehouse_dir)
    delete_last_commit(tmp_path / "store")

    lines = make_extract(detail(3))
    write_files(
        tmp_path / "input", {"second": lines, "cut": lines[:-1], "known": lines}
    )
    files_df = streaming.ingest_extracts(spark, input_dir, warehouse_dir)
    assert collect_sorted_tuples(files_df, "file_name", "status", "entries") == [
        ("cut", STATUS_FAILED, 0),
        ("first", STATUS_LOADED, 2),
        ("known", STATUS_LOADED, 0),
        ("second", STATUS_LOADED, 1),
    ]
    streaming.ingest_extracts(spark, input_dir, warehouse_dir)
    tables = Tables(spark, warehouse_dir)
    assert (tables[ENTRIES].count(), tables[FILE_LOG].count()) == (3, 4)


def test_ingest_includes_empty_and_hidden_files_and_skips_subdirectories(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "input", {"_a": make_extract(detail()), "empty": []}
    )
    write_files(tmp_path / "input" / "year=2023", {"inner": make_extract(detail())})
    files_df = streaming.ingest_extracts(spark, input_dir, f"{tmp_path}/store")
    assert collect_sorted_tuples(files_df, "file_name", "status") == [
        ("_a", STATUS_LOADED),
        ("empty", STATUS_FAILED),
    ]


def test_attempts_are_counted_once_after_control_table_rewrite(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path / "warehouse", file_log=[make_attempt(1, "a", STATUS_FAILED)]
    )
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.append(
        FILE_LOG, make_df(spark, FILE_LOG, [make_attempt(2, "a", STATUS_FAILED)])
    )
    warehouse.publish()
    for _ in range(2):
        files_df = streaming.track_file_status(
            spark, f"{warehouse_dir}/file_log", f"{tmp_path}/store"
        )
        assert collect_sorted_tuples(files_df, "attempts", "open_failures") == [(2, 2)]
        loading.withdraw_files(spark, warehouse_dir, "unknown")


def test_unpublished_load_emits_no_sales(spark, tmp_path):
    def load_and_collect_sales(nsu, is_published):
        warehouse = open_warehouse(spark, f"{tmp_path}/warehouse")
        warehouse.append(ENTRIES, make_df(spark, ENTRIES, [make_entry(txn_nsu=nsu)]))
        if is_published:
            warehouse.publish()
        sales_df = streaming.announce_sales(
            spark, f"{warehouse.root}/{ENTRIES}", f"{tmp_path}/store"
        )
        return collect_sorted_tuples(sales_df, "txn_nsu")

    assert load_and_collect_sales(1, is_published=False) == []
    assert load_and_collect_sales(2, is_published=True) == [(2,)]
    assert load_and_collect_sales(3, is_published=False) == [(2,)]


def test_follow_mode_ingests_file_moved_into_input_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("settlebook.streaming.runner.POLL_INTERVAL", "500 milliseconds")
    write_files(tmp_path / "input" / "uploads", {"late": make_extract(detail())})
    job_dirs = f"{tmp_path}/input", f"{tmp_path}/store"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(streaming.ingest_extracts, spark, *job_dirs, follow=True)
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "input" / "uploads" / "late").rename(
                tmp_path / "input" / "late"
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_tuples(future.result(), "file_name", "entries") == [
        ("late", 1)
    ]
