"""Tests for loading, reloading and withdrawing extract files on disk."""

import gzip
import logging
import re
from datetime import date, datetime
from decimal import Decimal
from threading import Barrier

import pytest
from pyspark.errors import AnalysisException

from settlebook.functions.terms import STATUS_FAILED, STATUS_INTERRUPTED, STATUS_LOADED
from settlebook.operators import validation
from settlebook.plans import audits, control, loading
from settlebook.sources.schemas import ENTRIES, FILE_LOG
from settlebook.sources.store import TableStore
from settlebook.sources.tables import Tables
from tests.support.files import detail, make_extract, to_line_rows, write_files
from tests.support.rows import (
    make_attempt,
    make_entry,
    make_df,
    collect_sorted_tuples,
    write_table,
    write_tables,
)

# Synthetic test data: one invalid detail record rejects the file, even though the other is valid.
BAD_FILE = make_extract(detail(90), detail(91, txn_date="20240231"))
# Synthetic test data: a truncated gzip file.
TRUNCATED_GZIP = gzip.compress("\n".join(make_extract(detail(92))).encode("latin-1"))[
    :-9
]


def get_stored_nsus(spark, warehouse_dir):
    return collect_sorted_tuples(
        loading.entries_by_file(spark, warehouse_dir), "file_name", "txn_nsu"
    )


def get_file_statuses(spark, warehouse_dir):
    return dict(
        collect_sorted_tuples(
            control.current_file_status(spark, warehouse_dir), "file_name", "status"
        )
    )


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    """Run a load of valid and invalid files and return (input_dir, warehouse_dir, report)."""
    debit = detail(
        2, store_id="90000002000105", brand="7", product="6", gross_amt="99.995"
    )
    files = {
        "a": make_extract(detail(1, order_code="ação"), detail(1), debit),
        "b": make_extract(detail(3, pay_merchant="300000000"), day="20240305"),
        "bad": BAD_FILE,
        "empty": [],
    }
    root = tmp_path_factory.mktemp("first_load")
    input_dir = write_files(root / "input", files)
    warehouse_dir = str(root / "warehouse")
    return (
        input_dir,
        warehouse_dir,
        loading.load_and_report(spark, input_dir, warehouse_dir),
    )


def test_loads_valid_files_and_rejects_invalid_files_entirely(spark, first_load):
    _, warehouse_dir, report = first_load
    assert get_stored_nsus(spark, warehouse_dir) == [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("b", 3),
    ]
    assert [
        (row.product, row.transactions, row.fee_total) for row in report.collect()
    ] == [
        ("Visa Crédito", 2, 4),
        ("Elo Débito", 1, 2),
    ]


def test_load_writes_entries_exactly_once_despite_worker_failures(
    spark, dying_workers, tmp_path
):
    files = {
        "a": make_extract(detail(1), detail(2)),
        "b": make_extract(detail(3)),
        "bad": BAD_FILE,
    }
    warehouse_dir = str(tmp_path / "warehouse")
    loading.load_folder(spark, write_files(tmp_path / "input", files), warehouse_dir)
    assert get_stored_nsus(spark, warehouse_dir) == [("a", 1), ("a", 2), ("b", 3)]
    assert get_file_statuses(spark, warehouse_dir) == {
        "a": STATUS_LOADED,
        "b": STATUS_LOADED,
        "bad": STATUS_FAILED,
    }


def test_entries_are_typed_and_assigned_ids_in_file_order(spark, first_load):
    entries = Tables(spark, first_load[1])[ENTRIES].orderBy("entry_id").collect()
    assert len({row.entry_id for row in entries}) == 4
    assert [row.order_code for row in entries] == ["ação", "", "", ""]
    debit = entries[2]
    assert (debit.store_id, debit.brand, debit.entry_type) == (
        "090000002000105",
        "Elo",
        "Previsão",
    )
    assert (debit.gross_amt, debit.due_date) == (Decimal("100.00"), date(2024, 4, 4))


def test_dimensions_get_one_row_per_key_from_earliest_file(spark, first_load):
    tables = Tables(spark, first_load[1])
    assert collect_sorted_tuples(tables["dim_date"]) == [
        (date(2024, 3, 5), "Tuesday", 3, 2024)
    ]
    assert collect_sorted_tuples(tables["dim_payment"]) == [
        ("Elo", "Normal"),
        ("Visa", "Normal"),
    ]
    assert collect_sorted_tuples(tables["dim_store"], "store_id", "pay_merchant") == [
        ("090000001000151", "300000000"),
        ("090000002000105", "200000007"),
    ]
    assert audits.audit_foreign_keys(spark, first_load[1]).isEmpty()


def test_every_file_is_logged_with_its_errors(spark, first_load):
    input_dir, warehouse_dir, _ = first_load
    log = {
        row.file_name: row for row in Tables(spark, warehouse_dir)[FILE_LOG].collect()
    }
    assert [log[name].status for name in sorted(log)] == [
        STATUS_LOADED,
        STATUS_LOADED,
        STATUS_FAILED,
        STATUS_FAILED,
    ]
    assert (log["a"].generated_on, log["a"].archive_path) == (
        date(2024, 3, 6),
        f"{input_dir}/a",
    )
    assert log["bad"].error_text.startswith("txn_date: must be a real date")
    assert log["empty"].error_text.startswith("no_header")
    assert log["empty"].generated_on == log["empty"].processed_at.date()


def test_load_folder_is_idempotent(spark, first_load):
    input_dir, warehouse_dir, _ = first_load
    assert loading.load_folder(spark, input_dir, warehouse_dir).isEmpty()
    assert TableStore(spark, warehouse_dir).version == 1


def test_interrupted_load_exposes_only_committed_batches_and_is_restartable(
    spark, tmp_path, monkeypatch
):
    files = {
        "a": make_extract(detail(1), detail(2)),
        "b": make_extract(detail(3, brand="7")),
    }
    input_dir = write_files(tmp_path / "input", files)
    warehouse_dir = f"{tmp_path}/warehouse"
    original_publish = TableStore.publish

    def fail_after_first_publish(store):
        if store.version:
            raise InterruptedError
        original_publish(store)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "publish", fail_after_first_publish)
        loading.load_folder(spark, input_dir, warehouse_dir, files_per_batch=1)
    assert get_stored_nsus(spark, warehouse_dir) == [("a", 1), ("a", 2)]
    assert collect_sorted_tuples(
        Tables(spark, warehouse_dir)["dim_payment"], "brand"
    ) == [("Visa",)]

    loading.load_folder(spark, input_dir, warehouse_dir)
    assert get_stored_nsus(spark, warehouse_dir) == [("a", 1), ("a", 2), ("b", 3)]
    audit_rows = audits.audit_duplicate_keys(spark, warehouse_dir).collect()
    assert not any(row.surplus_rows for row in audit_rows)

    counts = dict(
        collect_sorted_tuples(
            loading.compact_warehouse(spark, warehouse_dir, target_dir=warehouse_dir)
        )
    )
    compacted = TableStore(spark, warehouse_dir)
    assert (counts[ENTRIES], counts[FILE_LOG]) == (3, 2)
    assert all(len(compacted.folders(name)) == 1 for name in counts)


def test_two_batches_are_written_concurrently(spark, tmp_path, monkeypatch):
    original_write = TableStore.write
    write_barrier = Barrier(2, timeout=120)

    def write_after_barrier(store, name, *args):
        if name == ENTRIES:
            write_barrier.wait()
        return original_write(store, name, *args)

    monkeypatch.setattr(TableStore, "write", write_after_barrier)
    input_dir = write_files(
        tmp_path / "input", {"a": make_extract(detail(1)), "b": make_extract(detail(2))}
    )
    loading.load_folder(spark, input_dir, f"{tmp_path}/warehouse", files_per_batch=1)
    assert get_stored_nsus(spark, f"{tmp_path}/warehouse") == [("a", 1), ("b", 2)]


def test_ids_and_dimension_rows_are_unique_across_batches(spark, tmp_path):
    files = {
        "a": make_extract(detail(1)),
        "b": make_extract(detail(2, pay_merchant="300000000")),
        "bad": BAD_FILE,
        "c": make_extract(detail(3)),
    }
    input_dir = write_files(tmp_path / "input", files)
    warehouse_dir = f"{tmp_path}/warehouse"
    loading.load_folder(spark, input_dir, warehouse_dir, files_per_batch=1)
    tables = Tables(spark, warehouse_dir)
    assert collect_sorted_tuples(tables[FILE_LOG], "file_id", "file_name") == list(
        enumerate(files, start=1)
    )
    assert collect_sorted_tuples(tables[ENTRIES], "txn_nsu", "file_id") == [
        (1, 1),
        (2, 2),
        (3, 4),
    ]
    assert collect_sorted_tuples(tables["dim_store"], "pay_merchant") == [
        ("200000007",)
    ]
    audit_rows = audits.audit_duplicate_keys(spark, warehouse_dir).collect()
    assert not any(row.surplus_rows for row in audit_rows)


def test_store_codes_are_read_only_from_earliest_file_of_new_store(
    spark, tmp_path, monkeypatch
):
    original_field_combinations = validation.field_combinations
    scanned_files = set()

    def spy_on_field_combinations(lines, *args):
        scanned_files.update(collect_sorted_tuples(lines, "file_name"))
        return original_field_combinations(lines, *args)

    monkeypatch.setattr(validation, "field_combinations", spy_on_field_combinations)
    files = {
        "a": make_extract(detail()),
        "b": make_extract(detail(pay_merchant="300000000"), detail(), day="20240305"),
        "c": make_extract(detail(), day="20240305"),
        "known": make_extract(detail(store_id="090000002000105")),
    }
    warehouse_dir = write_tables(
        tmp_path / "store", dim_store=[("090000002000105", "1", "1", "")]
    )
    loading.load_folder(spark, write_files(tmp_path / "input", files), warehouse_dir)
    assert collect_sorted_tuples(
        Tables(spark, warehouse_dir)["dim_store"], "store_id", "pay_merchant"
    ) == [
        ("090000001000151", "300000000"),
        ("090000002000105", "1"),
    ]
    assert scanned_files == {("b",)}


def test_details_join_to_file_log_without_shuffle(spark, as_if_large, capsys):
    lines = make_df(
        spark,
        "extract_lines",
        to_line_rows({"a": make_extract(detail(1)), "bad": BAD_FILE}),
    )
    details = validation.parse_accepted_details(
        lines, make_df(spark, FILE_LOG, [make_attempt(7, "a")])
    )
    details.explain("formatted")
    assert not re.search(r"\) Exchange\n", capsys.readouterr().out)
    assert collect_sorted_tuples(details, "file_id", "txn_nsu") == [(7, 1)]


def test_daily_run_loads_pending_files_and_reports_missing_files(spark, tmp_path):
    archive = {
        "EXTRATO_new": make_extract(detail(1)),
        "EXTRATO_mended": make_extract(detail(2)),
        "EXTRATO_still_bad": BAD_FILE,
        "EXTRATO_done": make_extract(detail(4)),
        "notes.txt": make_extract(detail(5)),
    }
    archive_dir = write_files(tmp_path / "archive", archive)
    landing_dir = write_files(
        tmp_path / "landing", {"EXTRATO_waiting": [""], "EXTRATO_gone": [""]}
    )
    warehouse_dir = write_tables(
        tmp_path / "warehouse",
        file_log=[
            make_attempt(
                1, "EXTRATO_mended", STATUS_FAILED, processed_at=datetime(2999, 1, 1)
            ),
            make_attempt(2, "EXTRATO_still_bad", STATUS_FAILED),
            make_attempt(3, "EXTRATO_done"),
            make_attempt(4, "EXTRATO_gone"),
        ],
        settlement_entries=[
            make_entry(file_id=file_id, txn_nsu=70 + file_id) for file_id in (1, 3, 5)
        ],
    )
    outcomes = loading.daily_run(
        spark,
        archive_dir,
        warehouse_dir,
        landing_dir=landing_dir,
        output_dir=f"{tmp_path}/out",
    )
    assert collect_sorted_tuples(
        outcomes, "file_name", "status", "reason", "entries_removed", "gross_total"
    ) == [
        ("EXTRATO_mended", STATUS_LOADED, None, 1, 100),
        ("EXTRATO_new", STATUS_LOADED, None, 0, 100),
        ("EXTRATO_still_bad", STATUS_FAILED, "bad_fields", 0, 0),
        ("EXTRATO_waiting", "skipped", None, 0, 0),
    ]
    missing = spark.read.parquet(f"{tmp_path}/out/out_of_sync")
    assert collect_sorted_tuples(missing, "file_name") == [("EXTRATO_gone",)]

    rerun_outcomes = loading.daily_run(
        spark, archive_dir, warehouse_dir, output_dir=f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(rerun_outcomes, "file_name") == [
        ("EXTRATO_still_bad",)
    ]
    # The file ID of the orphaned entry (no file log row) must not be reused.
    assert get_stored_nsus(spark, warehouse_dir) == [
        ("EXTRATO_done", 73),
        ("EXTRATO_mended", 2),
        ("EXTRATO_new", 1),
        (None, 75),
    ]


def test_reissued_file_replaces_previous_entries_and_log_rows(
    spark, as_if_large, tmp_path
):
    reissued = {
        "good": make_extract(detail(1)),
        "bad": BAD_FILE,
        "never_loaded": make_extract(detail(2)),
    }
    warehouse_dir = write_tables(
        tmp_path / "warehouse",
        file_log=[
            make_attempt(1, "good"),
            make_attempt(2, "good"),
            make_attempt(3, "bad"),
            make_attempt(4, "other"),
        ],
        settlement_entries=[
            make_entry(file_id=file_id, txn_nsu=70) for file_id in (1, 2, 3, 4)
        ],
    )
    outcomes = loading.reload_files(
        spark, write_files(tmp_path / "input", reissued), warehouse_dir
    )
    assert collect_sorted_tuples(
        outcomes, "file_name", "entries_removed", "fee_removed", "entries"
    ) == [
        ("bad", 1, 2, 0),
        ("good", 2, 4, 1),
    ]
    assert get_stored_nsus(spark, warehouse_dir) == [("good", 1), ("other", 70)]
    assert collect_sorted_tuples(
        Tables(spark, warehouse_dir)[FILE_LOG], "file_name", "status"
    ) == [
        ("bad", STATUS_FAILED),
        ("good", STATUS_LOADED),
        ("other", STATUS_LOADED),
    ]


def test_resume_removes_partial_loads_even_for_missing_files(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path / "warehouse",
        file_log=[
            make_attempt(1, "cut_short", STATUS_INTERRUPTED),
            make_attempt(2, "gone", STATUS_INTERRUPTED),
            make_attempt(3, "recovered", STATUS_INTERRUPTED),
            make_attempt(4, "recovered", STATUS_LOADED),
        ],
        settlement_entries=[
            make_entry(file_id=file_id, txn_nsu=70) for file_id in (1, 2, 4)
        ],
    )
    input_dir = write_files(
        tmp_path / "input", {"cut_short": make_extract(detail(1), detail(2))}
    )
    loading.resume_loads(spark, input_dir, warehouse_dir)
    expected = [("cut_short", 1), ("cut_short", 2), ("recovered", 70)]
    assert get_stored_nsus(spark, warehouse_dir) == expected
    assert list(get_file_statuses(spark, warehouse_dir).values()) == [
        STATUS_LOADED,
        STATUS_FAILED,
        STATUS_LOADED,
    ]
    assert loading.resume_loads(spark, input_dir, warehouse_dir).isEmpty()


def test_load_handles_special_file_names_and_isolates_unreadable_files(spark, tmp_path):
    names = [".b", "_a", "c.gz", "d:e"]
    input_dir = write_files(
        tmp_path / "input", dict.fromkeys(names, make_extract(detail()))
    )
    write_files(tmp_path / "input" / "year=2023", {"inner": make_extract(detail())})
    (tmp_path / "input" / "torn").write_bytes(TRUNCATED_GZIP)
    outcomes = loading.load_folder(spark, input_dir, f"{tmp_path}/warehouse")
    assert collect_sorted_tuples(outcomes, "file_name", "reason", "entries") == [
        *((name, None, 1) for name in names),
        ("torn", "unreadable", 0),
    ]
    failure = (
        Tables(spark, f"{tmp_path}/warehouse")[FILE_LOG]
        .where("status = 'ERRO'")
        .first()
    )
    assert failure.error_text.startswith("unreadable: EOFError")


def test_empty_or_unreadable_reissue_preserves_existing_entries(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path / "warehouse",
        file_log=[make_attempt(1, "empty"), make_attempt(2, "torn")],
        settlement_entries=[make_entry(file_id=1), make_entry(file_id=2)],
    )
    input_dir = write_files(tmp_path / "input", {"empty": []})
    (tmp_path / "input" / "torn").write_bytes(TRUNCATED_GZIP)
    loading.reload_files(spark, input_dir, warehouse_dir)
    assert get_stored_nsus(spark, warehouse_dir) == [("empty", 1), ("torn", 1)]
    assert get_file_statuses(spark, warehouse_dir) == {
        "empty": STATUS_LOADED,
        "torn": STATUS_FAILED,
    }


def test_files_are_reported_skipped_or_missing_without_archive(spark, tmp_path):
    folders = f"{tmp_path}/no_archive", f"{tmp_path}/warehouse"
    landing_dir = write_files(
        tmp_path / "landing", {"EXTRATO_1": make_extract(detail())}
    )
    daily_outcomes = loading.daily_run(spark, *folders, landing_dir=landing_dir)
    assert collect_sorted_tuples(daily_outcomes, "file_name", "status") == [
        ("EXTRATO_1", "skipped")
    ]
    named_outcomes = loading.load_named_files(spark, *folders, "EXTRATO_1")
    assert collect_sorted_tuples(named_outcomes) == [
        ("EXTRATO_1", "missing", None, 0, 0, 0, 0)
    ]


def test_only_named_files_are_reloaded_or_retried(spark, tmp_path):
    names = ["deleted", "failed", "loaded", "spoilt", "unnamed"]
    warehouse_dir = write_tables(
        tmp_path / "warehouse",
        file_log=[
            make_attempt(n, name, STATUS_FAILED if n == 1 else STATUS_LOADED)
            for n, name in enumerate(names)
        ],
        settlement_entries=[
            make_entry(file_id=n, txn_nsu=70, gross_amt=7) for n in (0, 2, 3, 4)
        ],
    )
    archive = dict.fromkeys([*names, "new"], make_extract(detail(1))) | {
        "spoilt": BAD_FILE
    }
    archive_dir = write_files(tmp_path / "archive", archive)
    loading.withdraw_files(spark, warehouse_dir, "deleted")
    outcomes = loading.load_named_files(
        spark, archive_dir, warehouse_dir, [*names[:4] * 2, "typo"]
    )
    assert collect_sorted_tuples(outcomes) == [
        ("deleted", STATUS_LOADED, None, 0, 1, 100, 5),
        ("failed", STATUS_LOADED, None, 0, 1, 100, 5),
        ("loaded", STATUS_LOADED, None, 1, 1, 100, 5),
        ("spoilt", STATUS_FAILED, "bad_fields", 1, 1, 7, 5),
        ("typo", "missing", None, 0, 0, 0, 5),
    ]
    assert get_stored_nsus(spark, warehouse_dir) == list(zip(names, [1, 1, 1, 70, 70]))
    assert list(get_file_statuses(spark, warehouse_dir)) == names


def test_withdraw_rewrites_only_affected_parquet_files(spark, tmp_path):
    log = [
        make_attempt(1, "a", STATUS_FAILED),
        make_attempt(2, "a"),
        make_attempt(3, "b"),
        make_attempt(4, "c"),
    ]
    warehouse_dir = write_tables(tmp_path / "ware house", file_log=log)
    for part, file_ids in {"mixed": (1, 2, 2, 3), "apart": (4,)}.items():
        path = tmp_path / "ware house" / f"{ENTRIES}.parquet" / f"{part}.parquet"
        write_table(
            path, ENTRIES, [make_entry(file_id=file_id) for file_id in file_ids]
        )

    def list_unchanged_part_files():
        files = Tables(spark, warehouse_dir)[ENTRIES].inputFiles()
        return [
            file.rpartition("/")[2] for file in files if f"/{ENTRIES}.parquet/" in file
        ]

    removed = loading.withdraw_files(spark, warehouse_dir, ["a", "a", "unknown"])
    assert collect_sorted_tuples(removed) == [
        ("a", True, 2, 3, 2, 2),
        ("unknown", False, 0, 0, 2, 2),
    ]
    assert get_stored_nsus(spark, warehouse_dir) == [("b", 1), ("c", 1)]
    assert list_unchanged_part_files() == ["apart.parquet"]
    loading.withdraw_files(spark, warehouse_dir, "b")
    assert (get_stored_nsus(spark, warehouse_dir), list_unchanged_part_files()) == (
        [("c", 1)],
        ["apart.parquet"],
    )
    loading.withdraw_files(spark, warehouse_dir, "c")
    assert get_stored_nsus(spark, warehouse_dir) == []


def test_withdraw_accepts_single_file_name_as_string(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path, file_log=[make_attempt(1, "ab"), make_attempt(2, "a")]
    )
    assert collect_sorted_tuples(
        loading.withdraw_files(spark, warehouse_dir, "ab")
    ) == [("ab", True, 1, 0, 1, 0)]


def test_dimension_upsert_requires_extracts(spark, tmp_path):
    with pytest.raises(AnalysisException, match="extract_lines"):
        loading.upsert_dim_store(spark, write_tables(tmp_path, dim_store=[]))


def test_dimension_upsert_is_idempotent_and_writes_only_to_target(
    spark, tmp_path, caplog
):
    data_dir = write_tables(tmp_path / "data", dim_store=[("known", "1", "1", "")])
    folders = {
        "input_dir": write_files(
            tmp_path / "input", {"a": make_extract(detail(1), detail(2))}
        ),
        "target_dir": f"{tmp_path}/copy",
    }
    with caplog.at_level(logging.INFO, "settlebook"):
        first_result = loading.upsert_dim_store(spark, data_dir, **folders)
        second_result = loading.upsert_dim_store(spark, data_dir, **folders)
    assert collect_sorted_tuples(first_result, "store_id", "is_new") == [
        ("090000001000151", True),
        ("known", False),
    ]
    assert collect_sorted_tuples(second_result, "is_new") == [(False,), (False,)]
    assert caplog.messages == ["1 rows added to dim_store", "0 rows added to dim_store"]
    assert Tables(spark, data_dir)["dim_store"].count() == 1
