"""Tests for dimension upserts and warehouse cleanup, using hand-calculated expected rows."""

from datetime import date, datetime

import pytest

from settlebook.functions.terms import STATUS_FAILED
from settlebook.plans import loading
from settlebook.sources.schemas import ENTRIES, QUARANTINE
from settlebook.sources.store import TableStore
from settlebook.sources.tables import Tables
from tests.support.files import detail, make_extract, to_line_rows
from tests.support.rows import (
    make_attempt,
    make_entry,
    collect_sorted_tuples,
    write_tables,
)

STORE = "090000001000151"
CODE = "200000007"
TAX_ID = "90000001000151"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    files = {
        "a": make_extract(
            detail(),
            detail(txn_date="20240310", product="7", brand="7"),
            day="20240311",
        ),
        "b": make_extract(detail(product="12"), detail(store_id="2"), day="20240315"),
        # Synthetic test data: one invalid field excludes the whole file from the dimensions.
        "bad": make_extract(
            detail(txn_date="20240308", product="2", pay_merchant="9" * 9, country="X")
        ),
    }
    return write_tables(
        tmp_path_factory.mktemp("dimensions"),
        extract_lines=to_line_rows(files),
        dim_date=[(date(2024, 3, 5), "Someday", 13, 1)],
        dim_product=[("Visa Crédito", "credit"), ("outros", "")],
        dim_payment=[("Visa", "Special")],
        dim_store=[
            (STORE, CODE, "300000000", TAX_ID),
            ("2".zfill(15), CODE, CODE, TAX_ID),
        ],
    )


def test_date_upsert_inserts_only_transaction_dates_from_valid_files(spark, data_dir):
    assert collect_sorted_tuples(loading.upsert_dim_date(spark, data_dir)) == [
        (date(2024, 3, 5), "Someday", 13, 1, False),
        (date(2024, 3, 10), "Sunday", 3, 2024, True),
    ]


def test_upsert_inserts_new_labels_once_and_preserves_existing_rows(spark, data_dir):
    assert collect_sorted_tuples(
        loading.upsert_product_and_payment_dims(spark, data_dir)
    ) == [
        ("payment", "Elo", "Normal", True),
        ("payment", "Visa", "Special", False),
        ("product", "Outros", "Outros", True),
        ("product", "Visa Crédito", "credit", False),
        ("product", "outros", "", False),
    ]


def test_conflicts_include_only_stores_with_multiple_attribute_variants(
    spark, data_dir
):
    assert collect_sorted_tuples(
        loading.store_attribute_conflicts(spark, data_dir)
    ) == [
        (STORE, CODE, CODE, TAX_ID, False, 3, date(2024, 3, 11), date(2024, 3, 15)),
        (STORE, CODE, "300000000", TAX_ID, True, 0, None, None),
    ]


@pytest.fixture
def dirty_dir(tmp_path):
    entries = [
        make_entry(entry_id=1, file_id=9, gross_amt=-1),
        make_entry(entry_id=2, file_id=3),
        make_entry(entry_id=3, file_id=1, product="Outros"),
        make_entry(entry_id=4, file_id=2, net_amt=-1),
        make_entry(
            entry_id=5, file_id=2, order_code=None, loaded_at=datetime(2024, 9, 1)
        ),
        make_entry(entry_id=6, file_id=4, order_code=""),
        make_entry(entry_id=7, file_id=4, order_code=" "),
        make_entry(entry_id=8, file_id=9, order_code=" "),
    ]
    log = [
        make_attempt(1, "a"),
        make_attempt(2, "a"),
        make_attempt(3, "a", STATUS_FAILED),
        make_attempt(4, "b"),
    ]
    return write_tables(
        tmp_path / "warehouse", settlement_entries=entries, file_log=log
    )


def test_cleanup_quarantines_by_first_matching_rule_and_is_idempotent(
    spark, dirty_dir, tmp_path
):
    options = {"target_dir": dirty_dir, "output_dir": f"{tmp_path}/out"}
    cleaned = loading.clean_warehouse(spark, dirty_dir, **options)
    expected_outcomes = (
        "unlogged unfinished superseded negative kept repeat kept unlogged".split()
    )
    assert collect_sorted_tuples(cleaned, "entry_id", "outcome", "kept_entry_id") == [
        (entry_id, outcome, 5 if outcome == "repeat" else None)
        for entry_id, outcome in enumerate(expected_outcomes, start=1)
    ]
    tables = Tables(spark, dirty_dir)
    assert collect_sorted_tuples(tables[ENTRIES], "entry_id", "order_code") == [
        (5, None),
        (7, " "),
    ]
    assert tables[QUARANTINE].columns == [
        *tables[ENTRIES].columns,
        "outcome",
        "kept_entry_id",
    ]
    assert collect_sorted_tuples(tables["dim_product"], "product") == [
        ("Visa Crédito",)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/unknown_stores").drop("run")
    ) == [("S1", 2)]
    assert collect_sorted_tuples(
        loading.clean_warehouse(spark, dirty_dir, **options)
    ) == collect_sorted_tuples(cleaned)


def test_interrupted_cleanup_leaves_entries_and_quarantine_unchanged(
    spark, dirty_dir, monkeypatch
):
    def fail_publish(_):
        raise InterruptedError

    monkeypatch.setattr(TableStore, "publish", fail_publish)
    with pytest.raises(InterruptedError):
        loading.clean_warehouse(spark, dirty_dir, target_dir=dirty_dir)
    tables = Tables(spark, dirty_dir)
    assert tables[ENTRIES].count() == 8 and QUARANTINE not in tables
