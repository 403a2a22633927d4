"""Tests for the fee reports and their materialized tables, using hand-calculated values."""

import os
from datetime import date, datetime

import pytest

from settlebook.plans import fees
from settlebook.plans.fees.stored import MONTHLY_MDR
from settlebook.sources.schemas import ENTRIES
from settlebook.sources.store import TableStore
from tests.support.rows import (
    make_entry,
    make_settlement,
    collect_sorted_tuples,
    write_table,
    write_tables,
)

MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
MAY = date(2024, 5, 1)
PRODUCTS = [(label, label) for label in ("Visa Crédito", "Elo Débito", "Outros")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    entries = [
        make_entry(),
        make_settlement(),
        make_entry(
            txn_nsu=2, txn_date=date(2024, 3, 31), product="Elo Débito", net_amt=99
        ),
        make_entry(txn_nsu=3, txn_date=APRIL, gross_amt=300, net_amt=291),
        make_entry(txn_nsu=4, txn_date=APRIL, product="Elo Débito", net_amt=99),
        make_entry(txn_nsu=5, product="Outros", gross_amt=0, net_amt=0),
        make_entry(txn_nsu=6, product="Unknown"),
    ]
    folder = tmp_path_factory.mktemp("fees")
    return write_tables(folder, settlement_entries=entries, dim_product=PRODUCTS)


def test_product_report_deduplicates_sales_and_sorts_highest_fees_first(
    spark, data_dir
):
    report = fees.mdr_by_product(spark, data_dir).drop("description")
    assert [tuple(row) for row in report.collect()] == [
        ("Visa Crédito", 2, 400, 389, 11, 2.75),
        ("Elo Débito", 2, 200, 198, 2, 1.0),
        ("Outros", 1, 0, 0, 0, None),
    ]


def test_month_filter_requires_first_day_of_month(spark, data_dir):
    march = fees.mdr_by_product_for_month(spark, data_dir, month=MARCH)
    assert [row.fee_total for row in march.collect()] == [2, 1, 0]
    assert fees.mdr_by_product_for_month(
        spark, data_dir, month=date(2024, 3, 5)
    ).isEmpty()


def test_monthly_report_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, capsys
):
    fees.mdr_by_product_for_month(spark, data_dir, month=MARCH).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(txn_date,2024-03-01), LessThanOrEqual(txn_date,2024-03-31)"
        in plan
    )
    assert "card_no" not in plan


def test_date_ranges_are_inclusive(spark, data_dir):
    recent = fees.mdr_last_30_days(spark, data_dir, as_of=date(2024, 4, 30))
    assert collect_sorted_tuples(recent, "product", "transactions") == [
        ("Elo Débito", 2),
        ("Visa Crédito", 1),
    ]
    daily = fees.mdr_by_day(
        spark, data_dir, first_day=date(2024, 3, 31), last_day=APRIL
    )
    assert collect_sorted_tuples(daily, "txn_date", "fee_total") == [
        (date(2024, 3, 31), 1),
        (APRIL, 10),
    ]


def test_fee_change_decomposes_into_volume_mix_and_rate_effects(spark, data_dir):
    # Volume doubles at a 1.5% base rate, the mix shifts to credit, and its rate rises from 2% to 3%.
    (april,) = fees.fee_change_drivers(spark, data_dir).collect()
    assert april.fee_change == 7
    assert (april.volume_effect, april.mix_effect, april.rate_effect) == pytest.approx(
        (3, 1, 3)
    )


def test_sales_table_is_overwritten_and_reads_prune_by_month(spark, data_dir, tmp_path):
    for _ in range(2):
        sales = fees.build_monthly_sales_table(spark, data_dir, store_dir=str(tmp_path))
    assert sorted(row.entries for row in sales.collect()) == [1, 1, 1, 1, 1, 2]
    april = fees.read_monthly_sales(spark, str(tmp_path), month=APRIL)
    assert collect_sorted_tuples(april, "txn_nsu") == [(3,), (4,)]
    assert all(str(APRIL) in file for file in april.inputFiles())


def test_refresh_rewrites_only_changed_months(spark, tmp_path):
    store_dir = f"{tmp_path}/store"

    def write_and_refresh(name, entries):
        data_dir = write_tables(tmp_path / name, settlement_entries=entries)
        report = fees.refresh_monthly_mdr(spark, data_dir, store_dir=store_dir)
        return collect_sorted_tuples(report, "txn_month", "sales", "refresh_state")

    late_arrival = {"loaded_at": datetime(2025, 1, 1)}
    march = [make_entry(), make_settlement(**late_arrival)]
    april = [make_entry(txn_date=APRIL)]
    late_sales = [
        make_entry(txn_date=APRIL, txn_nsu=2, **late_arrival),
        make_entry(txn_date=MAY, **late_arrival),
    ]
    assert write_and_refresh("arrived", march + april + late_sales) == [
        (MARCH, 1, "unchanged"),
        (APRIL, 2, "restated"),
        (MAY, 1, "new"),
    ]
    initial_snapshot = TableStore(spark, store_dir)

    assert {
        row[2] for row in write_and_refresh("same", march + april + late_sales)
    } == {"unchanged"}
    assert TableStore(spark, store_dir).version == initial_snapshot.version

    after_withdrawal = write_and_refresh("withdrawn", march + april)
    assert after_withdrawal == [(MARCH, 1, "unchanged"), (APRIL, 1, "restated")]
    march_folders = TableStore(spark, store_dir).folders(MONTHLY_MDR, [str(MARCH)])
    assert march_folders == initial_snapshot.folders(MONTHLY_MDR, [str(MARCH)])


def test_refresh_reads_only_new_files_and_affected_months(spark, tmp_path):
    def append_and_refresh(name, *entries):
        write_table(tmp_path / f"{ENTRIES}.parquet" / name, ENTRIES, entries)
        report = fees.refresh_monthly_mdr(
            spark, str(tmp_path), store_dir=f"{tmp_path}/store"
        )
        return collect_sorted_tuples(report, "txn_month", "sales", "refresh_state")

    append_and_refresh("april", make_entry(txn_date=APRIL))
    append_and_refresh("march", make_entry())
    # Deliberately corrupt everything but the Parquet footer, so reading this file's rows would fail.
    april_path = tmp_path / f"{ENTRIES}.parquet" / "april"
    content = april_path.read_bytes()
    original_stat = april_path.stat()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    april_path.write_bytes(content[-footer_size:].rjust(len(content), b"\xff"))
    os.utime(april_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    assert append_and_refresh(
        "late", make_entry(txn_nsu=2), make_entry(txn_date=MAY)
    ) == [
        (MARCH, 2, "restated"),
        (APRIL, 1, "unchanged"),
        (MAY, 1, "new"),
    ]
