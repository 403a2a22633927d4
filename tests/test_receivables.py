"""Tests for acquirer receivables and bank reconciliation, using hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from settlebook.functions.terms import EARLY_SETTLEMENT
from settlebook.operators import ledger, receivables
from settlebook.plans import cash
from settlebook.sources.schemas import ENTRIES
from tests.support.plans import get_shuffle_keys
from tests.support.rows import (
    make_entry,
    make_settlement,
    make_df,
    collect_sorted_tuples,
    write_tables,
)

AS_OF = date(2024, 12, 31)
SOLD = date(2024, 3, 5)
DUE = date(2024, 4, 4)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
MAY = date(2024, 5, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given entries and tables and collects its sorted rows."""

    def run_job(job, entries, **tables):
        return collect_sorted_tuples(
            job(spark, write_tables(tmp_path, settlement_entries=entries, **tables))
        )

    return run_job


def build_early_settlement(fee, received, **overrides):
    return make_entry(
        entry_type=EARLY_SETTLEMENT,
        prepay_fee_amt=fee,
        prepay_net_amt=received,
        **overrides,
    )


def test_aging_bucket_boundaries_are_inclusive(report):
    ages = [-1, 0, 1, 30, 31, 60, 61, 90, 91]
    entries = [
        make_entry(txn_nsu=age, due_date=AS_OF - timedelta(age)) for age in [*ages, 200]
    ]
    entries += [make_settlement(txn_nsu=200, entry_date=AS_OF, net_amt=1)]
    entries += [make_settlement(txn_nsu=91, entry_date=AS_OF + timedelta(1))]
    buckets = [("1_30", 2, 30), ("31_60", 2, 60), ("61_90", 2, 90), ("not_due", 2, 0)]
    assert report(cash.receivables_aging, entries) == [
        ("S1", bucket, count, 98 * count, AS_OF - timedelta(max_age))
        for bucket, count, max_age in [*buckets, ("over_90", 1, 91)]
    ]


def test_cash_calendar_counts_rescheduled_forecast_once_on_new_date(report):
    next_day = AS_OF + timedelta(1)
    new_date = AS_OF + timedelta(9)
    entries = [
        make_entry(entry_date=next_day),
        make_entry(entry_date=new_date),
        make_entry(txn_nsu=2, entry_date=AS_OF),
    ]
    entries += [
        make_entry(txn_nsu=3, entry_date=next_day, installment_total=2, inst_net_amt=49)
    ]
    entries += [make_settlement(txn_nsu=4), make_entry(txn_nsu=4, entry_date=next_day)]
    assert report(cash.expected_cash_calendar, entries) == [
        ("S1", next_day, 1, 49, 49),
        ("S1", new_date, 1, 98, 147),
    ]


def test_days_to_cash_is_weighted_by_amount_paid(report):
    entries = [
        make_settlement(net_amt=75),
        build_early_settlement(1, 25, txn_nsu=2, entry_date=SOLD + timedelta(2)),
    ]
    entries += [make_entry(txn_nsu=3), make_settlement(txn_nsu=4, net_amt=-9)]
    assert report(cash.days_to_cash, entries) == [
        ("Visa Crédito", "a_vista", 2, 100, 30.0, 23.0)
    ]


def test_revision_requires_changed_date_or_amount(report):
    entries = [
        make_entry(),
        make_entry(),
        make_settlement(),
        make_settlement(net_amt=1),
        make_settlement(net_amt=97),
    ]
    entries += [
        make_entry(txn_nsu=2),
        make_entry(txn_nsu=2, entry_date=DUE + timedelta(3)),
    ]
    assert [
        row[1:2] + row[4:8] for row in report(cash.revised_receivables, entries)
    ] == [
        (1, "settlement", 3, -1, 0),
        (2, "forecast", 2, 0, 3),
    ]


def test_plan_check_flags_missing_installment_or_amount_mismatch(report):
    plans = {
        1: [(1, 9), (1, 50), (2, 50)],
        2: [(1, 50), (2, "49.99")],
        3: [(2, 50), (7, 50)],
    }
    entries = [
        make_entry(
            txn_nsu=nsu,
            installment_total=2,
            installment_no=installment_no,
            inst_gross_amt=gross_amt,
        )
        for nsu, installments in plans.items()
        for installment_no, gross_amt in installments
    ]
    assert report(cash.installment_plan_check, [*entries, make_entry(txn_nsu=4)]) == [
        ("S1", 2, SOLD, 2, 100, 2, Decimal("99.99"), []),
        ("S1", 3, SOLD, 2, 100, 2, 100, [1]),
    ]


@pytest.fixture
def advances():
    """Return early settlements. At 10% a month, 110 due in 30 days and 121 due in 60 both discount to 100."""
    on_sale_date = {"entry_date": SOLD}
    return [
        build_early_settlement(10, 100, **on_sale_date),
        build_early_settlement(
            21, 100, txn_nsu=2, due_date=SOLD + timedelta(60), **on_sale_date
        ),
        build_early_settlement(5, 100, txn_nsu=3, due_date=SOLD, **on_sale_date),
        build_early_settlement(-1, 100, txn_nsu=4, **on_sale_date),
        build_early_settlement(0, 50, store_id="free", **on_sale_date),
    ]


def test_early_settlement_rate_discounts_advances_to_amount_received(report, advances):
    assert report(cash.early_settlement_rate, advances) == [
        ("S1", MARCH, 2, 200, 31, pytest.approx(10.0)),
        ("free", MARCH, 1, 50, 0, 0.0),
    ]


def test_early_settlement_rate_raises_when_solver_does_not_converge(
    report, advances, monkeypatch
):
    monkeypatch.setattr(receivables, "_NEWTON_STEPS", 1)
    with pytest.raises(SparkRuntimeException, match="did not converge"):
        report(cash.early_settlement_rate, advances)


def test_monthly_close_carries_balances_forward_to_latest_month_across_stores(report):
    entries = [
        make_entry(),
        make_entry(),
        build_early_settlement(3, 94, entry_date=MAY),
        make_entry(txn_nsu=2, net_amt=50),
    ]
    entries.append(make_settlement(store_id="S2", txn_date=APRIL, net_amt=-7))
    assert report(cash.close_monthly_receivables, entries) == [
        ("S1", MARCH, 0, 148, 0, 0, 0, 148),
        ("S1", APRIL, 148, 0, 0, 0, 0, 148),
        ("S1", MAY, 148, 0, 94, 3, 1, 50),
        ("S2", APRIL, 0, -7, -7, 0, 0, 0),
        ("S2", MAY, 0, 0, 0, 0, 0, 0),
    ]


def test_month_gap_filling_and_balances_share_one_shuffle(spark, as_if_large):
    entries = [
        make_entry(txn_date=date(2023, 11, 30)),
        make_settlement(txn_nsu=2),
        make_entry(store_id="S2"),
    ]
    monthly_close_df = ledger.compute_monthly_close(make_df(spark, ENTRIES, entries))
    assert get_shuffle_keys(monthly_close_df, having="store_id") == [{"store_id"}]
    assert [row[-1] for row in collect_sorted_tuples(monthly_close_df)] == [
        98,
        98,
        98,
        98,
        196,
        98,
    ] + [98, 98]


def small_stores():
    """Return one entry each for enough stores that a store with a dozen entries is not a hot key."""
    return [make_entry(store_id=f"small {i}") for i in range(4_000)]


def test_movements_without_skew_use_one_shuffle_by_store(spark):
    movements_df = ledger._compute_movements(make_df(spark, ENTRIES, small_stores()))
    assert get_shuffle_keys(movements_df, having="store_id") == [{"store_id"}]


def test_hot_store_is_partitioned_by_receivable(spark):
    entries = [
        *small_stores(),
        *(make_entry(txn_nsu=nsu % 500) for nsu in range(1_000)),
    ]
    movements_df = ledger._compute_movements(make_df(spark, ENTRIES, entries))
    assert len(get_shuffle_keys(movements_df, having="txn_nsu")) == 1
    assert collect_sorted_tuples(movements_df, "booked_amt") == [(98,)] * 4_000 + [
        (98 * 500,)
    ]


@pytest.mark.parametrize("others", [list, small_stores], ids=["hot", "ordinary"])
def test_monthly_close_handles_nulls_and_duplicate_ids(report, others):
    entries = [
        make_entry(store_id=None, txn_date=APRIL),
        make_entry(store_id="no type", entry_type=None),
    ]
    entries += [make_entry(txn_nsu=None), make_settlement(txn_nsu=None, net_amt=90)] * 2
    entries += [
        make_settlement(txn_nsu=2, txn_date=None, net_amt=5),
        make_entry(txn_nsu=3, net_amt=None),
    ]
    entries += [
        make_settlement(txn_nsu=4, entry_date=None, net_amt=20),
        build_early_settlement(2, None, txn_nsu=5),
    ]
    tied_fields = {"entry_id": 0, "txn_nsu": 6, "net_amt": 10}
    entries += [
        build_early_settlement(1, 9, entry_date=MAY, **tied_fields),
        make_settlement(**tied_fields),
    ]
    monthly_close_rows = report(cash.close_monthly_receivables, entries + others())
    assert [row for row in monthly_close_rows if row[0] in ("S1", "no type", None)] == [
        ("S1", MARCH, 0, 226, 0, 0, 0, 226),
        ("S1", APRIL, 226, 0, 95, 2, 8, 121),
        ("S1", MAY, 121, 0, 9, 1, 0, 111),
        *(("no type", month, 0, 0, 0, 0, 0, 0) for month in (MARCH, APRIL, MAY)),
        *((None, month, 0, 0, 0, 0, 0, 0) for month in (APRIL, MAY)),
    ]


def test_latest_entry_determines_receivable_pledge_status(report):
    pledge = {"recv_op_type": "G", "recv_op_no": "77", "recv_op_amt": 60}
    entries = [
        make_entry(**pledge),
        make_settlement(**pledge),
        make_entry(txn_nsu=2, **pledge),
    ]
    entries += [make_entry(txn_nsu=3, **pledge), make_entry(txn_nsu=3)]
    entries += [make_entry(txn_nsu=4, recv_op_type=None, recv_op_amt=100)]
    entries += [make_entry(txn_nsu=5, recv_op_type="C", recv_op_amt=None)]
    assert report(cash.receivable_operations, entries) == [
        ("S1", APRIL, "", 1, 0, 100, 100, 98, -2),
        ("S1", APRIL, "C", 1, 0, 0, 0, 98, 98),
        ("S1", APRIL, "G", 2, 1, 120, 60, 196, 76),
    ]


def test_traces_receipts_to_bank_credits(report):
    two_installments = {"installment_total": 2, "inst_net_amt": 49}
    entries = [make_entry(), make_settlement(auth_code="00AB")]
    entries += [make_settlement(txn_nsu=2, installment_no=1, **two_installments)]
    entries += [make_entry(txn_nsu=2, installment_no=2, **two_installments)]
    entries += [
        make_settlement(txn_nsu=3, entry_date=MAY),
        make_settlement(txn_nsu=4, bank=None),
    ]
    receipts = [(nsu, "S1", None, 100, nsu, None, None) for nsu in (2, 3, 3, 4)]
    receipts += [(1, "S1", None, 100, None, "ab", None)]
    receipts += [(5, "S1", datetime(2020, 1, 1), None, None, None, None)]
    account = ("900", "000001", "111111")
    credits = [(1, *account, DUE, 147, None), (2, *account, MAY, "97.99", None)]
    traced_rows = report(
        cash.trace_sales_to_bank, entries, till_receipts=receipts, bank_credits=credits
    )
    assert traced_rows == [
        (1, "S1", 100, 1, 1, 0, 98, 0, 2, "banked"),
        (2, "S1", 100, 2, 2, 49, 49, 0, 2, "open"),
        (3, "S1", 100, 3, 1, 0, 0, 98, 2, "unconfirmed"),
        (4, "S1", 100, 4, 1, 0, 0, 98, 2, "unconfirmed"),
        (5, "S1", None, None, 0, 0, 0, 0, None, "not_reported"),
    ]
