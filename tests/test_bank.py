"""Tests for reconciling bank credits with the settlements they paid."""

from collections import Counter
from datetime import date

import pytest

from settlebook.functions.terms import RECEIVABLE_KEY
from settlebook.operators.bank import get_paid_settlements
from settlebook.plans import cash
from settlebook.sources.schemas import ENTRIES
from settlebook.sources.tables import Tables
from tests.support.crosscheck import data_folder
from tests.support.rows import make_settlement, collect_sorted_tuples, write_tables

# Each account maps to its settlements as (day, amount), credits as (day, amount), and expected
# rows as (settlement, credit, explanation, amount). Settlements and credits are numbered from 1
# in the order listed.
CASES = {
    "punctual": (
        [(4, 60), (4, 40)],
        [(4, 100)],
        {(1, 1, "on_time", 60), (2, 1, "on_time", 40)},
    ),
    "late": (
        [(4, 60), (5, 40)],
        [(5, 40), (5, 60)],
        {(1, 2, "late", 60), (2, 1, "on_time", 40)},
    ),
    "very_late": (
        [(4, 60), (9, 7)],
        [(10, 60), (30, 7)],
        {(1, 1, "late", 60), (2, 2, "late", 7)},
    ),
    "too_early": (
        [(4, 60)],
        [(3, 60)],
        {(1, None, "unpaid", 60), (None, 1, "unexplained", 60)},
    ),
    "steady_delay": (
        [(4, 9), (5, 9)],
        [(5, 9), (6, 9)],
        {(1, 1, "late", 9), (2, 2, "late", 9)},
    ),
    "first_lost": (
        [(4, 9), (5, 9)],
        [(5, 9)],
        {(1, None, "unpaid", 9), (2, 1, "on_time", 9)},
    ),
    "caught_up": (
        [(4, 9), (5, 9)],
        [(5, 9), (5, 9)],
        {(1, 2, "late", 9), (2, 1, "on_time", 9)},
    ),
    "combined": (
        [(4, 60), (5, 40)],
        [(5, 100)],
        {(1, 1, "late", 60), (2, 1, "on_time", 40)},
    ),
    "two_days": (
        [(4, 100)],
        [(4, 60), (5, 40)],
        {(1, 1, "split", 60), (1, 2, "split", 40)},
    ),
    "short_late": (
        [(4, 100)],
        [(5, 99)],
        {(1, 1, "short", 99), (1, None, "shortfall", 1)},
    ),
    "split_beside_short": (
        [(4, 100), (5, 50)],
        [(5, 60), (5, 40), (5, 49)],
        {
            (1, 1, "split", 60),
            (1, 2, "split", 40),
            (2, 3, "short", 49),
            (2, None, "shortfall", 1),
        },
    ),
    "rest_beside_short": (
        [(4, 100), (5, 50)],
        [(4, 60), (5, 40), (5, 49)],
        {
            (1, 1, "split", 60),
            (1, 2, "split", 40),
            (2, 3, "short", 49),
            (2, None, "shortfall", 1),
        },
    ),
    "lost_before_short": (
        [(4, 500), (5, 50)],
        [(5, 49)],
        {(1, None, "unpaid", 500), (2, 1, "short", 49), (2, None, "shortfall", 1)},
    ),
    "long_lost": (
        [(4, 500), (20, 50)],
        [(21, 49)],
        {(1, None, "unpaid", 500), (2, 1, "short", 49), (2, None, "shortfall", 1)},
    ),
    "split_late": (
        [(4, 60), (4, 40)],
        [(6, 70), (6, 30)],
        {(1, 1, "split", 60), (2, 1, "split", 10), (2, 2, "split", 30)},
    ),
    "one_lost": (
        [(4, 25), (4, 70)],
        [(4, 70)],
        {(1, None, "shortfall", 25), (2, 1, "short", 70)},
    ),
    "over": ([(4, 60)], [(4, 61)], {(1, 1, "over", 60), (None, 1, "excess", 1)}),
    "paid_twice": (
        [(4, 60)],
        [(4, 60), (4, 60), (4, -5)],
        {
            (1, 1, "on_time", 60),
            (None, 2, "unexplained", 60),
            (None, 3, "unexplained", -5),
        },
    ),
    "refund": (
        [(4, 60), (4, -10)],
        [(4, 50)],
        {(1, 1, "on_time", 60), (2, 1, "on_time", -10)},
    ),
    "refund_in_split": (
        [(4, 60), (4, -9)],
        [(4, 50), (4, 1)],
        {
            (1, 1, "split", 50),
            (1, 2, "split", 1),
            (1, None, "offset", 9),
            (2, None, "offset", -9),
        },
    ),
    "large_refund": (
        [(4, 5), (4, -9)],
        [],
        {(1, None, "offset", 5), (2, None, "offset", -9)},
    ),
}


@pytest.fixture(scope="module")
def explained(spark, tmp_path_factory):
    entries, credits = [], []
    for case_no, (account, (case_settlements, case_credits, _)) in enumerate(
        CASES.items()
    ):
        for nsu, (day, amount) in enumerate(case_settlements, start=1):
            payment = {
                "account": account,
                "entry_date": date(2024, 4, day),
                "net_amt": amount,
            }
            entries.append(make_settlement(store_id=account, txn_nsu=nsu, **payment))
        for credit_id, (day, amount) in enumerate(
            case_credits, start=100 * case_no + 1
        ):
            credits.append(
                (credit_id, "900", "000001", account, date(2024, 4, day), amount, None)
            )
    tmp_dir = tmp_path_factory.mktemp("bank")
    data_dir = write_tables(
        tmp_dir, settlement_entries=entries, bank_credits=credits * 2
    )
    return cash.explain_bank_credits(spark, data_dir).collect()


@pytest.mark.parametrize("account", CASES)
def test_reconciles_each_payment_scenario(explained, account):
    actual = [
        (
            row.txn_nsu,
            row.credit_id and row.credit_id % 100,
            row.explanation,
            row.amount,
        )
        for row in explained
        if row.account == account
    ]
    assert Counter(actual) == Counter(CASES[account][2])


def collect_and_check_explained_rows(spark, data_dir):
    rows = cash.explain_bank_credits(spark, data_dir).collect()
    credit_totals = Counter()
    settlement_totals = Counter()
    for row in rows:
        if row.credit_id is not None:
            credit_totals[row.credit_id] += row.amount
        if row.store_id is not None:
            settlement_totals[
                tuple(row[column] for column in RECEIVABLE_KEY)
            ] += row.amount

    tables = Tables(spark, data_dir)
    credits = collect_sorted_tuples(
        tables["bank_credits"].fillna(0), "credit_id", "amount"
    )
    settlements = collect_sorted_tuples(
        get_paid_settlements(tables[ENTRIES]), *RECEIVABLE_KEY, "amount"
    )
    assert dict(credit_totals) == dict(credits)
    assert dict(settlement_totals) == {row[:-1]: row[-1] for row in settlements}
    return rows


def test_totals_reconcile_when_payouts_span_many_partitions(
    spark, as_if_large, awkward_dir
):
    collect_and_check_explained_rows(spark, awkward_dir)


def test_reconciles_realistic_credits_with_known_settlements(spark):
    rows = collect_and_check_explained_rows(spark, data_folder("sf0.01"))
    payout_keys = {(row.bank, row.branch, row.account, row.pay_date) for row in rows}
    payout_day_credit_ids = {
        row.credit_id
        for row in rows
        if row.credit_id is not None
        and (row.bank, row.branch, row.account, row.credit_date) in payout_keys
    }
    unexplained_ids = {
        row.credit_id for row in rows if row.explanation == "unexplained"
    }
    assert len(unexplained_ids & payout_day_credit_ids) < 0.03 * len(
        payout_day_credit_ids
    )
    delays = [row.days_late for row in rows if row.days_late is not None]
    assert min(delays) == 0 and sum(delay > 5 for delay in delays) < 0.02 * len(delays)
