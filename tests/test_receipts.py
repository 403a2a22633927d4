"""Tests for duplicate charge detection and receipt matching at time bucket and tolerance boundaries."""

from datetime import date, datetime
from random import Random

import pytest

from settlebook.operators.receipts import (
    _find_duplicate_candidates,
    find_duplicate_charges,
    match_without_nsu,
)
from settlebook.plans.cash import possible_double_charges
from settlebook.plans.crosscheck import build_job_sql
from settlebook.session import session_settings
from settlebook.sources.schemas import ENTRIES
from tests.support.crosscheck import assert_matches_sql
from tests.support.plans import get_shuffle_keys
from tests.support.rows import (
    make_entry,
    make_settlement,
    make_df,
    collect_sorted_tuples,
    write_tables,
)

NEXT_DAY = date(2024, 3, 6)


def test_finds_duplicate_charges_across_midnight_and_within_same_second(spark):
    same_second_nsus = [-1, 7, 8, 16_383, 16_384, 10**12]
    entries = [
        make_entry(txn_nsu=1, txn_time="235800"),
        make_settlement(txn_nsu=1, txn_time="235900"),
        make_entry(txn_nsu=2, txn_date=NEXT_DAY, txn_time="000300"),
        make_entry(txn_nsu=3, txn_date=NEXT_DAY, txn_time="000801"),
        make_entry(txn_nsu=4, txn_date=NEXT_DAY, txn_time="000000"),
        make_entry(txn_nsu=5, txn_time="235801", card_no="other"),
        *(make_entry(txn_nsu=nsu, txn_time="090000") for nsu in same_second_nsus),
    ]
    duplicates_df = find_duplicate_charges(
        make_df(spark, ENTRIES, entries), max_seconds=300
    )
    same_second_pairs = [
        (nsu, previous_nsu, 0)
        for previous_nsu, nsu in zip(same_second_nsus, same_second_nsus[1:])
    ]
    assert collect_sorted_tuples(
        duplicates_df, "txn_nsu", "previous_nsu", "seconds_apart"
    ) == [(2, 1, 300), *same_second_pairs]


def single_charges():
    """Return one entry each for enough cards that a card with a dozen entries is not a hot key."""
    return [make_entry(card_no=f"card {i}") for i in range(4_000)]


def test_cards_without_nearby_charges_are_pruned_after_first_shuffle(spark):
    entries = [
        *single_charges(),
        make_entry(),
        make_settlement(),
        make_entry(txn_nsu=2, txn_time="120501"),
    ]
    entries += [make_entry(card_no="twice", txn_nsu=nsu) for nsu in (3, 4)]
    entries_df = make_df(spark, ENTRIES, entries)
    *_, first_shuffle_keys = get_shuffle_keys(
        find_duplicate_charges(entries_df, max_seconds=300), having="card_no"
    )
    assert first_shuffle_keys == {"store_id", "card_no", "gross_amt"}
    candidates_df = _find_duplicate_candidates(entries_df, max_seconds=300)
    assert not get_shuffle_keys(candidates_df, having="key_hash")
    assert collect_sorted_tuples(candidates_df, "txn_nsu") == [(3,), (4,)]


@pytest.mark.parametrize("nsus", [range(1_000), [1] * 1_000], ids=["flood", "copies"])
def test_hot_card_is_not_shuffled_to_single_partition(spark, nsus):
    entries_df = make_df(spark, ENTRIES, [make_entry(txn_nsu=nsu) for nsu in nsus])
    assert not get_shuffle_keys(
        _find_duplicate_candidates(entries_df, max_seconds=300), having="card_no"
    )
    assert (
        find_duplicate_charges(entries_df, max_seconds=300).count()
        == len(set(nsus)) - 1
    )


@pytest.mark.parametrize("others", [list, single_charges], ids=["hot", "ordinary"])
def test_duplicate_detection_handles_nulls_repeated_rows_and_reused_nsus(spark, others):
    def make_charge_pair(nsu, **overrides):
        return [
            make_entry(txn_nsu=nsu, **overrides),
            make_entry(txn_nsu=nsu + 1, txn_time="120500", **overrides),
        ]

    entries = (
        make_charge_pair(10, store_id=None)
        + make_charge_pair(20, card_no=None, entry_id=None)
        + make_charge_pair(30) * 2
    )
    entries += (
        make_charge_pair(40, gross_amt=None)
        + make_charge_pair(50, gross_amt=0)
        + make_charge_pair(60, txn_date=None)
    )
    entries += [
        *make_charge_pair(70, card_no="reused"),
        make_entry(txn_nsu=70, card_no="reused", txn_time="080000"),
    ]
    entries += [make_entry(txn_nsu=80, txn_time=time) for time in (None, "", "120060")]
    entries += [make_entry(txn_nsu=nsu, card_no="no NSU") for nsu in (None, 90)]
    # In ANSI mode, a charge with a null NSU raises an error.
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        duplicates_df = find_duplicate_charges(
            make_df(spark, ENTRIES, entries + others()), max_seconds=300
        )
        pairs = collect_sorted_tuples(
            duplicates_df, "txn_nsu", "previous_nsu", "seconds_apart"
        )
    assert pairs == [(11, 10, 300), (21, 20, 300), (31, 30, 300), (90, None, 0)]


def test_candidate_pruning_preserves_all_duplicate_charges(spark, tmp_path):
    rng = Random(7)
    entries = [
        make_entry(
            card_no=f"card {max(0, rng.randrange(-200, 800))}",
            txn_nsu=rng.randrange(4),
            txn_time=f"{rng.choice([11, 12])}{rng.randrange(60):02}00",
        )
        for _ in range(5_000)
    ]
    data_dir = write_tables(tmp_path, settlement_entries=entries)
    duplicates_df = possible_double_charges(spark, data_dir)
    assert_matches_sql(duplicates_df, build_job_sql(possible_double_charges), data_dir)
    assert duplicates_df.count() > 100


def test_receipt_matches_on_auth_code_with_fallback_to_nearest_time(spark):
    entries = [
        make_entry(txn_nsu=1, txn_time="235800", auth_code="0000AB"),
        make_entry(txn_nsu=2, txn_date=NEXT_DAY, txn_time="000200"),
    ]
    cases = [
        ("00:02:00", " a b", "auth_code", 1),
        ("00:00:00", "0", "time", 1),
        ("00:00:00.000001", None, "time", 2),
        ("00:07:00", None, "time", 2),
        ("00:07:00.000001", None, "none", None),
    ]
    receipts = [
        (
            receipt_id,
            "S1",
            datetime.fromisoformat(f"{NEXT_DAY} {time}"),
            100,
            None,
            auth_code,
            None,
        )
        for receipt_id, (time, auth_code, *_) in enumerate(cases)
    ]
    matched_df = match_without_nsu(
        make_df(spark, "till_receipts", receipts),
        make_df(spark, ENTRIES, entries),
        max_seconds=300,
    )
    assert [row[2:] for row in collect_sorted_tuples(matched_df)] == [
        case[2:] for case in cases
    ]
