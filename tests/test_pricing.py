"""Tests for rate cards, rate simulation and the contract rate audit."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from settlebook.operators.simulation import flatten_rate_card
from settlebook.operators.store_rates import apply_contract_rates
from settlebook.plans import pricing
from settlebook.sources.schemas import ENTRIES
from tests.support.rows import (
    make_entry,
    make_settlement,
    make_df,
    collect_sorted_tuples,
    write_tables,
)

CREDIT = "Visa Crédito"


def test_flatten_rate_card_accepts_scalar_and_nested_rates():
    card = {
        CREDIT: {
            "a_vista": 1.74 - 0.1,
            "parcelado": {"mdr_percentual": Decimal("2.05")},
        }
    }
    assert flatten_rate_card(card) == {
        (CREDIT, "a_vista"): Decimal("1.64"),
        (CREDIT, "parcelado"): Decimal("2.05"),
    }


@pytest.mark.parametrize(
    "card", [None, [], {CREDIT: 1.5}, {1: {}}, {CREDIT: {None: 1}}]
)
def test_flatten_rate_card_rejects_malformed_card(card):
    with pytest.raises(ValueError, match="must be a mapping"):
        flatten_rate_card(card)


@pytest.mark.parametrize(
    "rate", ["1.5", None, True, {"rate": 1}, float("nan"), 1e9, 1.23456]
)
def test_flatten_rate_card_rejects_invalid_rate(rate):
    with pytest.raises(ValueError, match="the rate of"):
        flatten_rate_card({CREDIT: {"a_vista": rate}})


def test_simulation_reprices_exactly_and_keeps_current_fee_when_rate_is_missing(
    spark, tmp_path
):
    entries = [
        make_entry(),
        make_settlement(),
        make_entry(txn_nsu=2, installment_total=1, gross_amt="0.33", net_amt="0.32"),
        make_entry(txn_nsu=3, installment_total=10),
    ]
    data_dir = write_tables(
        tmp_path, settlement_entries=entries, dim_product=[(CREDIT, "")]
    )
    card = {CREDIT: {"a_vista": 1.2345}}
    output_dir = f"{tmp_path}/out"
    repriced_df = pricing.simulate_rate_change(
        spark, data_dir, rate_card=card, output_dir=output_dir
    )
    assert collect_sorted_tuples(
        repriced_df, "installment_kind", "transactions", "current_fee", "proposed_fee"
    ) == [
        ("a_vista", 2, Decimal("2.01"), Decimal("1.23857385")),
        ("parcelado", 1, 2, 2),
    ]
    impact_df = spark.read.parquet(f"{output_dir}/total_impact").drop("run")
    assert collect_sorted_tuples(impact_df) == [(Decimal("-0.77142615"),)]
    unchanged_df = pricing.simulate_rate_change_monthly(spark, data_dir, rate_card={})
    assert collect_sorted_tuples(unchanged_df, "total_impact") == [(0,)]


def test_simulation_is_empty_without_sales(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        settlement_entries=[],
        dim_product=[(CREDIT, "")],
        rate_scenarios=[("offer", CREDIT, "a_vista", 1)],
    )
    assert pricing.simulate_rate_change_monthly(spark, data_dir).isEmpty()
    assert pricing.rank_rate_scenarios(spark, data_dir).isEmpty()


def test_audit_writes_overcharged_sales_with_rate_as_of_sale_date(spark, tmp_path):
    rate_key = ("S1", CREDIT, "a_vista")
    data_dir = write_tables(
        tmp_path,
        settlement_entries=[
            make_entry(txn_date=date(2024, 3, day)) for day in (1, 9, 10, 25)
        ],
        contract_rates=[
            (1, *rate_key, date(2024, 3, 5), 2),
            (2, *rate_key, date(2024, 3, 10), 3),
            (3, *rate_key, date(2024, 3, 10), "1.505"),
            (4, *rate_key, date(2024, 3, 20), None),
        ],
    )
    summary_df = pricing.contract_rate_audit(
        spark, data_dir, output_dir=f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(
        summary_df, "sales", "unpriced_sales", "overcharged_sales"
    ) == [(4, 1, 2)]
    overcharged_df = spark.read.parquet(f"{tmp_path}/out/overcharged_sales")
    assert collect_sorted_tuples(
        overcharged_df, "txn_date", "agreed_rate", "excess"
    ) == [(date(2024, 3, day), Decimal("1.505"), Decimal("0.49")) for day in (10, 25)]


def test_as_of_rate_lookup_handles_any_history_length(spark):
    def offset_to_date(offset):
        return date(2024, 1, 1) + timedelta(offset)

    lengths = [1, 2, 3, 4, 7, 8, 9, 33]
    offsets = range(-1, 70)
    rates = [
        (
            100 * length + version,
            str(length),
            CREDIT,
            "a_vista",
            offset_to_date(2 * version),
            version,
        )
        for length in lengths
        for version in range(length)
    ]
    sales = [
        make_entry(store_id=str(length), txn_date=offset_to_date(offset))
        for length in lengths
        for offset in offsets
    ]
    priced_df = apply_contract_rates(
        make_df(spark, ENTRIES, sales), make_df(spark, "contract_rates", rates)
    )
    assert set(
        collect_sorted_tuples(priced_df, "store_id", "txn_date", "agreed_rate")
    ) == {
        (
            str(length),
            offset_to_date(offset),
            min(offset // 2, length - 1) if offset >= 0 else None,
        )
        for length in lengths
        for offset in offsets
    }
