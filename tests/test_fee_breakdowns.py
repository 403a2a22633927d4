"""Tests for fee breakdown and pricing reports, with hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest

from settlebook.functions.terms import EARLY_SETTLEMENT
from settlebook.plans import fees, pricing
from tests.support.rows import (
    make_entry,
    make_settlement,
    collect_sorted_tuples,
    write_tables,
)

CREDIT = "Visa Crédito"
DEBIT = "Elo Débito"
OTHER = "Outros"
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
REFUND = {"gross_amt": -100, "net_amt": -99}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given entries and any additional tables."""

    def run_report(job, entries, **tables):
        products = [
            (label, label) for label in (CREDIT, DEBIT, OTHER, "débito", "Zero")
        ]
        data_dir = write_tables(
            tmp_path, settlement_entries=entries, dim_product=products, **tables
        )
        return collect_sorted_tuples(job(spark, data_dir))

    return run_report


def test_groups_by_brand_and_payment_form_excluding_unknown_brands(report):
    entries = [
        make_entry(),
        make_settlement(),
        make_entry(brand="visa"),
        make_entry(installment_total=1, **REFUND),
    ]
    entries += [
        make_entry(installment_total=2, net_amt=95),
        make_entry(capture_mode="Pdv"),
    ]
    assert report(
        fees.mdr_by_brand_and_payment_form, entries, dim_payment=[("Visa", "Any")]
    ) == [
        ("Visa", "Any", "C", "Pdv", "a_vista", 1, 100, 2, 2.0),
        ("Visa", "Any", "C", "Pos", "a_vista", 2, 0, 1, None),
        ("Visa", "Any", "C", "Pos", "parcelado", 1, 100, 5, 5.0),
    ]


def test_mdr_by_store_includes_stores_without_payee(report):
    entries = [
        make_entry(),
        make_settlement(),
        make_entry(product="unknown", net_amt=96),
        make_entry(txn_date=APRIL),
    ]
    entries.append(make_entry(store_id="new", gross_amt=0, net_amt=-1))
    assert report(
        fees.mdr_by_store, entries, dim_store=[("S1", "own", "payee", "1" * 14)]
    ) == [
        ("S1", MARCH, "payee", "1" * 14, 2, 200, 6, 3.0),
        ("S1", APRIL, "payee", "1" * 14, 1, 100, 2, 2.0),
        ("new", MARCH, None, None, 1, 0, 1, None),
    ]


def test_mdr_by_calendar_includes_only_dates_in_date_dimension(report):
    tuesdays = [date(2024, 3, day) for day in (5, 12, 19, 26)]
    entries = [
        make_entry(txn_nsu=2),
        *(make_entry(txn_date=day) for day in tuesdays[:3]),
    ]
    dim_date_rows = [(day, "Tuesday", 3, 2024) for day in tuesdays if day.day != 19]
    assert report(fees.mdr_by_calendar, entries, dim_date=dim_date_rows) == [
        (2024, 3, "Tuesday", 2, 3, 300, 6, 2.0, 150.0)
    ]


def test_ticket_band_lower_bound_is_inclusive(report):
    amounts = [Decimal(text) for text in ("-5", "0", "0.01", "19.99", "20", "1000")]
    entries = [make_entry(gross_amt=gross, net_amt=gross - 1) for gross in amounts]
    assert report(fees.mdr_by_ticket_band, entries) == [
        (CREDIT, 0, 2, 20, 2, 10.0),
        (CREDIT, 20, 1, 20, 1, 5.0),
        (CREDIT, 1000, 1, 1000, 1, 0.1),
    ]


def test_computes_shares_by_product_and_family(report):
    entries = [
        make_entry(net_amt=95),
        make_entry(net_amt=95, store_id="S2"),
        make_entry(product=DEBIT),
    ]
    entries += [make_entry(product=OTHER), make_entry(product="débito", net_amt=99)]
    assert report(fees.mdr_share_by_product, entries) == [
        (DEBIT, "debit", 2, 20.0, 20.0, 25.0),
        (OTHER, "other", 2, 20.0, 30.0, 25.0),
        (CREDIT, "credit", 5, 50.0, 50.0, 25.0),
        ("débito", "other", 1, 10.0, 30.0, 25.0),
    ]


def test_shares_are_null_when_totals_are_zero(report):
    entries = [make_entry(gross_amt=0, net_amt=0)]
    assert report(fees.mdr_share_by_product, entries) == [
        (CREDIT, "credit", 0, None, None, None)
    ]


def test_ranking_breaks_ties_by_name_and_excludes_zero_volume_products(report):
    entries = [
        make_entry(),
        make_entry(product=OTHER, gross_amt=300, net_amt=294),
        make_entry(product="débito"),
    ]
    entries += [
        make_entry(product=DEBIT, net_amt=97),
        make_entry(product="Zero", gross_amt=0, net_amt=-9),
    ]
    assert report(fees.top_products_by_mdr, entries) == [
        (1, DEBIT, 100, 3, 3.0),
        (2, OTHER, 300, 6, 2.0),
        (3, CREDIT, 100, 2, 2.0),
    ]


def test_prior_period_values_are_null_when_month_is_missing(report):
    months = [date(2023, 3, 1), date(2023, 12, 1), date(2024, 1, 1), MARCH]
    entries = [
        make_entry(txn_date=month, net_amt=99 - n) for n, month in enumerate(months)
    ]
    assert [
        row[1:2] + row[4:] for row in report(fees.mdr_monthly_evolution, entries)
    ] == [
        (months[0], 1, 1.0, None, None, None, 1),
        (months[1], 2, 2.0, None, None, None, 3),
        (months[2], 3, 3.0, 2.0, None, 1, 3),
        (months[3], 4, 4.0, None, 1.0, None, 7),
    ]


def test_rollup_computes_subtotal_rates_from_summed_amounts(report):
    entries = [
        make_entry(),
        make_entry(installment_total=3, gross_amt=300, net_amt=282),
        make_entry(product="?"),
    ]
    assert report(fees.mdr_rollup, entries) == [
        (0, None, None, None, 2, 400, 20, 5.0),
        (1, MARCH, None, None, 2, 400, 20, 5.0),
        (2, MARCH, CREDIT, None, 2, 400, 20, 5.0),
        (3, MARCH, CREDIT, "a_vista", 1, 100, 2, 2.0),
        (3, MARCH, CREDIT, "parcelado", 1, 300, 18, 6.0),
    ]


def test_all_in_cost_counts_latest_early_fee_once_per_installment(report):
    early_settlements = [(1, 9), (1, 1), (2, 2)]
    entries = [
        make_entry(
            entry_type=EARLY_SETTLEMENT,
            installment_no=installment_no,
            prepay_fee_amt=fee,
        )
        for installment_no, fee in early_settlements
    ]
    entries.append(
        make_entry(
            net_amt=94, interchange_fee_amt=3, admin_fee_amt=2, prepay_fee_amt=50
        )
    )
    assert report(fees.all_in_cost_breakdown, entries) == [
        (MARCH, CREDIT, 100, 6, 3, 2, 1, 3, 9.0)
    ]


def test_compares_proposed_rate_with_break_even_rate(report):
    entries = [make_entry(), make_settlement(), make_entry(product=OTHER, net_amt=95)]
    assert report(pricing.rate_card_sensitivity, entries) == [
        (OTHER, "a_vista", 100, None, 5.0, 0, Decimal("0.01")),
        (
            CREDIT,
            "a_vista",
            100,
            Decimal("1.74"),
            2.0,
            Decimal("-0.26"),
            Decimal("0.01"),
        ),
    ]


def test_selects_cheapest_valid_scenario_per_store_and_breaks_ties_by_name(report):
    scenarios = [("b", CREDIT, "a_vista", "2.5001"), ("c", CREDIT, "a_vista", 3)]
    scenarios += [
        ("c", DEBIT, "a_vista", 1),
        *[("a_repeats", CREDIT, "a_vista", 0)] * 2,
    ]
    entries = [
        make_entry(),
        make_entry(store_id="S2", product=DEBIT),
        make_entry(store_id="S3", product=OTHER),
    ]
    assert report(
        pricing.best_scenario_per_store, entries, rate_scenarios=scenarios
    ) == [
        ("S1", "b", 2, Decimal("2.5001"), Decimal("-0.5001")),
        ("S2", "c", 2, 1, 1),
        ("S3", "b", 2, 2, 0),
    ]


def test_fit_fee_schedule_requires_ten_sales_and_two_distinct_amounts(report):
    def generate_sales(store_id, amounts):
        for nsu, gross in enumerate(amounts):
            net = gross * Decimal("0.97") - Decimal("0.5")
            yield make_entry(
                store_id=store_id, txn_nsu=nsu, gross_amt=gross, net_amt=net
            )

    entries = [
        *generate_sales("S1", range(0, 110, 10)),
        *generate_sales("few", range(10)),
        *generate_sales("flat", [5] * 12),
    ]
    assert report(pricing.fit_fee_schedule, entries) == [
        ("S1", CREDIT, "a_vista", 10, pytest.approx(3.0), pytest.approx(3.5))
    ]
