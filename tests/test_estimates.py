"""Tests that compare sketch estimates and samples with exact results."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from settlebook.operators.estimates import stratified_sample
from settlebook.plans import insights
from settlebook.sources.schemas import ENTRIES
from tests.support.rows import make_entry, make_df, collect_sorted_tuples, write_tables

MONTHS = [date(2024, 1, 1), date(2024, 2, 1)]


@pytest.fixture(scope="module")
def entries():
    """Build entries with more distinct cards and stores than the sketches can count exactly.

    The data is skewed toward one hot store and includes edge-case rows.
    """
    rng, rows = Random(7), []
    for nsu in range(24_000):
        gross = Decimal(int(rng.lognormvariate(8, 1.5))) / 100
        stores = ["hot", f"mid{int(rng.expovariate(0.1))}", *[f"small{nsu}"] * 2]
        rows.append(
            make_entry(
                txn_nsu=nsu,
                store_id=rng.choice(stores),
                txn_date=rng.choice(MONTHS),
                card_no=str(rng.randrange(9_000)),
                installment_total=rng.choice([0, 1, 3]),
                gross_amt=gross,
                net_amt=round(gross * rng.randrange(95, 100) / 100, 2),
            )
        )
    edge_case_fields = {
        "store_id": "",
        "card_no": "",
        "txn_date": MONTHS[0],
        "product": "rare",
    }
    return (
        rows
        + rows[:3_000]
        + [make_entry(**edge_case_fields, gross_amt=amount) for amount in (0, -5, 100)]
    )


@pytest.fixture(scope="module")
def data_dir(entries, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("estimates"), settlement_entries=entries
    )


def test_monthly_and_overall_distinct_card_counts_are_within_tolerance(
    spark, data_dir, entries
):
    distinct_cards = defaultdict(set)
    for row in entries:
        for month in (row["txn_date"], None):
            distinct_cards[row["store_id"], month].add(row["card_no"])
    estimates = insights.approx_distinct_cards(spark, data_dir).collect()
    assert len(estimates) == len(distinct_cards)
    for store_id, month, estimate in estimates:
        assert estimate == pytest.approx(len(distinct_cards[store_id, month]), rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, entries):
    values = defaultdict(list)
    for row in {
        row["entry_id"]: row for row in entries if row["gross_amt"] > 0
    }.values():
        group_key = row["product"], (
            "parcelado" if row["installment_total"] > 1 else "a_vista"
        )
        values[group_key, "gross"].append(float(row["gross_amt"]))
        values[group_key, "rate"].append(
            float(100 - 100 * row["net_amt"] / row["gross_amt"])
        )

    estimates = insights.approx_ticket_quantiles(spark, data_dir).collect()
    assert 2 * len(estimates) == len(values)
    for row in estimates:
        for column in ("gross_p50", "gross_p90", "gross_p99", "rate_p50", "rate_p99"):
            measure, percentile = column.split("_p")
            sorted_values = sorted(values[(row.product, row.installment_kind), measure])
            rank = int(percentile) / 100 * len(sorted_values)
            tolerance = 0.005 * len(sorted_values)
            allowed_range = sorted_values[
                max(math.floor(rank - tolerance) - 1, 0) : math.ceil(rank + tolerance)
                + 1
            ]
            assert row.sales == len(sorted_values)
            assert allowed_range[0] - 1e-6 <= row[column] <= allowed_range[-1] + 1e-6


def test_busiest_stores_include_heavy_hitters_and_exclude_low_volume_stores(
    spark, data_dir, entries
):
    month_counts = Counter(row["txn_date"] for row in entries)
    store_counts = Counter((row["txn_date"], row["store_id"]) for row in entries)
    estimates = insights.approx_busiest_stores(spark, data_dir).collect()
    heavy_hitters = {
        key
        for key, count in store_counts.items()
        if count >= 0.01 * month_counts[key[0]]
    }
    assert len(heavy_hitters) > 10 and heavy_hitters <= {
        (row.txn_month, row.store_id) for row in estimates
    }
    for month, store_id, estimate, month_entries in estimates:
        assert month_entries == month_counts[month]
        assert store_counts[month, store_id] >= 0.0065 * month_entries
        assert abs(estimate - store_counts[month, store_id]) <= 0.001 * month_entries


def test_sample_weights_sum_to_stratum_size(spark, data_dir, entries):
    sales = {row["entry_id"]: row for row in entries}.values()
    stratum_sizes = Counter((row["txn_date"], row["product"]) for row in sales)
    samples_by_stratum = defaultdict(set)
    for row in insights.audit_sample(spark, data_dir).collect():
        samples_by_stratum[row.txn_month, row.product].add(row)
    for stratum, size in stratum_sizes.items():
        assert len(samples_by_stratum[stratum]) == min(size, 20)
        assert sum(row.weight for row in samples_by_stratum[stratum]) == pytest.approx(
            size
        )


def test_sample_is_uniform_and_ignores_row_order_and_duplicates(spark):
    def sample_nsus(rows, seed=0):
        sample_df = stratified_sample(
            make_df(spark, ENTRIES, rows), per_stratum=200, seed=seed
        )
        return [nsu for (nsu,) in collect_sorted_tuples(sample_df, "txn_nsu")]

    sales = [make_entry(txn_nsu=nsu, gross_amt=nsu) for nsu in range(1_000)]
    sample = sample_nsus(sales)
    assert (
        sample
        == sample_nsus(sales[::-1] + sales[:100] * 5)
        != sample_nsus(sales, seed=1)
    )
    assert all(
        30 <= count <= 70 for count in Counter(nsu // 250 for nsu in sample).values()
    )
