"""Tests for fee and volume anomaly detection, using injected anomalies and exact medians."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from settlebook.plans import insights
from tests.support.crosscheck import data_folder
from tests.support.rows import make_entry, collect_sorted_tuples, write_tables

DEAR_SALE, CLOSED_DAY, BUSY_DAY, RICH_DAY = (
    date(2024, 2, day) for day in (5, 14, 20, 27)
)
BASELINE_DAY = date(2024, 3, 5)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rng = Random(6)
    sales = [make_entry(store_id="tiny", net_amt=1), make_entry(store_id="fair")]
    sales += [
        make_entry(gross_amt=0, net_amt=0),
        make_entry(store_id="refunds", gross_amt=-50, net_amt=-49),
    ]
    sales.append(make_entry(txn_date=RICH_DAY, gross_amt=100_000, net_amt=98_000))
    for day in (date(2024, 1, 1) + timedelta(offset) for offset in range(180)):
        for nsu in range({CLOSED_DAY: 0, BUSY_DAY: 90}.get(day, rng.randint(18, 22))):
            rate_bps = 200 + 300 * ((day, nsu) == (DEAR_SALE, 0))
            gross = Decimal(rng.randrange(50, 500))
            net = round(gross - gross * rate_bps / 10_000, 2)
            sales.append(
                make_entry(txn_date=day, txn_nsu=nsu, gross_amt=gross, net_amt=net)
            )
    return write_tables(tmp_path_factory.mktemp("planted"), settlement_entries=sales)


def test_flags_injected_fee_and_volume_anomalies_including_single_sale_store(
    spark, planted_dir
):
    alerts_df = insights.unusual_fee_alerts(spark, planted_dir)
    assert collect_sorted_tuples(
        alerts_df.where("fee_alert"), "store_id", "txn_date"
    ) == [
        ("S1", DEAR_SALE),
        ("tiny", BASELINE_DAY),
    ]
    assert set(collect_sorted_tuples(alerts_df.where("day_alert"), "txn_date")) == {
        (BUSY_DAY,),
        (RICH_DAY,),
    }
    assert collect_sorted_tuples(
        alerts_df.where("store_id != 'S1'"), "store_id", "expected_fee"
    ) == [
        ("fair", 2.0),
        ("refunds", -1.0),
        ("tiny", 2.0),
    ]


def test_detects_outage_and_sales_spike(spark, planted_dir):
    unusual_days_df = insights.unusual_trading_days(spark, planted_dir)
    assert collect_sorted_tuples(unusual_days_df, "txn_date", "sales") == [
        (CLOSED_DAY, 0),
        (BUSY_DAY, 90),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_flags_large_deviations_from_exact_medians_but_not_small_ones(spark, scale):
    sales = insights.unusual_fee_alerts(spark, data_folder(scale)).toPandas()
    assert sales.notna().all(axis=None)
    assert np.isfinite(sales[["expected_fee", "expected_day_gross"]]).all(axis=None)
    sales = sales.astype({"gross_amt": float, "fee": float, "day_gross": float})

    large_sales = sales[sales.gross_amt >= 20]
    rate = 100 * large_sales.fee / large_sales.gross_amt
    peer_rates = rate.groupby(
        [large_sales["product"], large_sales.installment_total > 1]
    )
    markup = rate - peer_rates.transform("median")
    deviation = (
        markup - markup.groupby(large_sales.store_id).transform("median")
    ).abs()
    is_outlier = (deviation > 0.3) | (markup > 5)
    assert (
        large_sales.fee_alert[is_outlier].all()
        and not large_sales.fee_alert[~is_outlier & (deviation < 0.1)].any()
    )

    store_days = sales.drop_duplicates(["store_id", "txn_date"])
    median_gross = store_days.groupby("store_id").day_gross.transform("median")
    ratio = (store_days.day_gross / median_gross).where(median_gross > 0)
    assert (
        store_days.day_alert[ratio > 20].all()
        and not store_days.day_alert[ratio.between(0.5, 2)].any()
    )
