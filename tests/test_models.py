"""Tests for forecasting, risk scoring and segmentation on held-out and synthetic data."""

from datetime import date, timedelta
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from settlebook.operators.forecast import daily_fee_forecast
from settlebook.operators.late_risk import predict_late_probabilities
from settlebook.operators.segments import (
    SHARE_COLUMNS,
    compute_payment_mix,
    with_segments,
)
from settlebook.plans import insights, stores
from settlebook.sources.schemas import ENTRIES
from tests.support.crosscheck import data_folder
from tests.support.rows import (
    make_entry,
    make_settlement,
    make_df,
    collect_sorted_tuples,
)

LAST_KNOWN = date(2024, 10, 31)
LAST_FORECAST = date(2024, 12, 28)
FIRST_SCORED = date(2024, 7, 1)
LAST_SCORED = date(2024, 11, 30)


def total_absolute_error(rows, prediction_column):
    return sum(abs(row[prediction_column] - float(row.actual_fee)) for row in rows)


def test_forecast_outperforms_recent_mean_baseline_on_held_out_days(spark):
    rows = insights.forecast_daily_fees(spark, data_folder("sf0.1")).collect()
    assert total_absolute_error(rows, "predicted_fee") < 0.9 * total_absolute_error(
        rows, "baseline_fee"
    )


def test_actual_and_baseline_fees_zero_fill_days_without_sales(spark):
    baseline_start = LAST_KNOWN - timedelta(90)
    days = [
        baseline_start - timedelta(1),
        baseline_start,
        LAST_KNOWN,
        LAST_KNOWN,
        LAST_FORECAST,
    ]
    entries = make_df(spark, ENTRIES, [make_entry(txn_date=day) for day in days])
    forecast = daily_fee_forecast(entries, LAST_KNOWN, LAST_FORECAST)
    assert collect_sorted_tuples(forecast, "actual_fee", "baseline_fee") == [
        (0, 4 / 91)
    ] * 57 + [(2, 4 / 91)]


def test_forecast_learns_weekly_and_yearly_seasonality_without_leakage(spark):
    days = [LAST_FORECAST - timedelta(offset) for offset in range(600)]
    sales = [
        make_entry(txn_date=day, txn_nsu=nsu)
        for day in days
        for nsu in range(
            4 * (3 if day.weekday() == 5 else 1) * (2 if day.month == 12 else 1)
        )
    ]
    sales += [
        make_entry(product="refunds", txn_date=LAST_KNOWN, gross_amt=-100, net_amt=-98)
    ]
    sales += [
        make_entry(txn_date=date(2023, 11, 7), txn_nsu=nsu) for nsu in range(1_500)
    ]
    training_sales = [sale for sale in sales if sale["txn_date"] <= LAST_KNOWN]
    full_forecast, training_only_forecast = (
        daily_fee_forecast(make_df(spark, ENTRIES, rows), LAST_KNOWN, LAST_FORECAST)
        for rows in (
            [*sales, make_entry(product="later", txn_date=LAST_FORECAST)],
            training_sales,
        )
    )
    columns = ["product", "txn_date", "predicted_fee"]
    assert collect_sorted_tuples(full_forecast, *columns) == collect_sorted_tuples(
        training_only_forecast, *columns
    )
    rows = full_forecast.collect()
    assert len(rows) == 2 * 58 and min(row.predicted_fee for row in rows) == 0
    assert total_absolute_error(rows, "predicted_fee") < 0.2 * total_absolute_error(
        rows, "baseline_fee"
    )


def area_under_curve(rows):
    late, on_time = (
        np.sort([row.late_probability for row in rows if row.was_late == label])
        for label in (True, False)
    )
    doubled_ranks = np.searchsorted(on_time, late, "left") + np.searchsorted(
        on_time, late, "right"
    )
    return doubled_ranks.mean() / 2 / len(on_time)


def test_risk_scores_exceed_minimum_auc_on_held_out_receivables(spark):
    rows = insights.late_settlement_risk(spark, data_folder("sf0.1")).collect()
    assert all(0 < row.late_probability < 1 for row in rows)
    assert area_under_curve(rows) > 0.68


def build_paid_settlement(nsu, due_date, days_late, **overrides):
    entry_date = due_date + timedelta(days_late)
    return make_settlement(
        txn_nsu=nsu, due_date=due_date, entry_date=entry_date, **overrides
    )


def test_risk_depends_on_brand_and_store_without_label_leakage(spark):
    rng, training_rows = Random(2), []
    for nsu in range(1_500):
        brand = rng.choice(["Visa", "Elo"])
        store = rng.choice(["slow", "S1", "S2"])
        is_late = rng.random() < 0.05 + 0.3 * (brand == "Elo") + 0.3 * (store == "slow")
        training_rows.append(
            build_paid_settlement(
                nsu, date(2024, 6, 3), int(is_late), brand=brand, store_id=store
            )
        )
    test_rows = [
        build_paid_settlement(1, FIRST_SCORED, 0, txn_date=FIRST_SCORED),
        build_paid_settlement(2, FIRST_SCORED, 9, txn_date=FIRST_SCORED),
        build_paid_settlement(3, FIRST_SCORED, 0, txn_date=FIRST_SCORED, brand="Elo"),
        build_paid_settlement(
            4, FIRST_SCORED, 0, txn_date=FIRST_SCORED, store_id="slow"
        ),
        build_paid_settlement(
            5, LAST_SCORED, 0, store_id="new", brand="", gross_amt=-1
        ),
        build_paid_settlement(6, LAST_SCORED + timedelta(1), 0, store_id="new"),
    ]
    scores = predict_late_probabilities(
        make_df(spark, ENTRIES, training_rows + test_rows), FIRST_SCORED, LAST_SCORED
    )
    risk_by_nsu = dict(collect_sorted_tuples(scores, "txn_nsu", "late_probability"))
    assert list(risk_by_nsu) == [1, 2, 3, 4, 5]
    assert risk_by_nsu[1] == risk_by_nsu[2] < min(risk_by_nsu[3], risk_by_nsu[4]) / 2


def test_late_probability_defaults_to_half_without_training_data(spark):
    entries = make_df(spark, ENTRIES, [build_paid_settlement(1, FIRST_SCORED, 3)])
    scores = predict_late_probabilities(entries, FIRST_SCORED, LAST_SCORED)
    assert collect_sorted_tuples(scores, "was_late", "late_probability") == [
        (True, 0.5)
    ]


def within_cluster_sum_of_squares(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def collect_points_and_labels(segmented):
    rows = np.array(collect_sorted_tuples(segmented, *SHARE_COLUMNS, "segment"))
    return rows[:, :-1], rows[:, -1].astype(int)


def cluster_points(spark, points):
    payment_mix = spark.createDataFrame(
        pa.table(dict(zip(SHARE_COLUMNS, np.array(points, float).T)))
    )
    return collect_points_and_labels(with_segments(payment_mix, count=4))


def test_segment_inertia_matches_brute_force_optimum(spark):
    points, labels = cluster_points(spark, np.random.default_rng(4).random((7, 3)))
    min_inertia = min(
        within_cluster_sum_of_squares(points, np.array(assignment))
        for assignment in product(range(4), repeat=7)
    )
    assert within_cluster_sum_of_squares(points, labels) == pytest.approx(min_inertia)


def test_near_identical_mixes_fill_all_segments_and_identical_mixes_share_one(spark):
    _, labels = cluster_points(
        spark, [(0, 0, 0)] * 9 + [(0, 0, 0.001), (0, 0, 0.002), (1, 1, 1)]
    )
    assert len(set(labels[:9])) == 1 and set(labels) == {0, 1, 2, 3}
    assert set(cluster_points(spark, [(0.5, 0.5, 0.5)] * 3)[1]) == {0}


def test_every_store_is_assigned_to_nearest_centroid(spark):
    points, labels = collect_points_and_labels(
        stores.store_segments(spark, data_folder("sf0.1"))
    )
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(points)), labels] - distances.min(axis=1)
    ).max() < 0.005


def test_payment_mix_deduplicates_sales_and_excludes_stores_below_min_sales(spark):
    sales = [
        make_entry(product="Elo Débito"),
        make_entry(installment_total=2, gross_amt=200),
    ]
    entries = make_df(spark, ENTRIES, [*sales, sales[0], make_entry(store_id="small")])
    assert collect_sorted_tuples(compute_payment_mix(entries, min_sales=2)) == [
        ("S1", 2, 0.5, 0.5, 0.5)
    ]
    assert with_segments(compute_payment_mix(entries, min_sales=9), count=4).isEmpty()
