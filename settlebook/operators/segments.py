"""Segment stores by payment mix using k-means clustering.

K-means is sensitive to initialization, so multiple restarts are run on a fixed-size grid of
store counts. Only the best result is then run to convergence on all stores.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    floor,
    lit,
    struct,
)

from settlebook.functions.terms import has_installments, is_debit
from settlebook.operators.sales import deduplicate_sales
from settlebook.sources.scratch import materialize

LARGE_SALE_THRESHOLD = 200
SHARE_COLUMNS = ["debit_share", "installment_share", "large_share"]

# Steps per grid axis. This caps the grid at 33 ^ 3 cells regardless of the number of stores.
_GRID_STEPS = 32
_KMEANS_RESTARTS = 40
# Convergence threshold for centroid shift. Each iteration lowers the error, ensuring convergence.
_TOLERANCE = 1e-3


def compute_payment_mix(entries: DataFrame, min_sales: int) -> DataFrame:
    """Compute debit, installment and large-sale shares per store with at least `min_sales` sales."""
    conditions = [
        is_debit(),
        has_installments(),
        col("gross_amt") >= LARGE_SALE_THRESHOLD,
    ]
    shares = (
        (count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    )
    return (
        deduplicate_sales(entries)
        .groupBy("store_id")
        .agg(F.count("*").alias("sales"), *shares)
        .where(col("sales") >= min_sales)
    )


def with_segments(payment_mix: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Add a `segment` label from 0 to `count` - 1. All are used given enough distinct mixes."""
    payment_mix = materialize(payment_mix)
    cells = _aggregate_to_grid(payment_mix)
    if not len(cells):
        return payment_mix.withColumn("segment", lit(0))
    rng = np.random.default_rng(seed)
    fits = (
        _fit_weighted_kmeans(cells[:, 1:], cells[:, 0], count, rng)
        for _ in range(_KMEANS_RESTARTS)
    )
    _, centroids = min(fits, key=lambda fit: fit[0])

    while True:
        new_centroids = _update_centroids(payment_mix, centroids, count)
        if (
            new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max() < _TOLERANCE
        ):
            break
        centroids = new_centroids
    return payment_mix.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _aggregate_to_grid(payment_mix: DataFrame) -> np.ndarray:
    """Bin shares over their range and return each non-empty cell's store count and mean shares."""
    ranges = payment_mix.select(
        *(array(F.min(name), F.max(name)) for name in SHARE_COLUMNS)
    ).first()
    if ranges[0][0] is None:
        return np.empty((0, 1 + len(SHARE_COLUMNS)))
    bin_cols = [
        floor((col(name) - low) * (_GRID_STEPS / (high - low or 1)))
        for name, (low, high) in zip(SHARE_COLUMNS, ranges)
    ]
    cells = (
        payment_mix.groupBy(*bin_cols)
        .agg(F.count("*"), *map(avg, SHARE_COLUMNS))
        .collect()
    )
    return np.array([cell[len(bin_cols) :] for cell in sorted(cells)])


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Fit weighted k-means from one k-means++ initialization. Return (squared error, centroids)."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    while len(centroids) < count and sampling_weights.any():
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    while True:
        membership = (
            np.eye(len(centroids))[squared_distances(centroids).argmin(axis=1)].T
            * weights
        )
        membership = membership[membership.any(axis=1)]
        previous_centroids, centroids = centroids, membership @ points / membership.sum(
            axis=1, keepdims=True
        )
        if previous_centroids.shape == centroids.shape and np.allclose(
            previous_centroids, centroids
        ):
            break
    return weights @ squared_distances(centroids).min(axis=1), np.array(
        sorted(centroids.tolist())
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct with the squared distance to the nearest centroid and its segment index."""
    candidates = []
    for segment, centroid in enumerate(centroids.tolist()):
        distance = sum(
            (col(name) - coord) ** 2 for name, coord in zip(SHARE_COLUMNS, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(segment).alias("segment"))
        )
    return array_min(array(*candidates))


def _update_centroids(
    payment_mix: DataFrame, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Run one k-means iteration on all stores, reseeding an empty segment at the farthest point."""
    point = array(*SHARE_COLUMNS)
    segments = (
        payment_mix.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.segment")
        .agg(
            array(*map(avg, SHARE_COLUMNS)).alias("mean"),
            F.max(struct("nearest.distance", point.alias("point"))).alias("farthest"),
            (F.min(point) < F.max(point)).alias("is_mixed"),
        )
        .collect()
    )
    new_centroids = [segment.mean for segment in sorted(segments)]
    outliers = [segment.farthest for segment in segments if segment.is_mixed]
    if len(new_centroids) < count and outliers:
        new_centroids.append(max(outliers).point)
    return np.array(new_centroids)
