"""K-means clustering with outlier-robust initialization.

With outliers in the data, a few random initializations can all converge far from the optimum, and Spark ML's k-means
does not accept custom initial centroids. This module tries many initializations on a coarse histogram, then refines
the best one on the full dataset.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from txnmart.scratch import materialize

logger = logging.getLogger(__name__)

# Histogram cells are a third of a standard deviation wide near the mean and widen so quickly further out that even a
# trillion rows occupy at most 21 cells per feature.
CELLS_PER_STDDEV = 3
NUM_INITIALIZATIONS = 100
MAX_ITERATIONS = 30
# Stop when an iteration reduces the sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 0.001


def assign_clusters(
    rows: DataFrame, features: Sequence[Column], k: int, seed: int, output_column: str
) -> DataFrame:
    """Add a zero-based cluster id, computed from two or three non-null ``features`` standardized to unit variance.

    All ``k`` clusters are used if there are at least that many distinct points. Each iteration runs one aggregation.
    """
    rows = materialize(rows)
    feature_stats = rows.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return rows.withColumn(output_column, lit(0))
    mean_point = array(*map(avg, scaled_features)).alias("mean")

    cell = (
        F.round(asinh(asinh(feature)) * CELLS_PER_STDDEV) for feature in scaled_features
    )
    histogram = sorted(
        rows.groupBy(*cell).agg(mean_point, count("*").alias("rows")).collect()
    )
    centroids = _init_centroids(
        np.array([row.mean for row in histogram]),
        np.array([row.rows for row in histogram]),
        k,
        seed,
    )

    distance = col("_nearest.distance")
    farthest_in_cluster = F.max(
        struct(distance, array(*scaled_features).alias("point"))
    ).alias("outermost")
    previous_cost = np.inf
    for _ in range(MAX_ITERATIONS):
        assigned = rows.withColumn(
            "_nearest", _nearest_centroid(scaled_features, centroids)
        )
        clusters = assigned.groupBy("_nearest.number").agg(
            mean_point, farthest_in_cluster, F.sum(distance).alias("cost")
        )
        clusters = sorted(clusters.collect())
        centroids = [row.mean for row in clusters]
        cost = sum(row.cost for row in clusters)
        farthest = max(row.outermost for row in clusters)
        if cost >= previous_cost * (1 - CONVERGENCE_TOLERANCE):
            break
        if len(centroids) < k:
            centroids.append(farthest.point)
        previous_cost = cost
    else:
        logger.warning("K-means has not converged after %d passes", MAX_ITERATIONS)
    return assigned.select(*rows.columns, col("_nearest.number").alias(output_column))


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's index, ``number``."""
    distances = (
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    )
    candidates = (
        struct(distance.alias("distance"), lit(index).alias("number"))
        for index, distance in enumerate(distances)
    )
    return array_min(array(*candidates))


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from repeated weighted k-means++ runs on the histogram.

    Fewer than ``k`` centroids are returned if the histogram has fewer than ``k`` cells.
    """
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < min(k, len(cells)):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            membership = (labels == np.unique(labels)[:, None]) * weights
            previous_centroids = centroids
            centroids = membership @ cells / membership.sum(axis=1, keepdims=True)
            if np.array_equal(previous_centroids, centroids):
                break
        return centroids

    candidates = (run_kmeans() for _ in range(NUM_INITIALIZATIONS))
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    ).tolist()
