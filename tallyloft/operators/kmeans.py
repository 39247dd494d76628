"""Low-dimensional k-means that needs few passes over the data.

A single initialization often converges to a poor local optimum, and on a large table each iteration
of each restart is a full scan. Spark therefore first aggregates the rows into a coarse, fixed-size
grid. Multiple initializations run on that grid, and only the best is refined on the full data.
Results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_GRID_CELLS = 32_768
NUM_INITIALIZATIONS = 20
MOST_ITERATIONS = 1_000
# Refinement stops once at most this fraction of rows is closer to another cluster's centroid.
CONVERGENCE_THRESHOLD = 0.002

Centres = list[list[float]]


def with_clusters(
    rows: DataFrame, features: Sequence[Column], k: int, name: str
) -> DataFrame:
    """Add column ``name`` with each row's cluster ID, based on its non-null ``features``.

    Clusters are numbered from 0 in order of the first feature. There are fewer than ``k`` only if
    there are fewer distinct points. ``rows`` is scanned several times, so it should be materialized.
    Raises ``ArithmeticError`` if clustering does not converge within ``MOST_ITERATIONS`` scans.
    """
    feature_exprs = {
        f"_x{index}": value.cast("double") for index, value in enumerate(features)
    }
    features_df = rows.withColumns(feature_exprs)
    points = features_df.select(*feature_exprs)
    cells = _grid_summary(points)
    if not len(cells):
        return rows.withColumn(name, F.lit(0))
    fits = (
        _fit_weighted_kmeans(cells[:, 1:], cells[:, 0], k, seed)
        for seed in range(NUM_INITIALIZATIONS)
    )
    _, centres = min(fits)

    prev_centres = None
    for _ in range(MOST_ITERATIONS):
        clusters = _assign_clusters(points, centres, prev_centres or centres)
        reassigned_fraction = sum(c.moved for c in clusters) / sum(
            c.size for c in clusters
        )
        max_distance, farthest_point = max(c.farthest for c in clusters)
        can_add_centre = len(clusters) < k and max_distance > 1e-18
        if (
            prev_centres
            and not can_add_centre
            and len(prev_centres) == len(clusters)
            and reassigned_fraction <= CONVERGENCE_THRESHOLD
        ):
            break
        prev_centres = centres
        centres = sorted(
            [c.mean for c in clusters] + ([farthest_point] if can_add_centre else [])
        )
    else:
        raise ArithmeticError(
            f"the clusters did not settle in {MOST_ITERATIONS} passes"
        )
    return features_df.withColumn(
        name, _nearest_centre(points.columns, prev_centres)["cluster"]
    ).drop(*feature_exprs)


def _nearest_centre(feature_cols: Sequence[str], centres: Centres) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and ``cluster`` index."""
    candidates = []
    for cluster_id, centre in enumerate(centres):
        distance = " + ".join(
            f"pow({col} - {mean!r}D, 2)" for col, mean in zip(feature_cols, centre)
        )
        candidates.append(
            F.expr(f"struct({distance} AS distance, {cluster_id} AS cluster)")
        )
    return F.least(*candidates) if len(candidates) > 1 else candidates[0]


def _assign_clusters(
    points: DataFrame, centres: Centres, prev_centres: Centres
) -> list[Row]:
    """Return each non-empty cluster's size, mean, farthest point and newly assigned row count."""
    feature_cols = points.columns
    is_reassigned = (
        F.col("nearest.cluster")
        != _nearest_centre(feature_cols, prev_centres)["cluster"]
    )
    return (
        points.withColumn("nearest", _nearest_centre(feature_cols, centres))
        .groupBy("nearest.cluster")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, feature_cols)).alias("mean"),
            F.max(F.struct("nearest.distance", F.array(*feature_cols))).alias(
                "farthest"
            ),
            F.count_if(is_reassigned).alias("moved"),
        )
        .collect()
    )


def _grid_summary(points: DataFrame) -> np.ndarray:
    """Return the row count and mean of each non-empty grid cell (at most ``MAX_GRID_CELLS``)."""
    num_buckets = int(MAX_GRID_CELLS ** (1 / len(points.columns)))
    bounds = points.agg(
        *(F.array(F.min(col), F.max(col)) for col in points.columns)
    ).first()
    bucket_exprs = [
        F.least(
            F.width_bucket(col, F.lit(low), F.lit(high), num_buckets),
            F.lit(num_buckets),
        )
        for col, (low, high) in zip(points.columns, bounds)
    ]
    cell_stats = points.groupBy(*bucket_exprs).agg(
        F.count("*"), *map(F.avg, points.columns)
    )
    return np.array([row[len(bucket_exprs) :] for row in sorted(cell_stats.collect())])


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, Centres]:
    """Run weighted k-means from one k-means++ initialization; return its cost and sorted centres."""

    def squared_distances(centres: Sequence[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)

    rng, centres, sampling_weights = np.random.default_rng(seed), [], weights
    while len(centres) < k and sampling_weights.any():
        centres.append(rng.choice(points, p=sampling_weights / sampling_weights.sum()))
        sampling_weights = weights * squared_distances(centres).min(axis=1)

    labels = None
    for _ in range(MOST_ITERATIONS):
        prev_labels, labels = labels, squared_distances(centres).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        centres = [
            np.average(points, 0, weights * (labels == label))
            for label in np.unique(labels)
        ]
    return weights @ squared_distances(centres).min(axis=1), sorted(
        centre.tolist() for centre in centres
    )
