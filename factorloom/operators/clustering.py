"""Deterministic k-means for low-dimensional points with bounded coordinates.

Unlike with sampled initialization, the result does not depend on row order or partitioning. One
pass builds a histogram on a coarse, fixed-size grid. Several initializations are fitted to that
histogram, and the best is refined on the full data, which then takes only a few passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_INITS = 8
_MAX_CELLS = 200_000
_MAX_ITERATIONS = 200
# Refinement has converged once at most this fraction of the points would change cluster.
_CONVERGENCE_TOLERANCE = 0.01
# Squared distances up to this value are floating-point error from averaging identical points.
_SAME_POINT_TOLERANCE = 1e-22


def k_means(
    points: DataFrame, coordinates: Sequence[str], k: int, low: float, high: float
) -> DataFrame:
    """Add ``cluster_no`` (1-based, largest first) and ``squared_distance`` to the cluster mean.

    Coordinates must lie between ``low`` and ``high``; ``points`` should be materialized. There are
    ``k`` non-empty clusters unless fewer distinct points exist, and they fit at least as well as
    ``k`` equal-width bins of the first coordinate.
    """
    if k ** len(coordinates) > _MAX_CELLS:
        raise ValueError(
            f"{k} bands in {len(coordinates)} coordinates exceed {_MAX_CELLS} cells"
        )
    point = F.array(*coordinates)
    centres = _init_centres(points, coordinates, k, low, high)
    centres, means, sizes = _refine_centres(points, coordinates, centres)
    cluster_numbers = np.argsort(np.argsort(-sizes, kind="stable")) + 1
    return points.withColumn("_cluster", _nearest_centre(point, centres)).select(
        *points.columns,
        F.lit(cluster_numbers.tolist())[F.col("_cluster")].alias("cluster_no"),
        _squared_distance(point, _matrix_literal(means)[F.col("_cluster")]).alias(
            "squared_distance"
        ),
    )


def _init_centres(
    points: DataFrame, coordinates: Sequence[str], k: int, low: float, high: float
) -> np.ndarray:
    bins = [F.width_bucket(name, F.lit(low), F.lit(high), k) for name in coordinates]
    histogram = points.groupBy(*bins).agg(
        F.count("*"), *(F.avg(name) for name in coordinates)
    )
    cells = np.array(sorted(map(tuple, histogram.collect())), dtype=float)
    n_dims = len(coordinates)
    if not cells.size:
        return np.zeros((k, n_dims))
    weights = cells[:, n_dims]
    cell_means = cells[:, n_dims + 1 :]

    rng = np.random.default_rng(0)
    bin_labels = np.clip(cells[:, 0].astype(int) - 1, 0, k - 1)
    init_labels = [
        bin_labels,
        *(rng.integers(k, size=len(cells)) for _ in range(_NUM_INITS - 1)),
    ]
    fits = [_fit_histogram(cell_means, weights, labels, k) for labels in init_labels]
    return min(fits, key=lambda fit: fit[0])[1]


def _fit_histogram(
    cell_means: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's algorithm; return the mean cost (up to a constant) and the centres."""
    for _ in range(_MAX_ITERATIONS):
        membership = (labels == np.arange(k)[:, None]) * weights
        centres = (
            membership
            @ cell_means
            / np.maximum(membership.sum(axis=1, keepdims=True), 1)
        )
        distances = (centres**2).sum(axis=1) - 2 * cell_means @ centres.T
        prev_labels = labels
        labels = distances.argmin(axis=1)
        if (labels == prev_labels).all():
            break
    return np.average(distances.min(axis=1), weights=weights).round(12), centres


def _refine_centres(
    points: DataFrame, coordinates: Sequence[str], centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points; return assignment centres, cluster means and sizes."""
    point = F.array(*coordinates)
    prev_centres = centres
    sizes = np.zeros(len(centres))
    reseeded = True
    for _ in range(_MAX_ITERATIONS):
        assigned = points.withColumn("cluster", _nearest_centre(point, centres))
        distance = _squared_distance(point, _matrix_literal(centres)[F.col("cluster")])
        cluster_stats = (
            assigned.groupBy("cluster")
            .agg(
                F.count("*").alias("size"),
                F.count_if(
                    F.col("cluster") != _nearest_centre(point, prev_centres)
                ).alias("moved"),
                F.array(*(F.avg(name) for name in coordinates)).alias("mean"),
                F.max(distance).alias("radius"),
            )
            .collect()
        )
        if (
            not reseeded
            and sum(row.moved for row in cluster_stats)
            <= _CONVERGENCE_TOLERANCE * sizes.sum()
        ):
            return prev_centres, centres, sizes

        prev_centres, centres, sizes = centres, centres.copy(), np.zeros(len(centres))
        for row in cluster_stats:
            centres[row.cluster], sizes[row.cluster] = row.mean, row.size
        reseeded = not sizes.all() and any(
            row.radius > _SAME_POINT_TOLERANCE for row in cluster_stats
        )
        if reseeded:
            farthest = assigned.orderBy(distance.desc(), point).select(point).first()
            centres[sizes.argmin()] = farthest[0]
    raise RuntimeError("the clusters did not settle")


def _matrix_literal(matrix: np.ndarray) -> Column:
    return F.lit(matrix.tolist())


def _squared_distance(a: Column, b: Column) -> Column:
    diffs = F.zip_with(a, b, lambda x, y: x - y)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_centre(point: Column, centres: np.ndarray) -> Column:
    """Return the index of the nearest centre, breaking ties by lowest index."""

    def distance_with_index(centre: Column, i: Column) -> Column:
        return F.struct(_squared_distance(point, centre), i.alias("i"))

    return F.array_min(F.transform(_matrix_literal(centres), distance_with_index))["i"]
