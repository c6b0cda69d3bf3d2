"""K-means clustering over binary flag columns.

Regardless of row count, ``d`` flags form at most 2^d distinct points. Spark counts the rows per
point, weighted k-means runs on the driver, and each row looks up its cluster in an array literal.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.errors import ModelError

MAX_FLAGS = 12
_N_RESTARTS = 50


class ClusteringResult(NamedTuple):
    """The rows with ``cluster_no`` and ``squared_distance``, and one centroid row per cluster."""

    rows: DataFrame
    means: DataFrame


def cluster_flags(
    df: DataFrame, flags: Sequence[str], k: int, seed: int = 0
) -> ClusteringResult:
    """Group the rows whose flags are all 0 or 1 into ``k`` clusters, numbered by descending size.

    Clusters are never empty, so fewer are returned if there are fewer than ``k`` distinct points.
    """
    if len(flags) > MAX_FLAGS:
        raise ModelError(
            f"at most {MAX_FLAGS} flags can be clustered; use MLlib's KMeans for more"
        )
    valid_df = df.filter(" AND ".join(f"{flag} IN (0, 1)" for flag in flags))
    bitmask_sql = " + ".join(f"{1 << bit} * {flag}" for bit, flag in enumerate(flags))
    counts = sorted(
        valid_df.selectExpr(f"{bitmask_sql} AS pattern")
        .groupBy("pattern")
        .count()
        .collect()
    )
    bitmasks, weights = np.array(counts, dtype=np.int64).reshape(-1, 2).T
    points = (bitmasks[:, None] >> np.arange(len(flags)) & 1).astype(float)

    labels = _best_assignment(points, weights, k, np.random.default_rng(seed))
    sizes, centroids = _compute_centroids(points, weights, labels)
    distances = ((points - centroids[labels]) ** 2).sum(axis=1)

    def build_lookup_sql(values: np.ndarray, type_suffix: str) -> str:
        lookup = np.zeros(1 << len(flags), values.dtype)
        lookup[bitmasks] = values
        return f"array({', '.join(f'{value!r}{type_suffix}' for value in lookup.tolist())})[{bitmask_sql}]"

    cluster_columns = {
        "cluster_no": np.arange(len(sizes), dtype=np.int32),
        "n_rows": sizes,
    }
    return ClusteringResult(
        valid_df.selectExpr(
            "*",
            f"{build_lookup_sql(labels, '')} AS cluster_no",
            f"{build_lookup_sql(distances, 'D')} AS squared_distance",
        ),
        df.sparkSession.createDataFrame(
            pa.table({**cluster_columns, **dict(zip(flags, centroids.T))})
        ),
    )


def _best_assignment(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    if len(points) <= k:
        best_labels = np.arange(len(points))
    else:
        initial_centroids = (
            _init_centroids(points, weights, k, rng) for _ in range(_N_RESTARTS)
        )
        trials = (
            _run_lloyd(points, weights, centroids) for centroids in initial_centroids
        )
        best_labels = min(trials, key=lambda trial: trial[0])[1]
    size_order = np.argsort(
        -_compute_centroids(points, weights, best_labels)[0], kind="stable"
    )
    return np.argsort(size_order)[best_labels]


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose distinct initial centroids using k-means++."""
    centroid_indexes = []
    min_distances = np.ones(len(points))
    for _ in range(k):
        centroid_indexes.append(
            rng.choice(
                len(points), p=weights * min_distances / (weights @ min_distances)
            )
        )
        min_distances = _squared_distances(points, points[centroid_indexes]).min(axis=1)
    return points[centroid_indexes]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm until the cost stops decreasing, and return the cost and labels.

    An empty cluster is reinitialized at the point with the highest weighted cost.
    """
    k, cost = len(centroids), np.inf
    while True:
        distances = _squared_distances(points, centroids)
        labels = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        if (empty_clusters := np.setdiff1d(np.arange(k), labels)).size:
            centroids[empty_clusters[0]] = points[(weights * min_distances).argmax()]
        elif weights @ min_distances >= cost:
            return cost, labels
        else:
            cost = weights @ min_distances
            centroids = _compute_centroids(points, weights, labels)[1]


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and centroid of each cluster."""
    member_weights = (labels == np.unique(labels)[:, None]) * weights
    sizes = member_weights.sum(axis=1)
    return sizes, member_weights @ points / sizes[:, None]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)
