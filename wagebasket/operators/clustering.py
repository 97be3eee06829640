"""k-means clustering with no empty clusters and results that do not depend on partitioning.

MLlib's implementation guarantees neither: its initial centroids come from a per-partition sample,
and it may return fewer than k clusters even when there are enough distinct points.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, from_json, lit, pandas_udf

from wagebasket.operators.solvers import squared_distances
from wagebasket.sources.scratch import materialize

CONVERGENCE_THRESHOLD = 0.005
MAX_ITERATIONS = 300

_CENTRES_TYPE = "array<array<double>>"


def k_means(df: DataFrame, vector: str, k: int, seed: int) -> DataFrame:
    """Add a zero-based ``cluster_id`` and the ``distance`` from ``vector`` to its cluster's mean.

    Produces ``k`` clusters, or one per distinct vector if that is fewer. Centroids are initialised
    and updated in full passes that each collect one summary per cluster. Iteration stops when the
    fraction of rows closer to another cluster's mean is at most ``CONVERGENCE_THRESHOLD``.
    """
    rows = materialize(df)
    points = rows.selectExpr(f"{vector} AS point")
    centroids = _starting_centres(points, k, seed)
    if not len(centroids):
        return rows.selectExpr(
            "*", "int(NULL) AS cluster_id", "double(NULL) AS distance"
        )
    centroids, means = _fit_centres(points, centroids)

    @pandas_udf("cluster_id int, distance double")
    def assign_clusters(vectors: pd.Series) -> pd.DataFrame:
        matrix = np.stack(vectors)
        labels = squared_distances(matrix, centroids).argmin(axis=1)
        distance = np.linalg.norm(matrix - means[labels], axis=1)
        return pd.DataFrame({"cluster_id": labels, "distance": distance})

    return rows.withColumn("_cluster", assign_clusters(vector)).select(
        *df.columns, "_cluster.*"
    )


def _starting_centres(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Choose the initial centroids with k-means++.

    Points are weighted by squared distance to the nearest centroid so far. Weighted sampling is
    done by dividing each weight by a seeded exponential variate and taking the maximum.
    """
    centroids = []
    while len(centroids) < k:
        squared_distance_sql = "aggregate(zip_with(point, centre, (a, b) -> pow(a - b, 2)), 0D, (s, d) -> s + d)"
        uniform_sql = f"(pmod(xxhash64({seed:d}, {len(centroids)}, point), {2**52}) + 0.5D) / {2**52}"
        (sampled_point,) = (
            points.withColumn(
                "centres", from_json(lit(json.dumps(centroids)), _CENTRES_TYPE)
            )
            .selectExpr(
                "point",
                f"nvl(array_min(transform(centres, centre -> {squared_distance_sql})), 1) odds",
            )
            .where("odds > 0")
            .selectExpr(f"max(struct(odds / -ln({uniform_sql}), point)).point")
            .first()
        )
        if sampled_point is None:
            break
        centroids.append(sampled_point)
    return np.array(centroids)


def _fit_centres(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm; return the centroids for final assignment and the cluster means."""
    prev_centroids = None
    for _ in range(MAX_ITERATIONS):
        clusters = _summarise_clusters(
            points, centroids, centroids if prev_centroids is None else prev_centroids
        )
        n_reassigned = sum(c.moved for c in clusters)
        n_points = sum(c.n for c in clusters)
        if (
            prev_centroids is not None
            and n_reassigned <= CONVERGENCE_THRESHOLD * n_points
        ):
            return prev_centroids, centroids

        prev_centroids = centroids
        centroids = centroids.copy()
        for cluster in clusters:
            centroids[cluster.id] = np.array(cluster.total) / cluster.n
        empty_ids = set(range(len(centroids))) - {cluster.id for cluster in clusters}
        if empty_ids:
            centroids[min(empty_ids)] = max(
                cluster.farthest for cluster in clusters
            ).point
            prev_centroids = None
    raise RuntimeError(f"The clusters did not settle within {MAX_ITERATIONS} passes")


def _summarise_clusters(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> list[Row]:
    """Collect each cluster's size, vector sum, farthest point and newly assigned point count."""

    def summarise_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.stack(batch.point)
            distances = squared_distances(matrix, centroids)
            labels, min_distances = distances.argmin(axis=1), distances.min(axis=1)
            is_reassigned = labels != squared_distances(matrix, prev_centroids).argmin(
                axis=1
            )
            clusters = ((i, np.flatnonzero(labels == i)) for i in np.unique(labels))
            yield pd.DataFrame(
                {
                    "id": cluster_id,
                    "n": len(members),
                    "moved": is_reassigned[members].sum(),
                    "total": matrix[members].sum(axis=0),
                    "gap": min_distances[members].max(),
                    "point": matrix[members[min_distances[members].argmax()]],
                }
                for cluster_id, members in clusters
            )

    schema = "id int, n bigint, moved bigint, total array<double>, gap double, point array<double>"
    sums_sql = ", ".join(f"sum(total[{i}])" for i in range(centroids.shape[1]))
    return (
        points.mapInPandas(summarise_batches, schema)
        .groupBy("id")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(moved) AS moved"),
            expr(f"array({sums_sql}) AS total"),
            expr("max(struct(gap, point)) AS farthest"),
        )
        .collect()
    )
