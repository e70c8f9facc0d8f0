"""K-means (Lloyd's algorithm) initialized from a given cluster assignment.

MLlib initializes randomly and can converge to a poor local optimum. Here no iteration increases the within-cluster sum
of squares, so the result is at least as good as the initial assignment and does not depend on partitioning.
"""

from __future__ import annotations

import json
import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct, when

from dialweave.scratch import checkpoint

# Convergence thresholds for one iteration: the maximum fraction of rows reassigned and the maximum centroid shift.
_CONVERGENCE_FRACTION = 0.01
_CONVERGENCE_SHIFT = 0.05


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids. A centroid's index in ``points`` is its cluster ID."""

    points: Sequence[Sequence[float]]
    settled: bool = True

    def nearest(self) -> Column:
        """Return a struct with the ``cluster`` nearest to the ``point`` array column and its squared ``distance``."""
        centroids_sql = (
            f"from_json('{json.dumps(self.points)}', 'array<array<double>>')"
        )
        distance_sql = "aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x)"
        return expr(
            f"array_min(transform({centroids_sql}, (centre, i) -> struct({distance_sql} AS distance, i AS cluster)))"
        )


def fit_k_means(
    rows: DataFrame,
    dimensions: int,
    initial_cluster: Column,
    num_clusters: int,
    most_iterations: int = 200,
) -> Centroids:
    """Fit up to ``num_clusters`` centroids to the ``point`` column, starting from the ``initial_cluster`` assignment.

    Points are deduplicated and weighted by their count, and the centroids are sorted by coordinate sum. If they do not
    converge within ``most_iterations``, a warning is issued and ``settled`` is False.
    """
    points_df = checkpoint(
        rows.groupBy("point", initial_cluster.alias("cluster")).count()
    )
    weight = col("count")
    mean = array(
        *(
            F.sum(col("point")[axis] * weight) / F.sum(weight)
            for axis in range(dimensions)
        )
    ).alias("mean")
    size = F.sum(weight).alias("size")
    reassigned = F.sum(
        when(col("nearest.cluster") != col("cluster"), weight).otherwise(0)
    ).alias("moved")
    farthest = F.max(struct("nearest.distance", "point")).alias("farthest")

    next_centroids = Centroids(
        [row.mean for row in sorted(points_df.groupBy("cluster").agg(mean).collect())]
    )
    centroids, assigned_df = Centroids([]), points_df
    for _ in range(most_iterations):
        grouped = assigned_df.withColumn("nearest", next_centroids.nearest()).groupBy(
            "nearest.cluster"
        )
        cluster_stats = sorted(grouped.agg(mean, size, reassigned, farthest).collect())
        if _has_converged(centroids, next_centroids, cluster_stats):
            return Centroids(sorted(centroids.points, key=sum))
        centroids = next_centroids
        next_centroids = _update_centroids(cluster_stats, num_clusters)
        assigned_df = points_df.withColumn("cluster", centroids.nearest()["cluster"])
    warnings.warn(
        f"the clusters had not settled after {most_iterations} iterations", stacklevel=2
    )
    return Centroids(sorted(centroids.points, key=sum), settled=False)


def _update_centroids(cluster_stats: Sequence[Row], num_clusters: int) -> Centroids:
    """Return the cluster means as new centroids, reseeding empty clusters with points far from their own centroid."""
    dispersed_clusters = [
        row for row in cluster_stats if math.dist(row.farthest.point, row.mean) > 1e-9
    ]
    outliers = sorted((row.farthest for row in dispersed_clusters), reverse=True)
    return Centroids(
        [
            *(row.mean for row in cluster_stats),
            *(outlier.point for outlier in outliers),
        ][:num_clusters]
    )


def _has_converged(
    centroids: Centroids, next_centroids: Centroids, cluster_stats: Sequence[Row]
) -> bool:
    if len(next_centroids.points) != len(centroids.points):
        return False
    assignments_stable = sum(
        row.moved for row in cluster_stats
    ) <= _CONVERGENCE_FRACTION * sum(row.size for row in cluster_stats)
    return assignments_stable and all(
        shift <= _CONVERGENCE_SHIFT
        for shift in map(math.dist, centroids.points, next_centroids.points)
    )
