"""Fit the similarity score's weight vector, which weights a common neighbor of two numbers by its degree.

Each pair of non-hub contacts of a number (the *centre*) counts as one trial for the centre's degree. The trial is
a success if the pair has a call in the latest month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    map_from_entries,
    map_keys,
    struct,
)

from dialweave.operators.graph.adjacency import compute_degrees, symmetrize_edges
from dialweave.operators.lookup import LookupTable
from dialweave.plans.calls import PeriodSplit, build_contact_edges
from dialweave.scratch import checkpoint
from dialweave.settings import SIZE_LIMIT
from dialweave.sinks.folders import write_text

MAX_WEIGHTED_DEGREE = 40


def fit_weights(
    calls: PeriodSplit, limit: int = SIZE_LIMIT, max_degree: int = MAX_WEIGHTED_DEGREE
) -> DataFrame:
    """Compute ``trials``, ``successes`` and ``weight`` (the inverse smoothed success rate) for each degree ``idx``."""
    degree_maps = checkpoint(
        _build_contact_degree_maps(
            checkpoint(build_contact_edges(calls.history)), limit, max_degree
        )
    )
    all_degrees = degree_maps.sparkSession.range(max_degree + 1, numPartitions=1).toDF(
        "idx"
    )
    return (
        all_degrees.join(_count_trials(degree_maps), "idx", "left")
        .join(
            _count_successes(degree_maps, build_contact_edges(calls.recent)),
            "idx",
            "left",
        )
        .fillna(0)
        .withColumn("weight", (col("trials") + 2) / (col("successes") + 1))
    )


def write_weights(weights: DataFrame, path: str) -> None:
    """Write one weight per line in ``idx`` order, as expected by the scoring jobs."""
    write_text(
        weights.repartition(1).sortWithinPartitions("idx").select("weight"), path
    )


def _build_contact_degree_maps(
    edges: DataFrame, limit: int, max_degree: int
) -> DataFrame:
    """Build ``centres``, a contact-to-degree map for each non-hub ``node``, covering degrees up to ``max_degree``."""
    degree_lookup = LookupTable(
        compute_degrees(edges).filter(col("degree") <= max(limit, max_degree)), "node"
    )
    return (
        degree_lookup.attach_each(
            symmetrize_edges(edges), {"node": "", "neighbor": "_of_centre"}
        )
        .filter((col("degree") <= limit) & (col("degree_of_centre") <= max_degree))
        .repartition("node")
        .groupBy("node")
        .agg(
            map_from_entries(
                collect_list(struct("neighbor", "degree_of_centre"))
            ).alias("centres")
        )
    )


def _count_trials(degree_maps: DataFrame) -> DataFrame:
    """Count trials per degree from each centre's non-hub contact count, without enumerating the pairs."""
    contact_counts = (
        degree_maps.select(explode("centres").alias("centre", "idx"))
        .groupBy("centre", "idx")
        .count()
    )
    return contact_counts.groupBy("idx").agg(
        F.sum(expr("count * (count - 1) div 2")).alias("trials")
    )


def _count_successes(degree_maps: DataFrame, recent_edges: DataFrame) -> DataFrame:
    """Count successes per degree, one for each centre shared by the endpoints of a recent edge."""
    joined_edges = recent_edges.join(degree_maps.toDF("low", "ours"), "low").join(
        degree_maps.toDF("high", "theirs"), "high"
    )
    common_neighbors = joined_edges.withColumn(
        "centre", explode(array_intersect(map_keys("ours"), map_keys("theirs")))
    )
    return common_neighbors.groupBy(col("ours")[col("centre")].alias("idx")).agg(
        count("*").alias("successes")
    )
