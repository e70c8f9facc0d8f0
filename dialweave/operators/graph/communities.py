"""Community detection by label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_min, col, explode, lit, pmod

from dialweave.operators.graph.adjacency import build_adjacency_lists, pinned
from dialweave.operators.graph.numbering import assign_node_ids
from dialweave.operators.lookup import LookupTable
from dialweave.scratch import checkpoint

# Larger than any node ID, so a vote count and a label can be packed into one integer.
_VOTE_MULTIPLIER = 2**40


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, identified by its smallest member.

    The graph must not contain hubs. Each iteration (at least one) synchronously assigns every node the most frequent
    label among itself and its neighbors. Ties go to the smallest label, so results do not depend on partitioning.
    """
    edges, nodes = assign_node_ids(edges)
    neighborhoods = build_adjacency_lists(edges).select(
        "node", array_append("neighbors", col("node")).alias("circle")
    )
    with pinned(neighborhoods, "node") as cached_neighborhoods:
        # Initial labels are unique, so the first iteration just picks the minimum of each neighborhood.
        labels = checkpoint(
            cached_neighborhoods.select("node", array_min("circle").alias("label"))
        )
        for _ in range(iterations - 1):
            labels = checkpoint(
                _select_most_frequent_labels(
                    cached_neighborhoods.join(labels.hint("shuffle_hash"), "node")
                )
            )
    members = checkpoint(labels.join(nodes, "node"))
    community_lookup = LookupTable(
        members.groupBy("label").agg(F.min("name").alias("community")), "label"
    )
    return community_lookup.attach(members).select(
        col("name").alias("node"), "degree", "community"
    )


def _select_most_frequent_labels(labeled_neighborhoods: DataFrame) -> DataFrame:
    votes = labeled_neighborhoods.select(
        explode("circle").alias("node"), "label"
    ).repartition("node")
    packed_mode = F.min(col("label") - col("count") * _VOTE_MULTIPLIER)
    return (
        votes.groupBy("node", "label")
        .count()
        .groupBy("node")
        .agg(pmod(packed_mode, lit(_VOTE_MULTIPLIER)).alias("label"))
    )
