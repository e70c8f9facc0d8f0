"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dialweave.operators.graph.adjacency import symmetrize_edges, pinned
from dialweave.operators.graph.numbering import assign_node_ids
from dialweave.operators.skew import SHARD_COLUMN, HotKeys
from dialweave.scratch import checkpoint


def page_rank(
    edges: DataFrame, weight_col: str, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` and its ``score`` after exactly ``iterations`` updates from a uniform distribution.

    Scores sum to 1. Edges stay partitioned by node with hubs salted, so only partial sums are shuffled. As the graph
    is undirected, one aggregation yields both a node's score and its total edge weight, avoiding a second join.
    """
    edges, nodes = assign_node_ids(
        edges.select("low", "high", col(weight_col).cast("double").alias("weight"))
    )
    weighted_edges = symmetrize_edges(checkpoint(edges))
    hot_keys = HotKeys.find(weighted_edges, ["node"])
    join_keys = ["node", SHARD_COLUMN] if hot_keys else ["node"]

    uniform_score = 1 / max(nodes.count(), 1)
    weighted_degree = F.sum("weight").alias("strength")
    contribution_sum = F.sum(col("score") * col("weight") / col("strength"))
    updated_score = ((1 - damping) * uniform_score + damping * contribution_sum).alias(
        "score"
    )
    scores = weighted_edges.groupBy("node").agg(
        lit(uniform_score).alias("score"), weighted_degree
    )
    with pinned(
        hot_keys.scatter(weighted_edges, ["node"]) if hot_keys else weighted_edges,
        *join_keys,
    ) as cached_edges:
        for _ in range(iterations):
            source_scores = hot_keys.replicate(scores, ["node"]) if hot_keys else scores
            contributions = cached_edges.join(
                source_scores.hint("shuffle_hash"), join_keys
            )
            scores = checkpoint(
                contributions.groupBy(col("neighbor").alias("node")).agg(
                    updated_score, weighted_degree
                )
            )
    return scores.join(nodes, "node").select(col("name").alias("node"), "score")
