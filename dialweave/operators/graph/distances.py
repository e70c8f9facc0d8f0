"""Multi-source breadth-first search."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit

from dialweave.operators.graph.adjacency import pinned
from dialweave.scratch import checkpoint, checkpoint_with_metrics

_LEVELS_PER_BATCH = 32


def find_nearest_sources(adjacency: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` (the smallest on ties) and distance in ``hops``.

    The search stops when the frontier is empty. In an undirected graph, edges only connect nodes in the same or
    adjacent BFS levels, so each iteration checks the last two levels instead of the full visited set.
    """
    frontier = checkpoint(sources.select("node", col("node").alias("source")))
    recently_visited = frontier.select("node")
    batches, levels = [], []
    with pinned(adjacency, "node") as cached_adjacency:
        for hops in count():
            levels.append(frontier.select("node", lit(hops).alias("hops"), "source"))
            if len(levels) == _LEVELS_PER_BATCH:
                batches.append(
                    checkpoint(reduce(DataFrame.union, levels).repartition("node"))
                )
                levels = []
            next_frontier, metrics = checkpoint_with_metrics(
                _expand_frontier(cached_adjacency, frontier, recently_visited),
                nodes=F.count("*"),
            )
            if not metrics["nodes"]:
                return reduce(DataFrame.union, batches + levels)
            frontier, recently_visited = next_frontier, frontier.select("node").union(
                next_frontier.select("node")
            )


def _expand_frontier(
    adjacency: DataFrame, frontier: DataFrame, recently_visited: DataFrame
) -> DataFrame:
    candidates = adjacency.join(frontier.hint("shuffle_hash"), "node").select(
        explode("neighbors").alias("node"), "source"
    )
    return (
        candidates.unionByName(recently_visited, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("source").alias("source"),
            bool_or(col("source").isNull()).alias("seen"),
        )
        .filter(~col("seen"))
        .drop("seen")
    )
