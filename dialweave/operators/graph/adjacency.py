"""Node degrees, adjacency lists and two-hop traversals."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    sort_array,
)

from dialweave.operators.lookup import LookupTable
from dialweave.operators.pairs import symmetrize_pairs
from dialweave.scratch import checkpoint, checkpoint_with_metrics
from dialweave.session import get_shuffle_partitions

_MIN_ROWS_PER_TASK = 10_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbor``."""
    return symmetrize_pairs(edges, "node", "neighbor")


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``node``."""
    endpoints = edges.select(explode(array("low", "high")).alias("node"))
    return endpoints.groupBy("node").agg(count("*").alias("degree"))


def find_hubs(edges: DataFrame, max_degree: int) -> LookupTable:
    """Return a lookup table of the nodes with more than ``max_degree`` neighbors."""
    return LookupTable(
        compute_degrees(edges).filter(col("degree") > max_degree).select("node"), "node"
    )


def remove_hubs(edges: DataFrame, max_degree: int) -> DataFrame:
    """Drop edges incident to a node with more than ``max_degree`` neighbors, leaving no hot keys."""
    edges = checkpoint(edges)
    return find_hubs(edges, max_degree).missing(edges, "low", "high")


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its sorted ``neighbors``. The graph must not contain hubs."""
    by_node = symmetrize_edges(edges).repartition("node").groupBy("node")
    return by_node.agg(sort_array(collect_list("neighbor")).alias("neighbors"))


@contextmanager
def pinned(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Yield ``rows`` partitioned by ``keys`` and cached, so iterative joins do not reshuffle them.

    Partitions lost to an executor failure are recomputed from a checkpoint. The partition count is fixed across
    iterations, so it is chosen up front from the row count.
    """
    checkpointed, metrics = checkpoint_with_metrics(rows, rows=count("*"))
    num_partitions = min(
        metrics["rows"] // _MIN_ROWS_PER_TASK + 1,
        get_shuffle_partitions(rows.sparkSession),
    )
    cached = checkpointed.repartition(num_partitions, *keys).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def count_common_neighbors(adjacency: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` in ``start_nodes`` with every ``other`` node that shares a neighbor with it.

    ``overlap`` is the number of common neighbors; ``adjacent`` indicates whether the two are directly connected.
    Adjacency lists are repartitioned by start node before being exploded, so two-hop paths are never shuffled.
    """
    first_hops = adjacency.join(start_nodes, "node", "left_semi").select(
        "node", explode("neighbors").alias("via")
    )
    second_hop_lists = first_hops.join(
        adjacency.withColumnRenamed("node", "via"), "via"
    ).repartition("node")
    paths = second_hop_lists.select(
        "node", "via", explode(array_append("neighbors", col("via"))).alias("other")
    )
    is_one_hop = col("other") == col("via")
    return (
        paths.filter(col("other") != col("node"))
        .groupBy("node", "other")
        .agg(
            count_if(~is_one_hop).alias("overlap"),
            bool_or(is_one_hop).alias("adjacent"),
        )
        .filter(col("overlap") > 0)
    )
