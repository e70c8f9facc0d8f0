"""Two-hop neighborhood size estimation with HyperLogLog (Boldi, Rosa and Vigna, 2011)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from dialweave.operators.graph.adjacency import symmetrize_edges
from dialweave.operators.lookup import LookupTable
from dialweave.scratch import checkpoint

# 2,048 registers: a standard error of 2.3%, and near-exact counts for small sets.
SKETCH_BITS = 11


def estimate_two_hop_reach(edges: DataFrame) -> DataFrame:
    """Return each ``node``, its exact ``degree`` and its estimated ``reach`` (nodes within two hops, including itself).

    Reach is the cardinality of the union of a node's neighbors and their neighbors. A hub contributes a 2 KB sketch
    instead of its adjacency list, so the cost is linear in the edge count.
    """
    symmetric_edges = symmetrize_edges(checkpoint(edges))
    node_sketches = LookupTable(
        symmetric_edges.groupBy("node").agg(
            hll_sketch_agg("neighbor", SKETCH_BITS).alias("sketch")
        ),
        "node",
    )
    neighbor_sketches = node_sketches.attach(symmetric_edges, "neighbor").drop(
        "neighbor"
    )
    return (
        node_sketches.table.union(neighbor_sketches)
        .groupBy("node")
        .agg(
            (count("*") - 1).alias("degree"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"),
        )
    )
