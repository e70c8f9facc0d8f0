"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, struct, xxhash64

from dialweave.operators.graph.adjacency import symmetrize_edges
from dialweave.operators.lookup import LookupTable
from dialweave.operators.pairs import canonicalize_pairs
from dialweave.scratch import checkpoint, materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by its smallest node, and the component ``size``."""
    assignments = find_component_representatives(checkpoint(edges)).table
    component_stats = assignments.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return LookupTable(component_stats, "leader").attach(assignments).drop("leader")


def find_component_representatives(edges: DataFrame) -> LookupTable:
    """Map each ``node`` to its component's representative (``leader``). Reads ``edges`` more than once.

    Each round contracts every node into the node with the smallest hash in its closed neighborhood. The graph shrinks
    by an expected constant factor per round, so even a long chain needs only O(log n) progressively cheaper rounds.
    """
    *earlier_mappings, final_mapping = _iter_contractions(edges)
    for mapping in reversed(earlier_mappings):
        joined = final_mapping.attach(mapping.table, "leader", "left", suffix="_final")
        final_mapping = LookupTable(
            joined.select("node", coalesce("leader_final", "leader").alias("leader")),
            "node",
        )
    return final_mapping


def _iter_contractions(edges: DataFrame) -> Iterator[LookupTable]:
    """Yield each round's mapping from ``node`` to ``leader`` until no edge connects different representatives."""
    while True:
        representatives = LookupTable(_select_representatives(edges), "node")
        yield representatives
        contracted = representatives.attach_each(
            edges, {"low": "_low", "high": "_high"}
        ).select("leader_low", "leader_high")
        cross_edges = contracted.filter(col("leader_low") != col("leader_high"))
        edges, edge_count = materialize_table(
            canonicalize_pairs(cross_edges, "leader_low", "leader_high").distinct(),
            "components",
        )
        if not edge_count:
            return


def _select_representatives(edges: DataFrame) -> DataFrame:
    """For each node, select the node with the smallest hash among itself and its neighbors."""
    candidates = [
        struct(xxhash64(name).alias("draw"), col(name).alias("leader"))
        for name in ("node", "neighbor")
    ]
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(least(*candidates))["leader"].alias("leader"))
    )
