"""Integer node IDs, so iterative algorithms shuffle and compare 8-byte values instead of strings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dialweave.operators.graph.adjacency import compute_degrees
from dialweave.operators.lookup import LookupTable
from dialweave.operators.ordering import with_row_number
from dialweave.scratch import checkpoint


def assign_node_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign IDs in name order. Return the remapped edges and a table of ``node`` (the ID), ``name`` and ``degree``."""
    edges = checkpoint(edges)
    node_lookup = LookupTable(
        with_row_number(
            compute_degrees(edges).withColumnRenamed("node", "name"), ["name"], "node"
        ),
        "name",
    )
    edges_with_ids = node_lookup.attach_each(edges, {"low": "_low", "high": "_high"})
    column_mapping = {"node_low": "low", "node_high": "high"}
    return (
        edges_with_ids.drop("low", "high")
        .withColumnsRenamed(column_mapping)
        .select(*edges.columns),
        node_lookup.table,
    )
