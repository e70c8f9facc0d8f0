"""Group near duplicates into connected components without materializing every edge.

Exact duplicates are first collapsed into one node. Candidate nodes are bucketed into cells, oversized cells are split
into parts, and each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, pmod, xxhash64

from dialweave.operators.graph.components import find_component_representatives
from dialweave.operators.lookup import LookupTable
from dialweave.scratch import checkpoint


class SpanningForest:
    """Vectorized union-find over ``range(size)``. ``root`` always maps each element directly to its current root."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[is_disjoint]]
            right = self.root[right[is_disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def split_cells(entries: DataFrame, part_size: int) -> DataFrame:
    """Add the cell's number of ``parts`` and the assigned ``part`` to each (``node``, ``cell``) entry.

    Nodes are distinct within a cell and are hash-partitioned, so each part has at most about ``part_size`` nodes.
    """
    part_counts = entries.groupBy("cell").agg(
        ceil(count("*") / part_size).alias("parts")
    )
    oversized_cells = LookupTable(part_counts.filter(col("parts") > 1), "cell")
    joined_df = oversized_cells.attach(entries, how="left").fillna(1, "parts")
    return joined_df.withColumn("part", pmod(xxhash64("node"), col("parts")))


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes of all multi-row components, with the smallest id in each component as ``component_id``.

    ``nodes`` has the columns ``node``, ``id`` (the smallest id among its rows) and ``copies`` (its row count).
    ``edges`` has the endpoint columns ``low`` and ``high``. Both inputs are read more than once.
    """
    labeled_df = find_component_representatives(edges).attach(nodes, how="left")
    non_singletons = labeled_df.filter(col("leader").isNotNull() | (col("copies") > 1))
    members = checkpoint(
        non_singletons.withColumn("leader", coalesce("leader", "node"))
    )
    component_ids = LookupTable(
        members.groupBy("leader").agg(F.min("id").alias("component_id")), "leader"
    )
    return component_ids.attach(members).select("node", "copies", "component_id")
