"""Exact triangle counts by degree ordering (Suri and Vassilvitskii, 2011)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
    when,
)

from dialweave.operators.graph.adjacency import compute_degrees
from dialweave.operators.lookup import LookupTable
from dialweave.scratch import checkpoint


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the number of ``triangles`` that contain it.

    Edges are oriented toward the higher-degree endpoint. Hubs then have few outgoing edges, no out-degree exceeds
    the square root of twice the edge count, and each triangle is found once, from its lowest-degree node.
    """
    edges = checkpoint(edges)
    degree_lookup = LookupTable(compute_degrees(edges), "node")
    edges_with_degrees = degree_lookup.attach_each(
        edges, {"low": "_low", "high": "_high"}
    )
    is_low_to_high = col("degree_low") <= col("degree_high")
    oriented_edges = edges_with_degrees.select(
        when(is_low_to_high, col("low")).otherwise(col("high")).alias("node"),
        when(is_low_to_high, col("high")).otherwise(col("low")).alias("target"),
    )
    out_neighbors = LookupTable(
        oriented_edges.repartition("node")
        .groupBy("node")
        .agg(collect_list("target").alias("ahead")),
        "node",
    )

    candidate_edges = out_neighbors.table.filter(size("ahead") > 1).withColumn(
        "second", explode("ahead")
    )
    third_node = explode(array_intersect("ahead", "ahead_of_second")).alias("third")
    triangles = out_neighbors.attach(
        candidate_edges, "second", suffix="_of_second"
    ).select("node", "second", third_node)
    triangle_nodes = triangles.select(
        explode(array("node", "second", "third")).alias("node")
    )
    return (
        degree_lookup.table.unionByName(triangle_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("degree").alias("degree"), (count("*") - 1).alias("triangles"))
    )
