"""Structural analysis of the full call graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    size,
    when,
)

from dialweave.operators.graph.adjacency import (
    compute_degrees,
    build_adjacency_lists,
    count_common_neighbors,
    remove_hubs,
)
from dialweave.operators.graph.communities import propagate_labels
from dialweave.operators.graph.influence import page_rank
from dialweave.operators.graph.reach import estimate_two_hop_reach
from dialweave.operators.graph.similar_sets import find_similar_neighbor_sets
from dialweave.operators.graph.triangles import count_triangles
from dialweave.operators.groups import first_per_key
from dialweave.operators.lookup import LookupTable
from dialweave.plans.calls import (
    get_contact_calls,
    build_contact_edges,
    get_latest_month,
    to_undirected_calls,
)
from dialweave.scratch import checkpoint
from dialweave.settings import MIN_OVERLAP, SIZE_LIMIT


def compute_degree_distribution(records: DataFrame) -> DataFrame:
    """Compute the degree histogram, with the fraction of numbers kept and the two-hop path count at each degree cutoff.

    A graph with m edges has at most 2 * sqrt(m) distinct degrees, so the cumulative sums fit in a single task.
    """
    histogram = (
        compute_degrees(build_contact_edges(records))
        .groupBy(col("degree").alias("contacts"))
        .agg(count("*").alias("numbers"))
    )
    cumulative_window = Window.orderBy("contacts")
    contacts = col("contacts")
    return histogram.withColumns(
        {
            "kept_share": F.sum("numbers").over(cumulative_window)
            / F.sum("numbers").over(Window.partitionBy()),
            "two_hop_paths": F.sum(col("numbers") * contacts * (contacts - 1)).over(
                cumulative_window
            ),
        }
    )


def compute_clustering_coefficients(records: DataFrame) -> DataFrame:
    """Compute each number's triangle count and local clustering coefficient. Service lines score near 0."""
    degree = col("degree")
    return count_triangles(build_contact_edges(records)).select(
        col("node").alias("number"),
        degree.alias("contacts"),
        "triangles",
        when(degree > 1, col("triangles") / (degree * (degree - 1.0) / 2))
        .otherwise(0.0)
        .alias("cohesion"),
    )


def influence(
    records: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each number's PageRank ``score``, with edges weighted by call count."""
    weighted_edges = get_contact_calls(records).groupBy("low", "high").count()
    return page_rank(weighted_edges, "count", iterations, damping).withColumnRenamed(
        "node", "number"
    )


def detect_communities(
    records: DataFrame, max_degree: int = SIZE_LIMIT, iterations: int = 10
) -> DataFrame:
    """Detect communities by label propagation after removing hubs, which would otherwise merge them all."""
    communities = propagate_labels(
        remove_hubs(build_contact_edges(records), max_degree), iterations
    )
    return communities.withColumnsRenamed({"node": "number", "degree": "contacts"})


def find_similar_contact_sets(
    records: DataFrame, threshold: float = 0.5, min_overlap: int = MIN_OVERLAP
) -> DataFrame:
    """Find number pairs, including hubs, whose contact sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_neighbor_sets(
        build_contact_edges(records), threshold, min_overlap
    )
    return pairs.withColumnsRenamed({"low": "number_a", "high": "number_b"})


def estimate_contact_reach(records: DataFrame) -> DataFrame:
    """Return each number's exact ``contacts`` count and estimated two-hop ``reach``, including paths through hubs."""
    return estimate_two_hop_reach(build_contact_edges(records)).withColumnsRenamed(
        {"node": "number", "degree": "contacts"}
    )


def find_replaced_numbers(
    records: DataFrame, max_degree: int = SIZE_LIMIT, min_overlap: int = MIN_OVERLAP
) -> DataFrame:
    """Match each number that is inactive in the latest month to the new number with the most similar contacts.

    The two-hop traversal starts from the new numbers because there are few of them.
    """
    adjacency = checkpoint(_build_adjacency_with_activity(records, max_degree))
    new_nodes = adjacency.filter(~col("earlier")).select(
        "node", size("neighbors").alias("new_size")
    )
    inactive_nodes = adjacency.filter(~col("lately")).select(
        col("node").alias("other"), size("neighbors").alias("old_size")
    )
    matches = (
        count_common_neighbors(adjacency.select("node", "neighbors"), new_nodes)
        .filter(col("overlap") >= min_overlap)
        .join(new_nodes, "node")
        .join(inactive_nodes, "other")
        .select(
            col("other").alias("old_number"),
            col("node").alias("new_number"),
            "overlap",
            (
                col("overlap") / (col("old_size") + col("new_size") - col("overlap"))
            ).alias("similarity"),
        )
    )
    return first_per_key(
        matches, ["old_number"], [desc("similarity"), desc("overlap"), "new_number"]
    )


def _build_adjacency_with_activity(records: DataFrame, max_degree: int) -> DataFrame:
    """Build non-hub adjacency lists, flagging any call in the latest month (``lately``) or before it (``earlier``)."""
    in_latest_month = col("folder_month") == get_latest_month(records)
    is_edge = col("low") != col("high")
    pairs = checkpoint(
        to_undirected_calls(records)
        .groupBy("low", "high")
        .agg(
            bool_or(in_latest_month).alias("lately"),
            bool_or(~in_latest_month).alias("earlier"),
        )
    )
    node_stats = checkpoint(
        pairs.withColumn("node", explode(array("low", "high")))
        .groupBy("node")
        .agg(
            count_if(is_edge).alias("degree"),
            *(bool_or(flag).alias(flag) for flag in ("lately", "earlier")),
        )
    )
    hubs = LookupTable(
        node_stats.filter(col("degree") > max_degree).select("node"), "node"
    )
    return build_adjacency_lists(
        hubs.missing(pairs.filter(is_edge), "low", "high")
    ).join(node_stats, "node")
