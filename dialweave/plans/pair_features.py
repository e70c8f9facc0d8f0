"""Call graph features for pairs of numbers with shared contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    log,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
)

from dialweave.operators.graph.adjacency import symmetrize_edges, remove_hubs
from dialweave.plans.calls import get_contact_calls
from dialweave.scratch import checkpoint
from dialweave.settings import MIN_OVERLAP, SIZE_LIMIT


def build_pair_features(
    records: DataFrame, max_degree: int = SIZE_LIMIT, min_overlap: int = MIN_OVERLAP
) -> DataFrame:
    """Build features for pairs with at least ``min_overlap`` shared contacts after removing hubs.

    The result contains ``low``, ``high``, ``overlap`` and these features:

    - ``log_overlap``, ``jaccard``, ``containment``: log of the overlap, and its ratio to the union and smaller set size
    - ``log_allocation``: log of the resource allocation index (shared contacts weighted by inverse degree)
    - ``log_traffic``: as above, but weighted by the product of the pair's call counts over the contact's total calls
    - ``affinity``: similarity of the two numbers' call distributions over their contacts, from 0 to 1
    - ``adjacent``: whether there is a direct call between them
    - ``concurrent``: whether their active periods overlap by more than a single transition month
    - ``both_active``: whether they were last active in the same month
    """
    node_features = checkpoint(_build_node_features(records, max_degree))
    pairs = (
        _aggregate_shared_contacts(node_features)
        .filter(col("overlap") >= min_overlap)
        .join(
            node_features.select("node", "use", "ties.neighbor").toDF(
                "low", "one", "known"
            ),
            "low",
        )
        .withColumn("adjacent", array_contains("known", col("high")))
        .join(node_features.select("node", "use").toDF("high", "other"), "high")
    )
    left = col("one")
    right = col("other")
    overlap = col("overlap")
    return pairs.select(
        "low",
        "high",
        "overlap",
        "adjacent",
        log(overlap).alias("log_overlap"),
        log("allocation").alias("log_allocation"),
        log("traffic").alias("log_traffic"),
        (overlap / (left["degree"] + right["degree"] - overlap)).alias("jaccard"),
        (overlap / least(left["degree"], right["degree"])).alias("containment"),
        (col("agreement") / sqrt(left["calls"] * right["calls"])).alias("affinity"),
        (
            greatest(left["since"], right["since"])
            < least(left["until"], right["until"])
        ).alias("concurrent"),
        (left["until"] == right["until"]).alias("both_active"),
    )


def _build_node_features(records: DataFrame, max_degree: int) -> DataFrame:
    """Build each non-hub node's sorted adjacency list (``ties``) and degree, call count and active period (``use``)."""
    month = col("folder_month")
    edges = (
        get_contact_calls(records)
        .groupBy("low", "high")
        .agg(
            count("*").cast("double").alias("calls"),
            F.min(month).alias("since"),
            F.max(month).alias("until"),
        )
    )
    neighbors = sort_array(collect_list(struct("neighbor", "calls")))
    usage_stats = struct(
        count("*").alias("degree"),
        F.sum("calls").alias("calls"),
        F.min("since").alias("since"),
        F.max("until").alias("until"),
    )
    edges_by_node = (
        symmetrize_edges(remove_hubs(edges, max_degree))
        .repartition("node")
        .groupBy("node")
    )
    return edges_by_node.agg(neighbors.alias("ties"), usage_stats.alias("use"))


def _aggregate_shared_contacts(node_features: DataFrame) -> DataFrame:
    """Aggregate over the two-hop paths between each pair of numbers, where ``low`` < ``high``.

    With hubs removed, there are at most ``max_degree`` paths per edge. Paths are shuffled as arrays, partitioned
    by ``low``, then exploded and aggregated within each partition.
    """
    first_hops = node_features.select(
        "ties", "use", posexplode("ties").alias("index", "start")
    )
    packed_paths = first_hops.filter(col("index") + 1 < size("ties")).select(
        col("start.neighbor").alias("low"),
        col("start.calls").alias("start_calls"),
        col("use.degree").alias("via_degree"),
        col("use.calls").alias("via_calls"),
        F.slice("ties", col("index") + 2, size("ties")).alias("ends"),
    )
    call_product = col("start_calls") * col("calls")
    return (
        packed_paths.repartition("low")
        .select("*", inline("ends"))
        .groupBy("low", col("neighbor").alias("high"))
        .agg(
            count("*").alias("overlap"),
            F.sum(1 / col("via_degree")).alias("allocation"),
            F.sum(call_product / col("via_calls")).alias("traffic"),
            F.sum(sqrt(call_product)).alias("agreement"),
        )
    )
