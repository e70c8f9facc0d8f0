"""Compare the graph algorithms with brute force on a graph with communities, two hubs, twin nodes and a path."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from dialweave.operators.graph import adjacency
from dialweave.operators.graph.communities import propagate_labels
from dialweave.operators.graph.components import connected_components
from dialweave.operators.graph.distances import find_nearest_sources
from dialweave.operators.graph.influence import page_rank
from dialweave.operators.graph.reach import estimate_two_hop_reach
from dialweave.operators.graph.similar_sets import find_similar_neighbor_sets
from dialweave.operators.graph.triangles import count_triangles
from dialweave.scratch import checkpoint
from tests.support import assert_same_rows, sort_rows, collect_sorted


def _sample_edges():
    rng = random.Random(11)
    nodes = [f"p{n:02d}" for n in range(60)]
    edge_list = [
        pair
        for start in range(0, 60, 10)
        for pair in combinations(nodes[start : start + 10], 2)
        if rng.random() < 0.5
    ]
    edge_list += [
        (hub, node) for hub in ("hub1", "hub2") for node in rng.sample(nodes[:50], 42)
    ]
    edge_list += [
        (twin, node) for twin in ("twin1", "twin2") for node in ("hub1", "hub2", "p01")
    ]
    edge_list += [*pairwise(["p00", "c1", "c2", "c3"]), ("x", "y")]
    return sorted({tuple(sorted(pair)) for pair in edge_list})


EDGES = _sample_edges()
ADJACENCY = defaultdict(set)
for LOW, HIGH in EDGES:
    ADJACENCY[LOW].add(HIGH)
    ADJACENCY[HIGH].add(LOW)


def shortest_distances(source):
    distances, frontier = {source: 0}, {source}
    while (
        frontier := {neighbor for node in frontier for neighbor in ADJACENCY[node]}
        - distances.keys()
    ):
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


@pytest.fixture
def edges(spark):
    return spark.createDataFrame(EDGES, "low string, high string")


def make_path_graph(spark, length):
    return (
        spark.range(length)
        .select(*(format_string("%05d", col("id") + offset) for offset in (0, 1)))
        .toDF("low", "high")
    )


@pytest.mark.usefixtures("any_size")
def test_removes_hubs_in_a_single_pass(edges):
    max_degree = 7
    assert {max_degree, max_degree + 1} <= {
        len(neighbors) for neighbors in ADJACENCY.values()
    }
    expected = [
        edge
        for edge in EDGES
        if all(len(ADJACENCY[node]) <= max_degree for node in edge)
    ]
    assert collect_sorted(adjacency.remove_hubs(edges, max_degree)) == expected


def test_counts_common_neighbors(spark, edges):
    sources = ["p00", "c2", "x", "absent"]
    expected = [
        (source, other, len(common_neighbors), other in ADJACENCY[source])
        for source in sources[:-1]
        for other in ADJACENCY
        if other != source
        and (common_neighbors := ADJACENCY[source] & ADJACENCY[other])
    ]
    result_df = adjacency.count_common_neighbors(
        adjacency.build_adjacency_lists(edges),
        spark.createDataFrame(zip(sources), "node string"),
    )
    assert collect_sorted(result_df) == sort_rows(expected)


@pytest.mark.usefixtures("any_size")
def test_counts_triangles(edges):
    expected = [
        (
            node,
            len(neighbors),
            sum(b in ADJACENCY[a] for a, b in combinations(neighbors, 2)),
        )
        for node, neighbors in ADJACENCY.items()
    ]
    assert collect_sorted(count_triangles(edges)) == sort_rows(expected)


@pytest.mark.usefixtures("any_size")
def test_page_rank(spark):
    weights = {edge: 1 + index % 5 for index, edge in enumerate(EDGES)}
    weights |= {(high, low): weight for (low, high), weight in weights.items()}
    weighted_degrees = {
        node: sum(weights[node, neighbor] for neighbor in neighbors)
        for node, neighbors in ADJACENCY.items()
    }
    scores = dict.fromkeys(ADJACENCY, 1 / len(ADJACENCY))
    for _ in range(6):
        scores = {
            node: 0.15 / len(ADJACENCY)
            + 0.85
            * sum(
                scores[neighbor] * weights[node, neighbor] / weighted_degrees[neighbor]
                for neighbor in neighbors
            )
            for node, neighbors in ADJACENCY.items()
        }
    weighted_df = spark.createDataFrame(
        [(*edge, weights[edge]) for edge in EDGES], "low string, high string, calls int"
    )
    assert_same_rows(
        collect_sorted(page_rank(weighted_df, "calls", 6, 0.85)), scores.items()
    )


@pytest.mark.usefixtures("any_size")
def test_label_propagation(edges):
    labels = {node: node for node in ADJACENCY}
    for _ in range(3):
        votes = {
            node: Counter(labels[voter] for voter in neighbors | {node})
            for node, neighbors in ADJACENCY.items()
        }
        labels = {
            node: min((-count, label) for label, count in label_counts.items())[1]
            for node, label_counts in votes.items()
        }
    community_ids = {
        label: node for node, label in sorted(labels.items(), reverse=True)
    }
    expected = [
        (node, len(ADJACENCY[node]), community_ids[label])
        for node, label in labels.items()
    ]
    assert collect_sorted(propagate_labels(edges, 3)) == sort_rows(expected)


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_recovers_from_executor_loss(spark, edges, monkeypatch):
    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = checkpoint(df)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs().keySet():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    weighted_df = edges.withColumn("calls", F.length("high"))
    expected = collect_sorted(page_rank(weighted_df, "calls", 3, 0.85))
    monkeypatch.setattr(
        "dialweave.operators.graph.influence.checkpoint",
        checkpoint_and_simulate_executor_loss,
    )
    assert_same_rows(collect_sorted(page_rank(weighted_df, "calls", 3, 0.85)), expected)


def test_nearest_sources(spark, edges):
    distances_by_source = {
        source: shortest_distances(source) for source in ("p25", "p13", "c3")
    }
    nearest = {
        node: min(
            (distances[node], source)
            for source, distances in distances_by_source.items()
        )
        for node in distances_by_source["c3"]
    }
    sources_df = spark.createDataFrame(
        zip([*distances_by_source, "alone"]), "node string"
    )
    expected = [
        ("alone", 0, "alone"),
        *((node, *hops_and_source) for node, hops_and_source in nearest.items()),
    ]
    assert collect_sorted(
        find_nearest_sources(adjacency.build_adjacency_lists(edges), sources_df)
    ) == sort_rows(expected)


def test_nearest_sources_fully_traverses_a_long_path(spark):
    result_df = find_nearest_sources(
        adjacency.build_adjacency_lists(make_path_graph(spark, 40)),
        spark.createDataFrame([("00000",)], "node string"),
    )
    assert collect_sorted(result_df) == [
        (f"{hops:05d}", hops, "00000") for hops in range(41)
    ]


@pytest.mark.usefixtures("any_size")
def test_connected_components(edges):
    expected = [
        (node, min(shortest_distances(node)), len(shortest_distances(node)))
        for node in ADJACENCY
    ]
    assert collect_sorted(connected_components(edges)) == sort_rows(expected)


def test_long_path_is_a_single_component(spark):
    assert collect_sorted(
        connected_components(make_path_graph(spark, 3000))
        .groupBy("component", "size")
        .count()
    ) == [("00000", 3001, 3001)]


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(("threshold", "min_overlap"), [(0.5, 3), (0.3, 1)])
def test_similarity_filters_have_no_false_negatives(edges, threshold, min_overlap):
    overlaps = {
        (a, b): len(ADJACENCY[a] & ADJACENCY[b])
        for a, b in combinations(sorted(ADJACENCY), 2)
    }
    scored_pairs = [
        (a, b, overlap, overlap / len(ADJACENCY[a] | ADJACENCY[b]))
        for (a, b), overlap in overlaps.items()
    ]
    expected = [
        pair for pair in scored_pairs if pair[2] >= min_overlap and pair[3] >= threshold
    ]
    assert {("hub1", "hub2"), ("twin1", "twin2")} <= {pair[:2] for pair in expected}
    assert_same_rows(
        collect_sorted(find_similar_neighbor_sets(edges, threshold, min_overlap)),
        expected,
    )


@pytest.fixture
def two_stars(spark):
    """Return the edges of two star graphs with 9,000 leaves each, 6,000 of them shared."""
    stars = [
        spark.range(start, start + 9000).select(col("id").cast("string"), lit(hub))
        for hub, start in (("a", 0), ("b", 3000))
    ]
    return stars[0].union(stars[1]).toDF("low", "high")


def test_large_neighbor_sets_are_compared_in_shards(two_stars):
    assert collect_sorted(find_similar_neighbor_sets(two_stars, 0.5, 3)) == [
        ("a", "b", 6000, 0.5)
    ]


@pytest.mark.usefixtures("any_size")
def test_reach_is_nearly_exact_for_small_neighborhoods(edges):
    estimates = {
        node: (degree, reach)
        for node, degree, reach in collect_sorted(estimate_two_hop_reach(edges))
    }
    assert {node: degree for node, (degree, _) in estimates.items()} == {
        node: len(neighbors) for node, neighbors in ADJACENCY.items()
    }
    assert all(
        abs(reach - sum(hops <= 2 for hops in shortest_distances(node).values())) <= 1
        for node, (_, reach) in estimates.items()
    )


def test_reach_through_hubs_is_within_ten_percent(two_stars):
    exact_reach_by_degree = {1: 9001, 2: 12_002, 9000: 9002}
    for degree, reach in collect_sorted(
        estimate_two_hop_reach(two_stars).select("degree", "reach").distinct()
    ):
        assert reach == pytest.approx(exact_reach_by_degree[degree], rel=0.1)
