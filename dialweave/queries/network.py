"""Graph analytics over the full call graph built from ``call_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialweave.plans import network as plan
from dialweave.sources.tables import TableReader


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the degree distribution, with the coverage and cost of each possible list size limit."""
    return plan.compute_degree_distribution(TableReader(spark, folder).call_records())


def contact_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each number's clustering coefficient, which distinguishes personal numbers from service lines."""
    return plan.compute_clustering_coefficients(
        TableReader(spark, folder).call_records()
    )


def contact_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each number's PageRank over twenty iterations, weighted by call frequency."""
    return plan.influence(TableReader(spark, folder).call_records())


def contact_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of numbers that mostly call each other."""
    return plan.detect_communities(TableReader(spark, folder).call_records())


def approx_similar_contact_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of numbers with highly similar contact sets. Candidate pruning causes no false negatives."""
    return plan.find_similar_contact_sets(TableReader(spark, folder).call_records())


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many numbers are within two hops of each number."""
    return plan.estimate_contact_reach(TableReader(spark, folder).call_records())


def replaced_number_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match each number that became inactive to its replacement, based on shared contacts."""
    return plan.find_replaced_numbers(TableReader(spark, folder).call_records())
