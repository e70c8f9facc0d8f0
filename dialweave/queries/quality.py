"""Data quality checks to run before relying on the other query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialweave.plans import quality as plan
from dialweave.plans.customers import get_latest_owners
from dialweave.queries.subjects import similar_subjects
from dialweave.sources.tables import TableReader


def call_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each folder's record arrival delays in months, showing how well folder months match call months."""
    return plan.call_arrival_delays(TableReader(spark, folder).call_records())


def resent_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate call records, which the batch aggregations count as additional calls."""
    return plan.find_duplicate_records(TableReader(spark, folder).call_records())


def unlisted_prefix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find mobile prefixes whose calls are dropped because the prefix is missing from the carrier lists."""
    return plan.find_unlisted_prefixes(TableReader(spark, folder).call_records())


def pair_symmetry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find archived call pairs whose counts differ between the two directions."""
    return plan.find_asymmetric_pairs(TableReader(spark, folder).pairs("pairs/calls/"))


def crm_number_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find numbers that are active under more than one identity key."""
    return plan.find_ownership_conflicts(TableReader(spark, folder).customers())


def similar_subject_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision of ``similar_subjects`` by rank. A candidate is correct if it shares the subject's owner."""
    return plan.compute_label_precision(
        similar_subjects(spark, folder),
        get_latest_owners(TableReader(spark, folder).customers()),
    )
