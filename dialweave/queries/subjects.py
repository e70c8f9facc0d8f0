"""Queries for the subjects in the ``subject_lines`` request list.

The jobs of the same names in ``dialweave.jobs.subjects`` run these plans from configured files to output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dialweave.plans import erasure, export, similarity
from dialweave.plans import subjects as plan
from dialweave.plans.calls import split_history_and_recent
from dialweave.scratch import checkpoint, new_scratch_path
from dialweave.sources.tables import TableReader


def subject_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return every request line with its status, which identifies the effective line for each number."""
    return plan.classify_requests(TableReader(spark, folder).requests()).select(
        "line_id", "tel", "caseid", "status"
    )


def subject_list_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored contact lists for each subject."""
    tables = TableReader(spark, folder)
    return plan.get_stored_lists(tables.lists(), tables.requests()).drop("period")


def subject_earliest_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subject's contact list from the earliest period that has one."""
    tables = TableReader(spark, folder)
    return plan.get_earliest_lists(tables.lists(), tables.requests())


def subject_contact_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subject's contacts with their degree (their own number of contacts)."""
    tables = TableReader(spark, folder)
    return plan.compute_contact_degrees(tables.lists(), tables.requests())


def subject_second_degree_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored lists of each subject's contacts into a single list."""
    tables = TableReader(spark, folder)
    return plan.build_second_degree_lists(tables.lists(), tables.requests())


def similar_numbers_from_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subject's five most similar second-degree numbers as one string, scored from the stored lists."""
    tables = TableReader(spark, folder)
    return similarity.find_similar_from_lists(
        tables.lists(), tables.requests(), tables.weights()
    )


def similar_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """For each subject, return the five second-degree numbers whose recent contacts best match its historical ones."""
    tables = TableReader(spark, folder)
    return similarity.find_similar_from_calls(
        split_history_and_recent(tables.call_records()),
        tables.requests(),
        tables.weights(),
    )


def two_hop_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return every number two hops from a subject, with their shared contact count."""
    tables = TableReader(spark, folder)
    return plan.find_two_hop_candidates(tables.call_records(), tables.requests())


def subject_reach_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report every subject, matched or not, with its case and how much of the call graph is usable for scoring it."""
    tables = TableReader(spark, folder)
    return plan.build_reach_report(tables.call_records(), tables.requests())


def subject_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each number's hop distance to its nearest subject, with no depth limit."""
    tables = TableReader(spark, folder)
    return plan.compute_hop_distances(tables.call_records(), tables.requests())


def subject_archive_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pair and list archives with the requested numbers erased, including from other numbers' lists."""
    tables = TableReader(spark, folder)
    numbers = erasure.get_numbers_to_erase(tables.requests())
    pairs = erasure.cleaned_pair_lines(tables.read("pair_lines"), numbers).select(
        lit("pairs").alias("archive"), "*"
    )
    lists = erasure.cleaned_list_lines(tables.read("list_lines"), numbers).select(
        lit("lists").alias("archive"), "*"
    )
    return pairs.unionByName(lists)


def case_label_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export labels from all three methods: customer numbers (code 10), shared accounts (20), similar callers (3)."""
    tables = TableReader(spark, folder)
    work_dir = new_scratch_path(spark, "labels")
    calls = split_history_and_recent(tables.call_records())
    inputs = export.CaseInputs(
        checkpoint(tables.requests()),
        tables.customers(),
        tables.visits(),
        calls,
        tables.weights(),
    )
    return export.export_labels(inputs, f"{work_dir}/stages", f"{work_dir}/labels")
