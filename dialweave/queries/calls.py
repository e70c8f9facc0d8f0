"""Pair counts, contact lists and traffic reports from ``call_records``.

The matching jobs in ``dialweave.jobs.calls`` run the same plans on configured input files and write to output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialweave.plans import archives
from dialweave.plans import calls as plan
from dialweave.plans.call_archive import call_archive, upsert_records
from dialweave.queries.salt import get_session_salt
from dialweave.scratch import new_scratch_path
from dialweave.sinks.stored_table import MergeOnReadTable
from dialweave.sources.code_lists import get_segment_cities
from dialweave.sources.tables import TableReader


def call_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls per pair of mobile numbers and monthly folder, emitting each pair in both directions."""
    return plan.count_monthly_pair_calls(TableReader(spark, folder).call_records())


def contact_graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each non-hub number's peers across all months by call count and by active months."""
    records = TableReader(spark, folder).call_records()
    return plan.rank_contacts(
        plan.count_total_pair_calls(records, plan.list_folder_months(records))
    )


def contact_graph_monthly_update(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the archived call pairs, then each month of calls, into a new pair table and return its rows."""
    return _build_pair_table(spark, folder).read().withColumnRenamed("total", "calls")


def stored_graph_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored pair table and rank each owner's peers by call count and by period count."""
    return archives.rank_pairs(
        _build_pair_table(spark, folder).read()
    ).withColumnRenamed("total", "calls")


def call_archive_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each monthly folder in order into a new archive partitioned by call month and return its rows."""
    records = TableReader(spark, folder).call_records()
    archive = call_archive(spark, new_scratch_path(spark, "call-archive"))
    for month in plan.list_folder_months(records):
        upsert_records(archive, records.filter(col("folder_month") == month), month)
    return archive.read()


def call_reject_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each month's records that pass or fail phone number validation, by rejection reason."""
    return plan.audit_rejected_records(TableReader(spark, folder).call_records())


def carrier_call_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly calls, callers and call duration by source and destination carrier."""
    return plan.build_carrier_matrix(TableReader(spark, folder).call_records())


def city_call_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate calls between home cities, resolved from the number segment lists."""
    tables = TableReader(spark, folder)
    return plan.compute_city_flows(
        tables.call_records(), get_segment_cities(tables.codes())
    )


def contact_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each number's retained, gained and lost contacts month over month."""
    return plan.contact_churn(TableReader(spark, folder).call_records())


def pseudonymized_graph_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build the call graph for external analysis, replacing phone numbers with salted digests."""
    records = TableReader(spark, folder).call_records()
    return plan.build_pseudonymized_graph(
        records, plan.list_folder_months(records), get_session_salt(spark)
    )


def _build_pair_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    tables = TableReader(spark, folder)
    records = tables.call_records()
    records_by_month = {
        month: records.filter(col("folder_month") == month)
        for month in plan.list_folder_months(records)
    }
    table = archives.open_pair_table(spark, new_scratch_path(spark, "pair-table"))
    archives.update_pair_table(table, tables.pairs("pairs/calls/"), records_by_month)
    return table
