"""Web host and URL queries over ``mobile_visits`` and ``broadband_lines``.

The matching jobs in ``dialweave.jobs.hosts`` run the same plans on configured input files and write to output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialweave.plans import hosts as plan
from dialweave.scratch import new_scratch_path
from dialweave.sources.tables import TableReader


def host_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits per host."""
    return plan.count_host_visits(TableReader(spark, folder).visits())


def top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100,000 hosts, ranked by visit count."""
    return plan.top_hosts(TableReader(spark, folder).visits())


def approx_heavy_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (hosts with at least 0.2% of all visits) without computing a count for every host."""
    return plan.find_heavy_hosts(TableReader(spark, folder).visits())


def approx_host_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each host's distinct subscriber count from stored monthly sketches."""
    table = plan.open_summary_table(
        spark, new_scratch_path(spark, "audience-summaries")
    )
    table.merge(
        plan.build_audience_summaries(TableReader(spark, folder).visits()),
        "mobile_visits",
        one_per_key=True,
    )
    return plan.estimate_audiences(table.read())


def visit_field_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each visit's URL and referrer and extract the URL's host. Malformed values do not fail the query."""
    return plan.decode_visit_fields(TableReader(spark, folder).visits())


def broadband_line_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw broadband lines into typed rows, flagging lines that are too short."""
    return plan.to_typed_broadband(TableReader(spark, folder).broadband())


def mac_leak_host_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that leak a MAC address, with the leak count per host."""
    return plan.find_mac_leaks(TableReader(spark, folder).visits())


def phone_leak_host_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the broadband URLs that leak a phone number, with the leak count per host."""
    return plan.find_phone_leaks(TableReader(spark, folder).broadband())


def host_exposure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank hosts by mobile and broadband request count, with the count of requests that leak a phone number."""
    tables = TableReader(spark, folder)
    return plan.rank_host_exposure(tables.visits(), tables.broadband())
