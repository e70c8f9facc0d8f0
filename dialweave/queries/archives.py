"""Queries over the archived ``pair_lines`` and ``list_lines``.

The matching jobs in ``dialweave.jobs.archives`` run the same plans on configured input files and write to output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialweave.plans import archives as plan
from dialweave.sources.tables import TableReader


def pair_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all monthly pair tables, summing counts and periods."""
    return plan.merge_pairs(
        plan.select_valid_pairs(TableReader(spark, folder).pairs(summed=True))
    )


def ranked_peer_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Build a ranked peer list per folder and owner, excluding owners whose line count exceeds the limit."""
    lists = plan.build_peer_lists(TableReader(spark, folder).pairs(summed=True))
    return lists.select(
        "folder",
        "owner",
        col("members").alias("peers"),
        col("list_text").alias("peer_list"),
    )


def inverted_peer_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Build an inverted index from member to ranked owners per folder, excluding members over the size limit."""
    lists = plan.invert_lists(TableReader(spark, folder).lists())
    return lists.select(
        "folder",
        "member",
        col("members").alias("owners"),
        col("list_text").alias("owner_list"),
    )


def list_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entries in each stored list."""
    return plan.list_degrees(TableReader(spark, folder).lists())


def list_entry_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stored text lists into a typed table of entries."""
    return plan.decode_lists(TableReader(spark, folder).lists())


def list_entry_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encode the stored lists in normalized form: no empty entries, no invalid counts and a trailing ``|``."""
    return plan.encode_lists(plan.decode_lists(TableReader(spark, folder).lists()))
