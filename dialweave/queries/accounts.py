"""Chat account queries over ``mobile_visits`` and ``broadband_lines``.

The matching jobs in ``dialweave.jobs.accounts`` run the same plans on configured input files and write to output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialweave.plans import accounts as plan
from dialweave.sources.tables import TableReader


def subscriber_account_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each mobile subscriber and chat account pair."""
    return plan.count_subscriber_accounts(TableReader(spark, folder).visits())


def broadband_account_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each broadband login and chat account pair."""
    return plan.count_login_accounts(TableReader(spark, folder).broadband())


def account_user_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each chat account's subscribers, excluding high-degree accounts and subscribers."""
    return plan.build_user_lists(subscriber_account_counts(spark, folder))


def broadband_mobile_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link broadband logins to mobile subscribers through shared chat accounts."""
    return plan.link_logins_to_subscribers(
        subscriber_account_counts(spark, folder),
        broadband_account_counts(spark, folder),
    )


def shared_account_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top co-user for each of a subject's chat accounts."""
    return plan.find_co_users(
        subscriber_account_counts(spark, folder), TableReader(spark, folder).requests()
    )
