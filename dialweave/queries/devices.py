"""Device and MAC address queries over ``mobile_visits``.

The matching jobs in ``dialweave.jobs.devices`` run the same plans on configured input files and write to output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialweave.plans import devices as plan
from dialweave.sources.key_lists import parse_watched_macs
from dialweave.sources.tables import TableReader


def subscriber_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits per subscriber and device."""
    return plan.device_counts(TableReader(spark, folder).visits())


def subscriber_mac_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the distinct MAC addresses from each subscriber's URLs and referrers."""
    return plan.mac_pairs(TableReader(spark, folder).visits())


def mac_watchlist_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visits whose URL contains a MAC address on the watchlist."""
    tables = TableReader(spark, folder)
    return plan.filter_watched_visits(
        tables.visits(), parse_watched_macs(tables.key_list("macs")), "visit_id"
    )


def subscriber_device_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscriber's device count, primary device and MAC address count."""
    visits = TableReader(spark, folder).visits()
    return plan.build_device_profiles(visits, plan.mac_pairs(visits))


def shared_device_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the subscribers of each shared device using archived and current counts."""
    tables = TableReader(spark, folder)
    return plan.find_shared_devices(tables.visits(), tables.pairs("pairs/devices/"))


def device_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each subscriber's visits, starting a new session at each device change."""
    return plan.sessionize_device_visits(TableReader(spark, folder).visits())


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster subscribers into people or households, linked transitively by shared devices and chat accounts."""
    return plan.cluster_identities(TableReader(spark, folder).visits())
