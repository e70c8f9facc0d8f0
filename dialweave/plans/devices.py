"""Link subscribers to the devices and MAC addresses found in their visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    struct,
    when,
)

from dialweave.functions.hardware import TRACKER_SEPARATORS, canonical_mac, last_mac
from dialweave.functions.text import is_non_empty, is_known_user
from dialweave.functions.web import percent_decode
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.graph.components import connected_components
from dialweave.operators.groups import drop_large_groups
from dialweave.operators.lookup import join_lookup
from dialweave.operators.ordering import with_run_number
from dialweave.operators.ranked_lists import build_ranked_lists
from dialweave.plans.accounts import extract_mobile_accounts
from dialweave.settings import SIZE_LIMIT, AccountRule


def device_counts(visits: DataFrame) -> DataFrame:
    """Count ``visits`` per ``subscriber`` and ``device_id``, excluding only rows where either is blank."""
    valid_visits = visits.filter(
        is_non_empty(col("subscriber")) & is_non_empty(col("device_id"))
    )
    return valid_visits.groupBy("subscriber", "device_id").agg(
        count("*").alias("visits")
    )


def mac_pairs(visits: DataFrame) -> DataFrame:
    """Extract distinct ``subscriber`` and canonical ``mac`` pairs from raw URLs and referrers."""
    urls = visits.dropna(subset="subscriber").select(
        "subscriber", explode(array("url", "referrer")).alias("text")
    )
    with_mac = with_columns_no_pushdown(urls, mac=last_mac(col("text"))).dropna(
        subset="mac"
    )
    return with_mac.select(
        "subscriber", canonical_mac(col("mac")).alias("mac")
    ).distinct()


def filter_watched_visits(
    visits: DataFrame, watch_list: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return ``extra_cols``, ``subscriber`` and ``mac`` for visits whose decoded URL contains a watched MAC address.

    The address must match the format used in ``watch_list`` exactly. ``visits`` may be a streaming DataFrame.
    """
    mac = last_mac(percent_decode(col("url")), TRACKER_SEPARATORS)
    with_mac = with_columns_no_pushdown(
        visits.dropna(subset="subscriber"), mac=mac
    ).dropna(subset="mac")
    return join_lookup(
        with_mac.select(*extra_cols, "subscriber", "mac"),
        watch_list,
        "mac",
        "left_semi",
    )


def build_device_profiles(visits: DataFrame, mac_pairs: DataFrame) -> DataFrame:
    """Compute each known subscriber's ``devices`` count, most used device and ``macs`` count.

    ``mac_pairs`` is the output of ``mac_pairs``.
    """
    visit_counts = visits.groupBy(
        "subscriber", nullif("device_id", lit("")).alias("device_id")
    ).count()
    most_used = F.min(
        when(col("device_id").isNotNull(), struct(-col("count"), "device_id", "count"))
    )
    return (
        visit_counts.unionByName(mac_pairs, allowMissingColumns=True)
        .filter(is_known_user(col("subscriber")))
        .groupBy("subscriber")
        .agg(
            count("device_id").alias("devices"),
            most_used["device_id"].alias("main_device"),
            coalesce(most_used["count"], lit(0)).alias("main_visits"),
            count("mac").alias("macs"),
        )
    )


def find_shared_devices(
    visits: DataFrame, archive: DataFrame, limit: int = SIZE_LIMIT
) -> DataFrame:
    """Rank the subscribers of each device with 2 to ``limit`` subscribers, combining visits and archived pairs."""
    archived = archive.select("owner", "peer", "total").toDF(
        "subscriber", "device_id", "visits"
    )
    current = visits.select("subscriber", "device_id", lit(1).alias("visits"))
    counts = (
        current.unionByName(archived.dropna(subset="visits"))
        .filter(is_known_user(col("subscriber")) & is_non_empty(col("device_id")))
        .groupBy("subscriber", "device_id")
        .agg(F.sum("visits").alias("visits"))
    )
    lists = build_ranked_lists(counts, "device_id", "subscriber", "visits", limit)
    return lists.filter(col("members") > 1).select(
        "device_id",
        col("members").alias("subscribers"),
        col("total").alias("visits"),
        col("list_text").alias("user_list"),
    )


def sessionize_device_visits(visits: DataFrame) -> DataFrame:
    """Group each subscriber's consecutive visits from the same device into sessions, with ``spell_no`` from 1."""
    is_valid = (
        is_known_user(col("subscriber"))
        & is_non_empty(col("device_id"))
        & col("visit_ts").isNotNull()
    )
    order_cols = ["visit_ts", "visit_id", "device_id"]
    return (
        with_run_number(
            visits.filter(is_valid).select("subscriber", *order_cols),
            "subscriber",
            order_cols,
            "device_id",
            "spell_no",
        )
        .groupBy("subscriber", "spell_no", "device_id")
        .agg(
            F.min("visit_ts").alias("first_seen"),
            F.max("visit_ts").alias("last_seen"),
            count("*").alias("visits"),
        )
    )


def cluster_identities(
    visits: DataFrame, rule: AccountRule = AccountRule(), limit: int = SIZE_LIMIT
) -> DataFrame:
    """Cluster all known subscribers using connected components over shared devices and accounts.

    Users of a device or account are each linked to its minimum subscriber ID rather than pairwise.
    """
    known_visits = visits.filter(is_known_user(col("subscriber")))
    devices = known_visits.filter(is_non_empty(col("device_id"))).select(
        "subscriber", "device_id"
    )
    accounts = extract_mobile_accounts(visits, rule).select("subscriber", "account")
    link_keys = ["device_id", "account"]
    memberships = drop_large_groups(
        devices.unionByName(accounts, allowMissingColumns=True).distinct(),
        link_keys,
        limit,
    )
    edges = memberships.select(
        F.min("subscriber").over(Window.partitionBy(*link_keys)), "subscriber"
    ).toDF("low", "high")
    clusters = connected_components(edges.filter(col("low") != col("high")).distinct())
    return (
        known_visits.select("subscriber")
        .distinct()
        .join(clusters.withColumnRenamed("node", "subscriber"), "subscriber", "left")
        .select(
            "subscriber",
            coalesce("component", "subscriber").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
