"""Extract chat accounts from the referrers of image host requests and link them to users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    desc,
    least,
    size,
    sort_array,
    struct,
)

from dialweave.functions.text import contains_any, is_known_user
from dialweave.functions.web import parameter_value, split_host
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.groups import aggregate_small_groups, drop_large_groups
from dialweave.operators.lookup import LookupTable, join_lookup
from dialweave.operators.ordering import with_row_number_per_key
from dialweave.operators.ranked_lists import build_ranked_lists
from dialweave.scratch import checkpoint
from dialweave.settings import SIZE_LIMIT, AccountRule
from dialweave.sources.subjects import get_subject_cases


def extract_mobile_accounts(
    visits: DataFrame, rule: AccountRule = AccountRule()
) -> DataFrame:
    """Return the visits that have a known subscriber and an extracted ``account``."""
    return _extract_accounts(visits, "subscriber", col("host"), rule)


def count_subscriber_accounts(
    visits: DataFrame, rule: AccountRule = AccountRule()
) -> DataFrame:
    """Count ``sightings`` per ``subscriber`` and ``account``."""
    return (
        extract_mobile_accounts(visits, rule)
        .groupBy("subscriber", "account")
        .agg(count("*").alias("sightings"))
    )


def count_login_accounts(
    broadband: DataFrame, rule: AccountRule = AccountRule()
) -> DataFrame:
    """Count ``sightings`` per broadband ``login`` and ``account``."""
    account_visits = _extract_accounts(broadband, "login", split_host(col("url")), rule)
    return account_visits.groupBy("login", "account").agg(count("*").alias("sightings"))


def build_account_lists(counts: DataFrame, limit: int = SIZE_LIMIT) -> DataFrame:
    """Build a ranked ``account_list`` for each subscriber with at most ``limit`` accounts."""
    lists = build_ranked_lists(counts, "subscriber", "account", "sightings", limit)
    return lists.select("subscriber", col("list_text").alias("account_list"))


def build_user_lists(counts: DataFrame, limit: int = SIZE_LIMIT) -> DataFrame:
    """Build a ranked subscriber list for each account.

    Subscribers with more than ``limit`` accounts are dropped first, then accounts with more than ``limit`` subscribers.
    """
    filtered_counts = drop_large_groups(counts, ["subscriber"], limit)
    return build_ranked_lists(
        filtered_counts, "account", "subscriber", "sightings", limit
    ).select(
        "account",
        col("members").alias("subscribers"),
        col("total").alias("sightings"),
        col("list_text").alias("user_list"),
    )


def link_logins_to_subscribers(
    mobile_counts: DataFrame, broadband_counts: DataFrame, limit: int = SIZE_LIMIT
) -> DataFrame:
    """Link logins to subscribers through shared accounts, using each network's sighting counts.

    Accounts with more than ``limit`` users on either network are excluded. Each account contributes the smaller of
    its two counts to ``strength``.
    """
    mobile_accounts = drop_large_groups(
        mobile_counts, ["account"], limit
    ).withColumnRenamed("sightings", "on_phone")
    broadband_accounts = drop_large_groups(
        broadband_counts, ["account"], limit
    ).withColumnRenamed("sightings", "at_home")
    return (
        broadband_accounts.join(mobile_accounts, "account")
        .groupBy("login", "subscriber")
        .agg(
            count("*").alias("accounts"),
            F.sum(least("at_home", "on_phone")).alias("strength"),
        )
    )


def find_co_users(
    counts: DataFrame, requests: DataFrame, limit: int = SIZE_LIMIT
) -> DataFrame:
    """Find the most frequent other user of each account that a subject uses.

    ``account_place`` is the rank of the subject's least used account that yields the ``co_user``, and
    ``label_no`` numbers a subject's co-users from 0 by descending ``account_place``. Accounts with more than
    ``limit`` users yield no co-user.
    """
    counts = checkpoint(counts)
    subject_accounts = join_lookup(
        counts.withColumnRenamed("subscriber", "subject"),
        get_subject_cases(requests),
        "subject",
    )
    ranked = with_row_number_per_key(
        subject_accounts, ["subject"], [desc("sightings"), "account"], "account_place"
    )
    labels = (
        LookupTable(_get_top_two_users(counts, limit), "account")
        .attach(ranked)
        .groupBy(
            "subject",
            array_remove("users", col("subject"))[0].alias("co_user"),
            "caseid",
        )
        .agg(F.max("account_place").alias("account_place"))
    )
    numbered = with_row_number_per_key(
        labels, ["subject"], [desc("account_place")], "label_no"
    )
    return numbered.withColumn("label_no", col("label_no") - 1)


def _get_top_two_users(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top two ``users`` of each shared account, so at least one differs from any given subject."""
    ranked_users = sort_array(collect_list(struct(-col("sightings"), "subscriber")))[
        "subscriber"
    ]
    top_two = aggregate_small_groups(
        counts, ["account"], limit, F.slice(ranked_users, 1, 2).alias("users")
    )
    return top_two.filter(size("users") == 2)


def _extract_accounts(
    rows: DataFrame, user_col: str, host: Column, rule: AccountRule
) -> DataFrame:
    image_requests = rows.filter(
        is_known_user(col(user_col)) & contains_any(host, rule.hosts)
    )
    decoded = with_columns_no_pushdown(image_requests, referrer=col("referrer"))
    return with_columns_no_pushdown(
        decoded, account=parameter_value(col("referrer"), rule.parameter)
    ).dropna(subset="account")
