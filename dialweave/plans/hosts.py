"""Per-host traffic statistics, audience estimates, and detection of phone number and MAC address leaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    year,
)

from dialweave.functions.hardware import TRACKER_SEPARATORS, has_mac
from dialweave.functions.phones import exposes_number
from dialweave.functions.text import is_non_empty, is_known_user, parent_name_of
from dialweave.functions.web import parsed_host, percent_decode, split_host
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.frequent import find_frequent_values, top_k_by_count
from dialweave.operators.lookup import with_group_size
from dialweave.operators.ordering import with_row_number
from dialweave.settings import Reports
from dialweave.sinks.stored_table import MergeOnReadTable

HEAVY_HOST_FRACTION = 0.002
# 8,192 registers: at most 8 KB per summary, and a standard error of 1.2%.
AUDIENCE_SKETCH_BITS = 13


def count_host_visits(visits: DataFrame) -> DataFrame:
    """Count ``visits`` per ``host`` without normalizing host names."""
    return (
        visits.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("visits"))
    )


def top_hosts(visits: DataFrame, count: int = Reports.top_hosts) -> DataFrame:
    """Return the ``count`` most visited hosts, with their rank in ``place``."""
    return top_k_by_count(count_host_visits(visits), "host", "visits", count)


def find_heavy_hosts(
    visits: DataFrame, min_fraction: float = HEAVY_HOST_FRACTION
) -> DataFrame:
    """Find hosts with at least ``min_fraction`` of all visits, using a sketch to avoid counting every host."""
    return find_frequent_values(visits, "host", min_fraction).withColumnsRenamed(
        {"rows": "visits", "all_rows": "all_visits"}
    )


def build_audience_summaries(visits: DataFrame) -> DataFrame:
    """Aggregate ``visits`` and a mergeable subscriber HLL sketch per ``host`` and ``month`` (null if no timestamp)."""
    valid_visits = visits.filter(
        col("host").isNotNull() & is_known_user(col("subscriber"))
    )
    month = (year("visit_ts") * 100 + F.month("visit_ts")).alias("month")
    return valid_visits.groupBy("host", month).agg(
        F.count("*").alias("visits"),
        hll_sketch_agg("subscriber", AUDIENCE_SKETCH_BITS).alias("sketch"),
    )


def open_summary_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the audience summary table. Late-arriving visits merge into their month without rereading the raw log."""

    def merge_summaries(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("host", "month").agg(
            F.sum("visits").alias("visits"), hll_union_agg("sketch").alias("sketch")
        )

    return MergeOnReadTable(spark, path, merge_summaries)


def estimate_audiences(summaries: DataFrame) -> DataFrame:
    """Sum ``visits`` and estimate distinct subscribers per host across all months in ``summaries``."""
    return summaries.groupBy("host").agg(
        F.sum("visits").alias("visits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("audience"),
    )


def decode_visit_fields(visits: DataFrame) -> DataFrame:
    """Percent-decode each URL and referrer, and extract the URL's host with both ``split_host`` and ``parsed_host``."""
    url = col("url")
    return with_columns_no_pushdown(visits, referrer=col("referrer")).select(
        "visit_id",
        percent_decode(url).alias("url_text"),
        percent_decode(col("referrer")).alias("referrer_text"),
        split_host(url).alias("split_host"),
        parsed_host(url).alias("parsed_host"),
    )


def to_typed_broadband(broadband: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return every line with its ``folder`` and an ``accepted`` flag. Parsed fields are null for rejected lines."""
    fields = ("login", "visit_ts", "client_address", "referrer_b64", "url")
    return broadband.select(
        "line_id",
        parent_name_of(col("file_path")).alias("folder"),
        "field_count",
        col("complete").alias("accepted"),
        *(when(col("complete"), col(name)).alias(name) for name in fields),
        *extra_columns,
    )


def find_mac_leaks(visits: DataFrame) -> DataFrame:
    """Find requests with a MAC address in the URL, referrer or cookie, and add the leak count per host."""
    decoded = with_columns_no_pushdown(
        visits.filter(col("host").isNotNull()), referrer=col("referrer")
    )
    texts = [percent_decode(col("url")), percent_decode(col("referrer")), col("cookie")]
    requests = with_columns_no_pushdown(
        decoded, texts=array(*(coalesce(text, lit("")) for text in texts))
    )
    mac_in_url, mac_in_referrer, mac_in_cookie = (
        has_mac(col("texts")[i], TRACKER_SEPARATORS) for i in range(len(texts))
    )
    leaks = requests.filter(mac_in_url | mac_in_referrer | mac_in_cookie).select(
        "visit_id", "host", array_join("texts", "|").alias("detail")
    )
    return with_group_size(leaks, "host", "host_total").select(
        "visit_id", "host", "host_total", "detail"
    )


def find_phone_leaks(broadband: DataFrame) -> DataFrame:
    """Find lines whose URL (the last field) exposes a phone number, and add the leak count per host."""
    url = col("last_field")
    leaks = broadband.filter(exposes_number(url)).select(
        "line_id", parsed_host(url).alias("host"), url.alias("url")
    )
    return with_group_size(leaks, "host", "host_total").select(
        "line_id", "host", "host_total", "url"
    )


def rank_host_exposure(visits: DataFrame, broadband: DataFrame) -> DataFrame:
    """Rank hosts across both networks by request count, and count the requests that expose a phone number."""
    url = col("url")
    hosts = (
        visits.select("url")
        .union(broadband.select("url"))
        .filter(is_non_empty(url))
        .groupBy(parsed_host(url).alias("host"))
        .agg(
            F.count("*").alias("requests"),
            count_if(exposes_number(url)).alias("exposing"),
        )
        .withColumn("exposed_share", col("exposing") / col("requests"))
    )
    return with_row_number(hosts, [desc("requests"), asc("host")], "place")
