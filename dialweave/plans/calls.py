"""Aggregate call records into pair counts, contact lists and traffic reports."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from dialweave.functions.digests import salted_digest
from dialweave.functions.lists import ranked_list
from dialweave.functions.phones import (
    strip_dial_prefix,
    carrier_of,
    has_min_length,
    is_mobile,
    number_segment,
)
from dialweave.functions.text import is_non_empty
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.groups import aggregate_small_groups
from dialweave.operators.lookup import LookupTable
from dialweave.operators.pairs import symmetrize_pair_counts, canonicalize_pairs
from dialweave.settings import SIZE_LIMIT

KEPT = "kept"
UNKNOWN_CITY = "unknown"

_BITS_PER_WORD = 63


class PeriodSplit(NamedTuple):
    """Call records split into earlier monthly folders (``history``) and the latest one (``recent``)."""

    history: DataFrame
    recent: DataFrame


def is_mobile_call() -> Column:
    """Check whether both caller and callee are mobile numbers, ignoring dial prefixes."""
    return is_mobile(strip_dial_prefix(col("caller"))) & is_mobile(
        strip_dial_prefix(col("callee"))
    )


def filter_mobile_calls(records: DataFrame) -> DataFrame:
    """Strip dial prefixes and keep only mobile-to-mobile calls."""
    caller, callee = col("caller"), col("callee")
    normalized = with_columns_no_pushdown(
        records, caller=strip_dial_prefix(caller), callee=strip_dial_prefix(callee)
    )
    return normalized.filter(is_mobile(caller) & is_mobile(callee))


def to_undirected_calls(records: DataFrame) -> DataFrame:
    """Return mobile calls with caller and callee replaced by the canonical pair ``low`` and ``high``."""
    return canonicalize_pairs(filter_mobile_calls(records), "caller", "callee")


def get_contact_calls(records: DataFrame) -> DataFrame:
    """Return undirected calls, excluding self-calls."""
    return to_undirected_calls(records).filter(col("low") != col("high"))


def build_contact_edges(records: DataFrame) -> DataFrame:
    """Build the call graph's edge list, with one edge per pair of numbers that share a call."""
    return get_contact_calls(records).select("low", "high").distinct()


def list_folder_months(records: DataFrame) -> list[int]:
    """Return the distinct folder months, oldest first."""
    return sorted(
        row.folder_month for row in records.select("folder_month").distinct().collect()
    )


def get_latest_month(records: DataFrame) -> Column:
    """Return the latest folder month as a literal to enable partition pruning."""
    return lit(records.agg(F.max("folder_month")).first()[0])


def split_history_and_recent(records: DataFrame) -> PeriodSplit:
    """Split at the latest folder month that has any records, valid or not."""
    latest_month = get_latest_month(records)
    return PeriodSplit(
        records.filter(col("folder_month") < latest_month),
        records.filter(col("folder_month") == latest_month),
    )


def count_monthly_pair_calls(records: DataFrame) -> DataFrame:
    """Count ``calls`` per ``folder_month``, ``number`` and ``peer``, with ``periods`` set to 1."""
    pairs = (
        to_undirected_calls(records)
        .groupBy("folder_month", "low", "high")
        .agg(count("*").alias("calls"))
    )
    return symmetrize_pair_counts(pairs, "number", "peer", "calls").select(
        "folder_month",
        "number",
        "peer",
        "calls",
        lit(1).cast("bigint").alias("periods"),
    )


def count_total_pair_calls(records: DataFrame, months: Sequence[int]) -> DataFrame:
    """Count ``calls`` and active ``periods`` per ``number`` and ``peer`` across all ``months`` in the records."""
    return symmetrize_pair_counts(
        _count_calls_and_periods(to_undirected_calls(records), months),
        "number",
        "peer",
        "calls",
    )


def rank_contacts(pairs: DataFrame, limit: int = SIZE_LIMIT) -> DataFrame:
    """Rank each number's peers ``by_calls`` and ``by_months``.

    Hubs (numbers with more than ``limit`` peers) get no row of their own but still appear in other numbers' lists.
    """
    return aggregate_small_groups(
        pairs,
        ["number"],
        limit,
        count("*").alias("peers"),
        F.sum("calls").alias("calls"),
        ranked_list(col("peer"), col("calls")).alias("by_calls"),
        ranked_list(col("peer"), col("periods")).alias("by_months"),
    )


def with_outcome(records: DataFrame) -> DataFrame:
    """Add an ``outcome`` column holding ``kept`` or the first phone number validation rule the record fails."""
    caller, callee = col("caller"), col("callee")
    return records.withColumn(
        "outcome",
        when(~(is_non_empty(caller) & is_non_empty(callee)), "missing")
        .when(~(has_min_length(caller) & has_min_length(callee)), "too_short")
        .when(~is_mobile_call(), "unlisted_prefix")
        .otherwise(KEPT),
    )


def audit_rejected_records(records: DataFrame) -> DataFrame:
    """Compute the record count, distinct ID count and share of the monthly total per month and outcome."""
    counts = (
        with_outcome(records)
        .groupBy("folder_month", "outcome")
        .agg(
            count("*").alias("records"),
            count_distinct("record_id").alias("distinct_ids"),
        )
    )
    month_total = F.sum("records").over(Window.partitionBy("folder_month"))
    return counts.withColumn("month_share", col("records") / month_total)


def build_carrier_matrix(records: DataFrame) -> DataFrame:
    """Aggregate calls, distinct callers and talk time by month, caller carrier and callee carrier."""
    carriers = [
        carrier_of(col(col_name)).alias(f"{col_name}_carrier")
        for col_name in ("caller", "callee")
    ]
    return (
        filter_mobile_calls(records)
        .groupBy("folder_month", *carriers)
        .agg(
            count("*").alias("calls"),
            count_distinct("caller").alias("callers"),
            F.sum(greatest("duration_s", lit(0))).alias("talk_seconds"),
        )
    )


def compute_city_flows(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Count calls and distinct number pairs between cities. ``cities`` must have one ``city`` per ``segment``."""
    pairs = filter_mobile_calls(records).groupBy("caller", "callee").count()
    segments = pairs.select(
        *(
            number_segment(col(col_name)).alias(col_name)
            for col_name in ("caller", "callee")
        ),
        "count",
    )
    with_cities = LookupTable(cities, "segment").attach_each(
        segments, {"caller": "_from", "callee": "_to"}, "left"
    )
    flows = with_cities.groupBy(
        coalesce("city_from", lit(UNKNOWN_CITY)).alias("caller_city"),
        coalesce("city_to", lit(UNKNOWN_CITY)).alias("callee_city"),
    ).agg(F.sum("count").alias("calls"), count("*").alias("number_pairs"))
    return flows.withColumn(
        "outgoing_share",
        col("calls") / F.sum("calls").over(Window.partitionBy("caller_city")),
    )


def contact_churn(records: DataFrame) -> DataFrame:
    """Count contacts ``kept``, ``gained`` and ``lost`` per number between consecutive monthly folders."""
    months = list_folder_months(records)
    if len(months) < 2:
        return records.sparkSession.createDataFrame(
            [],
            "folder_month int, number string, kept bigint, gained bigint, lost bigint",
        )
    monthly_activity = (
        get_contact_calls(records)
        .groupBy("low", "high")
        .agg(
            *(
                bool_or(col("folder_month") == month).alias(f"in_{month}")
                for month in months
            )
        )
    )
    transitions = [
        struct(
            lit(month).alias("folder_month"),
            col(f"in_{prev_month}").alias("was"),
            col(f"in_{month}").alias("now"),
        )
        for prev_month, month in pairwise(months)
    ]
    was_active, is_active = col("was"), col("now")
    return (
        monthly_activity.select("low", "high", inline(array(*transitions)))
        .filter(was_active | is_active)
        .withColumn("number", explode(array("low", "high")))
        .groupBy("folder_month", "number")
        .agg(
            count_if(was_active & is_active).alias("kept"),
            count_if(~was_active).alias("gained"),
            count_if(~is_active).alias("lost"),
        )
    )


def build_pseudonymized_graph(
    records: DataFrame, months: Sequence[int], salt: str
) -> DataFrame:
    """Build the weighted call graph, replacing phone numbers with salted SHA-256 tokens after aggregation."""
    tokens = _count_calls_and_periods(get_contact_calls(records), months).withColumns(
        {
            col_name: salted_digest(col(col_name), "sha256", salt)
            for col_name in ("low", "high")
        }
    )
    return tokens.select(
        least("low", "high").alias("token_a"),
        greatest("low", "high").alias("token_b"),
        "calls",
        col("periods").alias("active_months"),
    )


def _count_calls_and_periods(calls: DataFrame, months: Sequence[int]) -> DataFrame:
    """Count calls and distinct months per pair in a single shuffle, using a bitmask over all ``months``."""
    folder_month = col("folder_month")
    periods = lit(0).cast("bigint")
    for start in range(0, len(months), _BITS_PER_WORD):
        month_chunk = months[start : start + _BITS_PER_WORD]
        month_bit = coalesce(
            *(
                when(folder_month == month, 1 << bit_index)
                for bit_index, month in enumerate(month_chunk)
            ),
            lit(0),
        )
        periods += bit_count(bit_or(month_bit))
    return calls.groupBy("low", "high").agg(
        count("*").alias("calls"), periods.alias("periods")
    )
