"""Merge pair tables and convert between pair tables, ranked lists and typed entries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    raise_error,
    size,
    try_sum,
    when,
)

from dialweave.functions.lists import format_entry, concat_ordered, split_entries
from dialweave.operators.lookup import with_group_size
from dialweave.operators.ordering import with_row_number_per_key
from dialweave.operators.ranked_lists import (
    build_ranked_lists,
    build_latest_ranked_lists,
)
from dialweave.plans.calls import count_monthly_pair_calls
from dialweave.settings import SIZE_LIMIT
from dialweave.sinks.stored_table import MergeOnReadTable
from dialweave.sources.archives import explode_list_entries

ARCHIVE_LOAD_ID = "archive"


def merge_pairs(pairs: DataFrame) -> DataFrame:
    """Sum ``total`` and ``periods`` per ``owner`` and ``peer``. ``periods`` stays null if all its inputs are null.

    A 64-bit overflow fails the job, even when ANSI mode is disabled.
    """
    ansi_disabled = (
        pairs.sparkSession.conf.get("spark.sql.ansi.enabled").lower() == "false"
    )
    sum_func = _checked_sum if ansi_disabled else F.sum
    return pairs.groupBy("owner", "peer").agg(
        *(sum_func(name).alias(name) for name in ("total", "periods"))
    )


def _checked_sum(name: str) -> Column:
    return when(
        count(name) > 0,
        coalesce(try_sum(name), raise_error(f"overflow in a sum of {name}")),
    )


def select_valid_pairs(pair_lines: DataFrame) -> DataFrame:
    return pair_lines.filter("valid").select("owner", "peer", "total", "periods")


def open_pair_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the pair table, which has columns ``owner``, ``peer``, ``total`` and ``periods``."""
    return MergeOnReadTable(spark, path, merge_pairs)


def update_pair_table(
    table: MergeOnReadTable,
    archive: DataFrame,
    records_by_month: Mapping[int, DataFrame],
) -> list[str]:
    """Merge the archived pairs, then each month's call records, without rereading data that is already loaded.

    Returns the IDs of the new loads. Each month is merged only once, so pass it only after its folder is complete.
    """
    new_load_ids = (
        [ARCHIVE_LOAD_ID]
        if table.merge(select_valid_pairs(archive), ARCHIVE_LOAD_ID)
        else []
    )
    for month in sorted(records_by_month):
        counts = count_monthly_pair_calls(records_by_month[month])
        pairs = counts.select(
            col("number").alias("owner"), "peer", col("calls").alias("total"), "periods"
        )
        if table.merge(pairs, str(month), one_per_key=True):
            new_load_ids.append(str(month))
    return new_load_ids


def rank_pairs(pairs: DataFrame) -> DataFrame:
    """Add the per-owner ``peers`` count and the ranks ``calls_place`` and ``periods_place`` to merged pairs.

    No group size limit is applied. Null periods rank last.
    """
    with_peer_counts = with_group_size(pairs, "owner", "peers")
    ranked_by_calls = with_row_number_per_key(
        with_peer_counts, ["owner"], [desc("total"), "peer"], "calls_place"
    )
    return with_row_number_per_key(
        ranked_by_calls,
        ["owner"],
        [desc_nulls_last("periods"), "peer"],
        "periods_place",
    )


def build_owner_lists(
    pairs: DataFrame, limit: int | None = SIZE_LIMIT, rank_by: str = "total"
) -> DataFrame:
    """Build a ranked ``list_text`` per ``owner`` from merged pairs. Null periods are listed as 0."""
    return build_ranked_lists(
        pairs.fillna(0, rank_by), "owner", "peer", rank_by, limit
    ).drop("members", "total")


def build_peer_lists(
    pair_lines: DataFrame, limit: int | None = SIZE_LIMIT, rank_by: str = "total"
) -> DataFrame:
    """Build a ranked peer list per ``folder`` and ``owner``, keeping the latest count for duplicate pairs."""
    return build_latest_ranked_lists(
        pair_lines.filter("complete"),
        ["owner", "folder"],
        "peer",
        rank_by,
        ["line_id"],
        limit,
    )


def invert_lists(lists: DataFrame, limit: int | None = SIZE_LIMIT) -> DataFrame:
    """Build an inverted index from each ``folder`` and ``member`` to the ranked owners that list the member."""
    entries = explode_list_entries(lists, summed=True)
    order_cols = ["line_id", "entry_no"]
    return build_latest_ranked_lists(
        entries, ["member", "folder"], "owner", "calls", order_cols, limit
    )


def list_degrees(lists: DataFrame) -> DataFrame:
    """Count the ``entries`` in each line."""
    return lists.select(
        "line_id",
        "owner",
        size(split_entries(col("list_text"))).cast("bigint").alias("entries"),
    )


def decode_lists(lists: DataFrame) -> DataFrame:
    """Parse lists into one typed row per entry."""
    return explode_list_entries(lists).select(
        "line_id", "entry_no", "owner", "member", "calls"
    )


def encode_lists(entries: DataFrame) -> DataFrame:
    """Serialize entries into lists, reversing ``decode_lists``. Each group's size is bounded by its source line."""
    list_text = concat_ordered(
        format_entry(col("member"), col("calls")), col("entry_no")
    )
    return entries.groupBy("line_id", "owner").agg(list_text.alias("list_text"))
