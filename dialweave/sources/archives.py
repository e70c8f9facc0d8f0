"""Parsers for the two interchange formats used between jobs: pair lines and list lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    split,
    substring_index,
)

from dialweave.functions.lists import entry_count_text, entry_member, split_entries
from dialweave.functions.text import (
    field_at,
    folder_of,
    parent_name_of,
    parse_count,
    parse_sum,
    split_fields,
)
from dialweave.operators.columns import with_columns_no_pushdown


def parse_pairs(lines: DataFrame, summed: bool = False) -> DataFrame:
    """Parse tab-separated ``owner``, ``peer``, ``total`` and optional ``periods``. Unparseable counts become null.

    A line is ``complete`` if it has at least three fields, and ``valid`` if every count present also parses. Feed
    counts are limited to nine digits, but ``summed`` lines may come from a merge and so hold any 64-bit value. A line
    with a count above the applicable limit is flagged ``oversized``.
    """
    parse_number = parse_sum if summed else parse_count
    owner, peer, total, periods = (
        field_at(col("fields"), position) for position in range(1, 5)
    )

    def is_oversized(name: str, text: Column) -> Column:
        return col(name).isNull() & coalesce(text.rlike(r"\A[0-9]+\z"), lit(False))

    split_df = with_columns_no_pushdown(lines, fields=split_fields(col("line")))
    return with_columns_no_pushdown(
        split_df, total=parse_number(total), periods=parse_number(periods)
    ).select(
        "line_id",
        folder_of(col("file_path")).alias("folder"),
        owner.alias("owner"),
        peer.alias("peer"),
        "total",
        "periods",
        total.isNotNull().alias("complete"),
        (
            col("total").isNotNull() & (col("periods").isNotNull() | periods.isNull())
        ).alias("valid"),
        (is_oversized("total", total) | is_oversized("periods", periods)).alias(
            "oversized"
        ),
    )


def parse_lists(lines: DataFrame) -> DataFrame:
    """Parse tab-separated ``owner`` and ``list_text``. ``complete`` lines have a non-empty field after the owner.

    ``period`` is the name of the file's parent directory.
    """
    return lines.select(
        "line_id",
        folder_of(col("file_path")).alias("folder"),
        parent_name_of(col("file_path")).alias("period"),
        substring_index("line", "\t", 1).alias("owner"),
        get(split("line", "\t", 3), 1).alias("list_text"),
        col("line").rlike(r"\t[^\t]").alias("complete"),
    )


def explode_list_entries(lists: DataFrame, summed: bool = False) -> DataFrame:
    """Return one row per non-empty entry, with its 1-based ``entry_no``, ``member`` and ``calls`` count.

    As in pair lines, counts are limited to nine digits unless ``summed`` is set.
    """
    parse_number = parse_sum if summed else parse_count
    entries_df = lists.select(
        "*", posexplode(split_entries(col("list_text"))).alias("index", "entry")
    )
    return entries_df.withColumns(
        {
            "entry_no": col("index") + 1,
            "member": entry_member(col("entry")),
            "calls": parse_number(entry_count_text(col("entry"))),
        }
    ).drop("index", "entry", "list_text")
