"""Erase requested numbers from the pair and list archives, leaving all other data unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from dialweave.functions.lists import entry_member
from dialweave.functions.text import field_at
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.lookup import LookupTable
from dialweave.sources.subjects import get_subject_numbers


def get_numbers_to_erase(requests: DataFrame) -> LookupTable:
    """Return a lookup table of requested numbers, excluding empty strings, which would match empty archive fields."""
    return LookupTable(
        get_subject_numbers(requests).filter(col("subject") != ""), "subject"
    )


def cleaned_pair_lines(lines: DataFrame, numbers: LookupTable) -> DataFrame:
    """Drop pair lines whose owner or peer is in ``numbers``, and set ``entries_cut`` to 0 on the rest."""
    parsed_lines = lines.withColumns(
        {"owner": field_at(_fields(), 1), "peer": field_at(_fields(), 2)}
    )
    return numbers.missing(parsed_lines, "owner", "peer").select(
        *lines.columns, lit(0).cast("bigint").alias("entries_cut")
    )


def cleaned_list_lines(lines: DataFrame, numbers: LookupTable) -> DataFrame:
    """Drop list lines owned by ``numbers`` and remove matching entries from the rest, counted in ``entries_cut``.

    Only the positions of entries to remove are aggregated per line, so lines without a match are never rebuilt.
    """
    retained_lines = numbers.missing(
        lines.withColumn("owner", field_at(_fields(), 1)), "owner"
    )
    entries = lines.select("line_id", posexplode(_pieces()).alias("place", "piece"))
    matches = numbers.matching(
        entries.select("line_id", "place", entry_member(col("piece")).alias("subject"))
    )
    removals = LookupTable(
        matches.groupBy("line_id").agg(collect_list("place").alias("cut")), "line_id"
    )
    has_match = col("cut").isNotNull()
    annotated_lines = with_columns_no_pushdown(
        removals.attach(retained_lines, how="left"), pieces=when(has_match, _pieces())
    )
    updates = {
        "line": when(
            has_match, _remove_line_segments(col("pieces"), col("cut"))
        ).otherwise(col("line")),
        "entries_cut": when(has_match, size("cut")).otherwise(0).cast("bigint"),
    }
    return annotated_lines.withColumns(updates).select(*lines.columns, "entries_cut")


def _fields() -> Column:
    """Split ``line`` into its first two tab-separated fields and the remainder."""
    return split("line", "\t", 3)


def _pieces() -> Column:
    return split(field_at(_fields(), 2), r"\|")


def _remove_line_segments(segments: Column, removed_indices: Column) -> Column:
    """Rebuild the line without the given segments and their trailing ``|``. The last segment has no delimiter."""
    last_index = size(segments) - 1
    retained_indices = array_except(sequence(lit(0), last_index), removed_indices)
    parts = transform(
        retained_indices,
        lambda i: concat(segments[i], when(i < last_index, "|").otherwise("")),
    )
    return concat_ws(
        "\t", field_at(_fields(), 1), array_join(parts, ""), field_at(_fields(), 3)
    )
