"""Parsing and serialization of lists in the ``member:count|member:count|`` format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    get,
    lit,
    sort_array,
    split,
    struct,
    substring_index,
)

# Column holding the zero-based page index when a long list is split across multiple rows.
PAGE_COLUMN = "_page"


def split_entries(list_text: Column) -> Column:
    """Split a serialized list into its non-empty entries. Return an empty array for null input."""
    return array_remove(split(coalesce(list_text, lit("")), r"\|"), "")


def entry_member(entry: Column) -> Column:
    return substring_index(entry, ":", 1)


def entry_count_text(entry: Column) -> Column:
    return get(split(entry, ":", 3), 1)


def format_entry(*parts: Column) -> Column:
    """Format ``parts`` as an ``a:b|`` entry. Null parts become empty strings."""
    string_parts = [coalesce(part.cast("string"), lit("")) for part in parts]
    return concat(concat_ws(":", *string_parts), lit("|"))


def concat_ordered(text: Column, *order: Column) -> Column:
    """Concatenate a group's ``text`` values, sorted ascending by ``order``. Use only on groups of bounded size."""
    sort_keys = [key.alias(f"key_{index}") for index, key in enumerate(order)]
    return array_join(
        sort_array(collect_list(struct(*sort_keys, text.alias("text"))))["text"], ""
    )


def ranked_list(member: Column, count: Column) -> Column:
    """Aggregate a group into a list sorted by descending count, then by member. Use only on groups of bounded size."""
    return concat_ordered(format_entry(member, count), -count, member)
