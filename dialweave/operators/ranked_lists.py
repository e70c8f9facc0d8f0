"""Aggregate (key, member, count) rows into one ranked text list per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor

from dialweave.functions.lists import PAGE_COLUMN, ranked_list
from dialweave.operators.groups import (
    aggregate_small_groups,
    latest_per_key,
    drop_large_groups,
)
from dialweave.operators.ordering import with_row_number_per_key
from dialweave.operators.skew import get_hot_key_threshold

_ENTRIES_PER_PAGE = 256


def build_ranked_lists(
    pairs: DataFrame, key: str, member_col: str, count_col: str, limit: int | None
) -> DataFrame:
    """Aggregate distinct ``pairs`` into ``members``, ``total`` and ``list_text`` per key with at most ``limit`` rows.

    Without a limit, a list may be too large for one row or task. Lists are then paginated into rows of a few hundred
    entries, numbered in ``PAGE_COLUMN``, which ``write_text`` streams into one line.
    """
    if limit is None:
        return _pages(pairs, [key], member_col, count_col)
    return aggregate_small_groups(
        pairs, [key], limit, *_build_list_aggregates(member_col, count_col)
    )


def build_latest_ranked_lists(
    rows: DataFrame,
    keys: Sequence[str],
    member_col: str,
    count_col: str,
    recency_cols: Sequence[str],
    limit: int | None,
) -> DataFrame:
    """Build lists like ``build_ranked_lists``, deduplicating members to their latest row by ``recency_cols``.

    Duplicates and rows with a null ``count_col`` count toward the limit but are excluded from the list.
    """
    if limit is not None:
        rows = drop_large_groups(rows, keys, limit)
    latest = latest_per_key(
        rows.filter(col(count_col).isNotNull()), [*keys, member_col], recency_cols
    )
    if limit is None:
        return _pages(latest, keys, member_col, count_col)
    return latest.groupBy(*keys).agg(*_build_list_aggregates(member_col, count_col))


def _pages(
    pairs: DataFrame, keys: Sequence[str], member_col: str, count_col: str
) -> DataFrame:
    """Rank and paginate each key's entries, distributing hot keys across tasks."""
    ranked = with_row_number_per_key(
        pairs.select(*keys, member_col, count_col),
        keys,
        [desc(count_col), member_col],
        "_place",
    )
    page = floor(
        (col("_place") - 1)
        / min(_ENTRIES_PER_PAGE, get_hot_key_threshold(pairs.sparkSession))
    )
    return ranked.groupBy(*keys, page.alias(PAGE_COLUMN)).agg(
        *_build_list_aggregates(member_col, count_col)
    )


def _build_list_aggregates(member_col: str, count_col: str) -> list[Column]:
    list_text = ranked_list(col(member_col), col(count_col))
    return [
        count("*").alias("members"),
        F.sum(count_col).alias("total"),
        list_text.alias("list_text"),
    ]
