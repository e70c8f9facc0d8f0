"""Per-key top-N, deduplication and size limits that prune each group before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, desc, row_number, struct

from dialweave.operators.lookup import LookupTable
from dialweave.scratch import checkpoint


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so each task shuffles at most ``n`` rows for a hot key.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row: the one with the greatest values in the ``order`` columns."""
    return first_per_key(rows, keys, [desc(name) for name in order])


def drop_large_groups(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Drop groups with more than ``limit`` rows. The result is partitioned by key."""
    with_sizes = _truncate_large_groups(rows, keys, limit).withColumn(
        "_size", count("*").over(Window.partitionBy(*keys))
    )
    return with_sizes.filter(col("_size") <= limit).drop("_size")


def aggregate_small_groups(
    rows: DataFrame, keys: Sequence[str], limit: int, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates``, which may include ``collect_list``, for each group with at most ``limit`` rows."""
    groups = (
        _truncate_large_groups(rows, keys, limit)
        .groupBy(*keys)
        .agg(*aggregates, count("*").alias("_size"))
    )
    return groups.filter(col("_size") <= limit).drop("_size")


def collect_bounded_arrays(
    rows: DataFrame, key: str, value_col: str, limit: int, output_col: str
) -> DataFrame:
    """Collect ``value_col`` into the array ``output_col`` for each key with at most ``limit`` rows."""
    return aggregate_small_groups(
        rows.select(key, value_col),
        [key],
        limit,
        collect_list(value_col).alias(output_col),
    )


def _truncate_large_groups(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Keep groups of up to ``limit`` rows intact, and drop larger ones or truncate them to ``limit + 1`` rows.

    One extra row is enough to detect an oversized group, so no task needs to shuffle more per key. Spark only
    applies window group limits before the shuffle up to a threshold; above it, groups are counted first.
    """
    if limit < int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_n_per_key(rows, keys, keys, limit + 1, "_place").drop("_place")
    keyed = checkpoint(rows).withColumn("_group", struct(*keys))
    large_groups = (
        keyed.groupBy("_group").count().filter(col("count") > limit).select("_group")
    )
    return (
        LookupTable(large_groups, "_group")
        .missing(keyed)
        .drop("_group")
        .repartition(*keys)
    )
