"""Compute the target size of each source. Sources stay in DataFrames throughout, so any number is supported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, least, lit, when

from dialweave.operators.ordering import with_row_number
from dialweave.scratch import checkpoint_with_metrics


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order with null last."""
    sources_df = docs.select(col(source_column).alias("source")).distinct()
    numbered_df = with_row_number(sources_df, [asc_nulls_last("source")], "number")
    weight = lit([float(weight) for weight in weights])[
        ((col("number") - 1) % len(weights)).cast("int")
    ]
    return numbered_df.select("source", weight.alias("weight"))


def with_targets(
    sources_df: DataFrame, size_ratio: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column to sources that have a ``source_size`` and a ``weight``.

    A budget of ``size_ratio`` times the total size is allocated by weight. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed to the other sources by weight. If every source with a
    positive weight is capped, the remaining budget is left unallocated.
    """
    sources_df, metrics = checkpoint_with_metrics(
        sources_df,
        size=F.sum("source_size"),
        weight=F.sum("weight"),
        lightest=F.min("weight"),
    )
    if (metrics["lightest"] or 0) < 0:
        raise ValueError("weights must not be negative")
    cap = col("source_size") * max_repeats
    size_per_weight = 0.0
    capped_count = 0
    capped_size = 0
    uncapped_weight = metrics["weight"]
    while uncapped_weight:
        size_per_weight = (size_ratio * metrics["size"] - capped_size) / uncapped_weight
        is_capped = cap < col("weight") * size_per_weight
        new_capped_count, capped_size, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if new_capped_count <= capped_count:
            break
        capped_count = new_capped_count
    return sources_df.withColumn("target", least(cap, col("weight") * size_per_weight))
