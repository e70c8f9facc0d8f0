"""Range partitioning: split a key space into ranges with equal key counts and map keys to their range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    floor,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from dialweave.operators.ordering import with_row_number
from dialweave.scratch import checkpoint_with_metrics

# With this many sampled keys, a split key's rank has a standard error of at most 0.35% of all keys.
KEY_SAMPLE_SIZE = 20_000
_HASH_SPACE = 2**62


def compute_exact_split_keys(rows: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return ``split_no``, ``split_key`` and ``keys_below`` at every (distinct keys // num_ranges)-th sorted key.

    The result is empty if there are fewer distinct keys than ranges.
    """
    distinct_keys, metrics = checkpoint_with_metrics(
        rows.select(key).distinct(), keys=count("*")
    )
    keys_per_range = metrics["keys"] // num_ranges
    key_index = col("place") - 1
    split_indices = (
        [split_no * keys_per_range for split_no in range(1, num_ranges)]
        if keys_per_range
        else []
    )
    return (
        with_row_number(distinct_keys, [key], "place")
        .filter(key_index.isin(split_indices))
        .select(
            try_divide(key_index, lit(keys_per_range)).cast("int").alias("split_no"),
            col(key).alias("split_key"),
            key_index.alias("keys_below"),
        )
    )


def sample_split_keys(
    rows: DataFrame, key: str, num_ranges: int, sample_size: int = KEY_SAMPLE_SIZE
) -> DataFrame:
    """Return ``split_no`` and ``split_key`` estimated from a sample of about ``sample_size`` distinct keys.

    Sampling is hash-based, so it is not biased toward frequent keys, and only the
    sample is shuffled.
    """
    sample_size = max(sample_size, 20 * num_ranges)
    distinct_count = rows.agg(approx_count_distinct(key)).first()[0]
    hash_threshold = _HASH_SPACE * sample_size // max(distinct_count, sample_size)
    sample = (
        rows.select(key)
        .filter(pmod(xxhash64(key), lit(_HASH_SPACE)) < hash_threshold)
        .distinct()
    )
    ranked = sample.select(
        key,
        (row_number().over(Window.orderBy(key)).cast("bigint") - 1).alias("below"),
        count("*").over(Window.partitionBy()).alias("sampled"),
    )
    range_index = floor(col("below") * num_ranges / col("sampled")).cast("int")
    return (
        ranked.filter((col("sampled") >= num_ranges) & (range_index > 0))
        .groupBy(range_index.alias("split_no"))
        .agg(F.min(key).alias("split_key"))
    )


def find_range_index(
    key: Column, split_keys: Sequence[str | int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the ascending ``split_keys`` less than or equal to ``key``."""
    if not split_keys:
        return lit(offset)
    middle = len(split_keys) // 2
    lower = find_range_index(key, split_keys[:middle], offset)
    upper = find_range_index(key, split_keys[middle + 1 :], offset + middle + 1)
    return when(key < split_keys[middle], lower).otherwise(upper)
