"""Find a column's most frequent values, either exactly from counts or approximately with a single-pass sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    spark_partition_id,
)

from dialweave.operators.ordering import with_row_number
from dialweave.scratch import checkpoint_with_metrics

# A frequent-items sketch tracking m values has an error of at most 3.5 / m of the row count, regardless of row order.
_SKETCH_ERROR = 3.5
# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
_SKETCH_GROUPS = 256


def top_k_by_count(
    counts_df: DataFrame, value_column: str, count_column: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows by count with a 1-based rank in ``place``, breaking ties by ascending value.

    A sort with a limit would send ``k`` rows from every partition to one task. Instead, a histogram of the counts
    (under sqrt(2 * their sum) rows) is used to prune the long tail, and the remaining rows are ranked in parallel.
    """
    order = [desc(count_column), asc(value_column)]
    counts_df, metrics = checkpoint_with_metrics(counts_df, rows=count("*"))
    if metrics["rows"] <= k:
        return counts_df.withColumn(
            "place", row_number().over(Window.orderBy(*order)).cast("bigint")
        )
    histogram_df = counts_df.groupBy(count_column).agg(count("*").alias("_rows"))
    cumulative_df = histogram_df.withColumn(
        "_rows", F.sum("_rows").over(Window.orderBy(desc(count_column)))
    )
    min_count = (
        cumulative_df.filter(col("_rows") >= k).agg(F.max(count_column)).first()[0]
    )
    return with_row_number(
        counts_df.filter(col(count_column) >= min_count), order, "place"
    ).filter(col("place") <= k)


def find_frequent_values(rows: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return frequent values of ``column`` with their estimated count (``rows``) and the exact total (``all_rows``).

    Nulls are ignored. Every value with a relative frequency of at least ``min_support`` is returned, and none below
    half of it. The estimation error is at most ``min_support / 8`` times the row count.
    """
    max_tracked = math.ceil(_SKETCH_ERROR * 8 / min_support)
    max_results = math.ceil(2 / min_support)
    sketches_df = (
        rows.filter(col(column).isNotNull())
        .select(
            col(column).alias("value"),
            (spark_partition_id() % _SKETCH_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that an empty input produces no rows, since Spark cannot combine zero sketches.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("all_rows"),
    )
    return (
        merged_df.select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_results})")), "all_rows"
        )
        .filter(col("count") >= col("all_rows") * (0.75 * min_support))
        .select(col("item").alias(column), col("count").alias("rows"), "all_rows")
    )
