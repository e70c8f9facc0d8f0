"""Undirected pairs.

Pairs are aggregated in canonical order (smaller endpoint first) before being symmetrized, which halves the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, inline, least, lit, struct, when


def canonicalize_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Replace two columns with their minimum (``low``) and maximum (``high``)."""
    endpoints = {
        "low": least(left_col, right_col),
        "high": greatest(left_col, right_col),
    }
    return rows.withColumns(endpoints).drop(*({left_col, right_col} - endpoints.keys()))


def symmetrize_pairs(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``low``/``high`` pair in both directions. A self-loop produces a single row."""
    directions = array(
        struct(
            col("low").alias(src_col),
            col("high").alias(dst_col),
            lit(False).alias("_reversed"),
        ),
        struct(
            col("high").alias(src_col),
            col("low").alias(dst_col),
            lit(True).alias("_reversed"),
        ),
    )
    directed_pairs = pairs.select(
        inline(directions),
        *(name for name in pairs.columns if name not in ("low", "high")),
    )
    return directed_pairs.filter(
        ~col("_reversed") | (col(src_col) != col(dst_col))
    ).drop("_reversed")


def symmetrize_pair_counts(
    pairs: DataFrame, src_col: str, dst_col: str, count_col: str
) -> DataFrame:
    """Symmetrize pair counts. A self-loop's count is doubled because both directions map to the same row."""
    adjusted_count = when(col("low") == col("high"), col(count_col) * 2).otherwise(
        col(count_col)
    )
    return symmetrize_pairs(
        pairs.withColumn(count_col, adjusted_count), src_col, dst_col
    )
