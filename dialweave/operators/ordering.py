"""Distributed row numbering that avoids sending a whole table or hot key to a single task.

Rows are range-partitioned into sorted blocks and numbered within each block. A small table of per-block
offsets then converts the local numbers to global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from dialweave.operators.lookup import LookupTable
from dialweave.operators.skew import HotKeys, get_hot_key_threshold, row_hash
from dialweave.scratch import checkpoint, checkpoint_with_metrics
from dialweave.session import get_shuffle_partitions

BLOCK_COLUMN = "_block"
SEQUENCE_COLUMN = "_serial"

SortOrder = Sequence[Column | str]


def sort_balanced(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort ``rows`` globally, letting rows with equal sort keys span partitions to avoid skew."""
    partitioned = rows.withColumn("_tie", row_hash(rows)).repartitionByRange(
        *order, "_tie"
    )
    return partitioned.drop("_tie").sortWithinPartitions(*order)


def with_row_number(rows: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number."""
    return with_row_number_across_blocks(_sort_into_blocks(rows, order), [], output_col)


def with_row_number_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, using a window for regular keys and sorted blocks for hot keys."""
    rows, metrics = checkpoint_with_metrics(rows, rows=count("*"))
    hot_keys = (
        HotKeys.find(rows, keys)
        if metrics["rows"] > get_hot_key_threshold(rows.sparkSession)
        else None
    )
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    )
    if hot_keys is None:
        return rows.withColumn(output_col, row_number)
    regular_rows, hot_rows = hot_keys.split(rows, keys)
    blocks = _sort_into_blocks(hot_rows, [*keys, *order])
    return regular_rows.withColumn(output_col, row_number).unionByName(
        with_row_number_across_blocks(blocks, keys, output_col)
    )


def with_run_number(
    rows: DataFrame, key: str, order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Number runs of consecutive rows with the same non-null ``value_col``, from 1 per key (gaps and islands)."""
    hot_keys = HotKeys.find(rows, [key])
    if hot_keys is None:
        return _number_runs_with_window(rows, [key], order, value_col, output_col)
    regular_rows, hot_rows = hot_keys.split(rows, [key])
    blocks = _sort_into_blocks(hot_rows, [key, *order]).repartitionById(
        get_shuffle_partitions(rows.sparkSession), BLOCK_COLUMN
    )
    local_runs = checkpoint(
        _number_runs_with_window(
            blocks, [key, BLOCK_COLUMN], [SEQUENCE_COLUMN], value_col, output_col
        )
    )
    block_stats = local_runs.groupBy(key, BLOCK_COLUMN).agg(
        F.max(output_col).alias("runs"),
        min_by(value_col, SEQUENCE_COLUMN).alias("head"),
        max_by(value_col, SEQUENCE_COLUMN).alias("tail"),
    )
    block_window = Window.partitionBy(key).orderBy(BLOCK_COLUMN)
    continues_run = col("head").eqNullSafe(lag("tail").over(block_window)).cast("int")
    offsets = block_stats.withColumn("new_runs", col("runs") - continues_run).select(
        key,
        BLOCK_COLUMN,
        (F.sum("new_runs").over(block_window) - col("runs")).alias("_shift"),
    )
    global_runs = _apply_block_offsets(
        local_runs, offsets, [key, BLOCK_COLUMN], output_col, output_col
    )
    return _number_runs_with_window(
        regular_rows, [key], order, value_col, output_col
    ).unionByName(global_runs)


def with_row_number_across_blocks(
    blocks: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``BLOCK_COLUMN`` and then ``SEQUENCE_COLUMN``.

    ``SEQUENCE_COLUMN`` must be consecutive within each key and block, and stable across reads.
    """
    block_stats = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        count("*").alias("_rows"), F.max(SEQUENCE_COLUMN).alias("_last")
    )
    offset = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)) - col(
        "_last"
    )
    return _apply_block_offsets(
        blocks,
        block_stats.select(*keys, BLOCK_COLUMN, offset.alias("_shift")),
        [*keys, BLOCK_COLUMN],
        SEQUENCE_COLUMN,
        output_col,
    )


def _sort_into_blocks(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort ``rows``, add block and sequence IDs, and checkpoint the result to keep the IDs stable."""
    position_cols = {
        BLOCK_COLUMN: spark_partition_id(),
        SEQUENCE_COLUMN: monotonically_increasing_id(),
    }
    return checkpoint(sort_balanced(rows, order).withColumns(position_cols))


def _number_runs_with_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    is_run_start = ~col(value_col).eqNullSafe(lag(value_col).over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(output_col, is_run_start.cast("int")).withColumn(
        output_col, F.sum(output_col).over(cumulative_window)
    )


def _apply_block_offsets(
    rows: DataFrame,
    offsets: DataFrame,
    on: Sequence[str],
    local_number_col: str,
    output_col: str,
) -> DataFrame:
    """Add each block's offset to its local numbers. The join key is a struct to make the join null-safe.

    Keys are contiguous across blocks, so ``offsets`` has one row per block plus at most one per hot key.
    """
    join_key = struct(*on).alias("_piece")
    joined = LookupTable(offsets.select("*", join_key).drop(*on), "_piece").attach(
        rows.select("*", join_key)
    )
    return joined.withColumn(output_col, col(local_number_col) + col("_shift")).drop(
        "_piece", "_shift", BLOCK_COLUMN, SEQUENCE_COLUMN
    )
