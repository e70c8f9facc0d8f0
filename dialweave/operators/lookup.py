"""Skew-aware joins between a large DataFrame and a lookup table with unique keys."""

from __future__ import annotations

import copy
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from dialweave.operators.skew import SHARD_COLUMN, UniformSalts, HotKeys
from dialweave.scratch import checkpoint, checkpoint_with_metrics
from dialweave.session import (
    session_settings,
    get_shuffle_partitions,
    get_setting_bytes,
)

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Checkpointing an adaptive (AQE) plan loses its output partitioning metadata.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
_WORD_BYTES = 8
# Maximum table size per task for a shuffle hash join, which avoids sorting the other side.
_HASH_JOIN_BYTES_PER_TASK = 64 * 1024 * 1024


class LookupTable:
    """A checkpointed table with one row per ``key``, whose measured size determines the join strategy.

    If it fits within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and the other side is not shuffled.
    Otherwise both sides are shuffled and the other side's hot keys are salted. Detecting hot keys requires an extra
    scan of that side's join key, so pass it through ``staged`` first if it is expensive to compute.

    Set ``may_broadcast=False`` for a table that grows with the other side, to get the same plan at every scale.
    """

    def __init__(self, table: DataFrame, key: str, may_broadcast: bool = True) -> None:
        spark = table.sparkSession
        row_bytes = sum(
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in table.schema
        )
        self.table, metrics = checkpoint_with_metrics(
            table, rows=count("*"), bytes=coalesce(F.sum(row_bytes), lit(0))
        )
        self.key = key
        self.row_count = metrics["rows"]
        self.is_small = may_broadcast and metrics["bytes"] <= get_setting_bytes(
            spark, _BROADCAST_THRESHOLD_SETTING
        )
        can_hash_join = metrics[
            "bytes"
        ] <= _HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(spark)
        self._strategy = "shuffle_hash" if can_hash_join else "merge"

    @classmethod
    def in_place(cls, table: DataFrame, key: str) -> LookupTable:
        """Wrap a table just grouped by ``key``, preserving its partitioning so only salting reshuffles it."""
        with session_settings(table.sparkSession, _DISABLE_AQE_CONF):
            return cls(table, key)

    def part(self, condition: Column, *columns: str) -> LookupTable:
        """Filter the table and select ``columns``, reusing its size metrics. Only the subset's keys must be unique."""
        subset = copy.copy(self)
        subset.table = self.table.filter(condition).select(self.key, *columns)
        return subset

    def staged(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` to avoid recomputation if joining them to this table will read them more than once."""
        return rows if self.is_small else checkpoint(rows)

    def attach(
        self,
        rows: DataFrame,
        on: str | None = None,
        how: str = "inner",
        suffix: str = "",
    ) -> DataFrame:
        """Join the table to ``rows`` using the column ``on``, which defaults to the lookup key.

        ``suffix`` is appended to the names of the table's non-key columns.
        """
        return self.attach_each(rows, {on or self.key: suffix}, how)

    def attach_each(
        self, rows: DataFrame, suffixes: Mapping[str, str], how: str = "inner"
    ) -> DataFrame:
        """Join the table once for each column in ``suffixes``, such as both endpoints of an edge."""
        joined = rows
        for on, suffix in suffixes.items():
            table = self.table.toDF(
                *(
                    on if name == self.key else name + suffix
                    for name in self.table.columns
                )
            )
            if self.is_small:
                joined = joined.join(broadcast(table), on, how)
                continue
            join_keys = [on]
            if salting := (
                UniformSalts() if rows.isStreaming else HotKeys.find(rows, join_keys)
            ):
                joined = salting.scatter(joined, join_keys)
                table = salting.replicate(table, join_keys)
                join_keys = [on, SHARD_COLUMN]
            joined = joined.join(table.hint(self._strategy), join_keys, how).drop(
                SHARD_COLUMN
            )
        return _select_left_columns_first(joined, rows)

    def matching(self, rows: DataFrame, *on: str) -> DataFrame:
        """Keep rows where every ``on`` column (default: the lookup key) has a match in the table (left semi join)."""
        return self.attach_each(rows, dict.fromkeys(on or [self.key], ""), "left_semi")

    def missing(self, rows: DataFrame, *on: str) -> DataFrame:
        """Keep rows where no ``on`` column (default: the lookup key) has a match in the table (left anti join)."""
        return self.attach_each(rows, dict.fromkeys(on or [self.key], ""), "left_anti")


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use lookup ``table``, which must have at most one row per source row.

    If its source files fit within the broadcast threshold, they bound its size, so it is broadcast lazily without
    a checkpoint or a sizing job. A larger table is wrapped in a ``LookupTable``. So is one joined to a stream,
    which would otherwise reread it for every micro-batch.
    """
    if rows.isStreaming or estimate_source_bytes(table) > get_setting_bytes(
        table.sparkSession, _BROADCAST_THRESHOLD_SETTING
    ):
        return LookupTable(table, key).attach(rows, how=how)
    return _select_left_columns_first(rows.join(broadcast(table), key, how), rows)


def with_group_size(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count for each non-null ``key`` as ``output_col``, without sending a whole group to one task."""
    rows = checkpoint(rows)
    return LookupTable(rows.groupBy(key).agg(count("*").alias(output_col)), key).attach(
        rows
    )


def _select_left_columns_first(joined: DataFrame, rows: DataFrame) -> DataFrame:
    return joined.select(
        *rows.columns, *(name for name in joined.columns if name not in rows.columns)
    )


def estimate_source_bytes(table: DataFrame) -> int:
    """Estimate the total size of the sources ``table`` reads. Spark reports an unknown size as the maximum value."""
    sources = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(0),
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = _estimate_element_bytes(value, kind.elementType)
    elif isinstance(kind, MapType):
        payload_bytes = _estimate_element_bytes(
            map_keys(value), kind.keyType
        ) + _estimate_element_bytes(map_values(value), kind.valueType)
    else:
        return lit(_WORD_BYTES)
    return coalesce(payload_bytes, lit(0)).cast("bigint") + 2 * _WORD_BYTES


def _estimate_element_bytes(elements: Column, kind: DataType) -> Column:
    """Estimate the size of an array's elements. Numeric and string types avoid lambdas, which lack codegen."""
    fixed_bytes = array_size(elements).cast("bigint") * _WORD_BYTES
    if isinstance(kind, NumericType):
        return fixed_bytes
    if isinstance(kind, StringType):
        return fixed_bytes + octet_length(concat_ws("", elements))
    return aggregate(
        elements,
        fixed_bytes,
        lambda acc, element: acc + _estimate_value_bytes(element, kind),
    )
