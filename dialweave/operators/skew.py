"""Utilities for detecting hot keys and mitigating data skew with salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from dialweave.scratch import checkpoint_with_metrics
from dialweave.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.dialweave.hotKeyRows"
SHARD_COLUMN = "_shard"

_DEFAULT_HOT_KEY_ROWS = 100_000
# Expected sample size for a key at the threshold, enough to estimate its row count to within a few percent.
_SAMPLED_ROWS_PER_HOT_KEY = 1000
# A key with under a millionth of the rows is smaller than an average partition, so salting it would not help.
# This also caps the broadcast at one million keys of 12 bytes each.
_MIN_HOT_KEY_FRACTION = 1e-6
_SHARDS_PER_TASK = 4
_NONDETERMINISTIC_TYPES = (ArrayType, MapType, DoubleType, FloatType)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def row_hash(rows: DataFrame) -> Column:
    """Return a row hash that is stable across task retries. The partition ID is included to spread duplicate rows.

    Collections and floats are excluded because element order and rounding can change on retry.
    """
    return xxhash64(
        spark_partition_id(),
        *(
            field.name
            for field in rows.schema
            if _is_deterministic_type(field.dataType)
        ),
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table and the number of shards each one needs.

    Hot key detection only affects partitioning, so a key missed by sampling hurts performance but not correctness.
    """

    table: DataFrame

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect hot keys from a sample of ``rows``. Return None if there are none."""
        spark = rows.sparkSession
        threshold = get_hot_key_threshold(spark)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        num_tasks = least(
            ceil(col("count") / fraction / threshold),
            lit(get_shuffle_partitions(spark)),
        )
        key_counts = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(_hash_keys(keys).alias("_hot_key"))
            .count()
        )
        candidates, metrics = checkpoint_with_metrics(
            key_counts.filter(col("count") > threshold * fraction), rows=F.sum("count")
        )
        if not metrics["rows"]:
            return None
        hot_keys = candidates.filter(
            col("count") >= metrics["rows"] * _MIN_HOT_KEY_FRACTION
        )
        return cls(
            hot_keys.select(
                "_hot_key", (num_tasks * _SHARDS_PER_TASK).cast("int").alias("_shards")
            )
        )

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with non-hot keys and those with hot keys, in that order."""
        return self._join(rows, keys, "left_anti"), self._join(rows, keys, "left_semi")

    def scatter(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Salt each row by assigning it to one shard of its key. Non-hot keys always use shard 0."""
        shard = coalesce(_assign_shard(rows, col("_shards")), lit(0))
        return self._join(rows, keys, "left").select(
            *rows.columns, shard.alias(SHARD_COLUMN)
        )

    def replicate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row to all shards of its key so it can be joined with the output of ``scatter``."""
        shard_ids = sequence(lit(0), coalesce(col("_shards"), lit(1)) - 1)
        return self._join(rows, keys, "left").select(
            *rows.columns, explode(shard_ids).alias(SHARD_COLUMN)
        )

    def _join(self, rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        return rows.join(
            broadcast(self.table), _hash_keys(keys) == col("_hot_key"), how
        )


@dataclass(frozen=True)
class UniformSalts:
    """Salting with a fixed number of shards per key, for streams where hot keys are not known in advance."""

    shards: int = 16

    def scatter(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.withColumn(SHARD_COLUMN, _assign_shard(rows, lit(self.shards)))

    def replicate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.withColumn(
            SHARD_COLUMN, explode(sequence(lit(0), lit(self.shards - 1)))
        )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` with few rows per ``key``, salting hot keys. Scans ``rows`` twice."""
    hot_keys = HotKeys.find(rows, [key])
    if hot_keys is None:
        return rows.join(lookup_df, key, how)
    return (
        hot_keys.scatter(rows, [key])
        .join(hot_keys.replicate(lookup_df, [key]), [key, SHARD_COLUMN], how)
        .drop(SHARD_COLUMN)
    )


def _is_deterministic_type(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_deterministic_type(field.dataType) for field in kind)
    return not isinstance(kind, _NONDETERMINISTIC_TYPES)


def _assign_shard(rows: DataFrame, num_shards: Column) -> Column:
    return pmod(row_hash(rows), num_shards).cast("int")


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns, including nulls, to 64 bits. A collision only causes an extra key to be salted."""
    return xxhash64(*keys)
