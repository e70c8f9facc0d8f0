"""Deterministic shuffling into shards, using a keyed permutation of global row numbers.

The permutation is a Feistel network with cycle walking (Black and Rogaway, 2002). It needs no lookup table, so a row
number can be mapped to its shard and slot, and back, from the seed and row count alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dialweave.llm.common.batches import make_arrow_udf
from dialweave.llm.common.keyed_rows import KeyedRows
from dialweave.operators.ordering import with_row_number

_FEISTEL_ROUNDS = 8
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def assign_shuffled_shards(
    rows: DataFrame, shards: int, *, id_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, 0-based ``slot`` within it. Shard sizes differ by at most one row.

    Rows are numbered by id (nulls first) with a content hash as the tiebreaker, so the result does not depend on input
    order or partitioning. Duplicate rows and identical texts each get their own slot. Null, empty and very long texts
    get no special handling. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    keyed = KeyedRows(rows, "shard-rows", id=col(id_column))
    permutation = FeistelPermutation(keyed.count, seed)
    permute = make_arrow_udf(
        rows.sparkSession,
        lambda numbers: pa.array(permutation.forward(numbers)),
        "bigint",
    )
    numbered = with_row_number(keyed.narrow, ["id", "content"], "number")
    permuted = numbered.select("row", permute(col("number") - 1).alias("place"))
    shard = (col("place") % shards).cast("int")
    slot = expr(f"place div {shards:d}")
    return keyed.with_plan(
        permuted.select("row", shard.alias("shard"), slot.alias("slot"))
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by shard. A shard can span many tasks; its file names sort by slot."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(folder)


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``. A permuted position equals ``slot * shards + shard``."""

    size: int
    seed: int = 0

    def forward(self, numbers: np.typing.ArrayLike) -> np.ndarray:
        """Map row numbers to their permuted positions."""
        return self._walk(numbers, lambda values: self._network(values, self._keys()))

    def backward(self, positions: np.typing.ArrayLike) -> np.ndarray:
        """Map permuted positions back to row numbers."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        return _mix_bits(
            np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64) * _GAMMA
            + self.seed % 2**64
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network over the smallest even bit width covering ``size``. Reversed keys invert it."""
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (_mix_bits(right + key) & mask)
        return (right << half_bits) | left

    def _walk(
        self, numbers: np.typing.ArrayLike, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk each number until it is below ``size`` again. The expected number of steps is at most four."""
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be from 0 to {self.size - 1}")
        pending_idx = np.arange(len(values))
        while len(pending_idx):
            values[pending_idx] = step(values[pending_idx])
            pending_idx = pending_idx[values[pending_idx] >= self.size]
        return values.astype(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)
