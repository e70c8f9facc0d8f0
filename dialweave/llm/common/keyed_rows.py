"""Compute results on a narrow projection of a table, then join them back to the full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from dialweave.scratch import materialize_table


class KeyedRows:
    """Rows materialized once in shared storage with a unique surrogate key, even if ids are duplicated or null."""

    def __init__(self, rows: DataFrame, purpose: str, /, **projections: Column) -> None:
        """Materialize ``rows`` along with ``projections``, the named expressions exposed by ``narrow``."""
        row_struct = struct("*")
        atomic_cols = [
            row_struct[field.name]
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        keyed_df = rows.select(
            monotonically_increasing_id().alias("row"),
            xxhash64(lit(0), *atomic_cols).alias("content"),
            *(expr.alias(name) for name, expr in projections.items()),
            row_struct.alias("data"),
        )
        self._names = rows.columns
        self._table, self.count = materialize_table(keyed_df, purpose)

    @property
    def narrow(self) -> DataFrame:
        """The surrogate key ``row``, the projected columns, and the ``content`` hash.

        The key depends on input partitioning. ``content`` hashes the row's atomic-typed columns and is independent
        of partitioning, so use it for deterministic tie-breaking.
        """
        return self._table.drop("data")

    def with_plan(self, plan_df: DataFrame) -> DataFrame:
        """Join the columns of ``plan_df`` to the original rows. ``plan_df`` must have one row per ``row`` key."""
        added_cols = [name for name in plan_df.columns if name != "row"]
        retained_cols = [
            col("data")[name].alias(name)
            for name in self._names
            if name.lower() not in added_cols
        ]
        return (
            self._table.select("row", "data")
            .join(plan_df, "row")
            .select(*retained_cols, *added_cols)
        )
