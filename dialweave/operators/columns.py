"""Helpers to avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns, blocking predicate pushdown so that downstream filters do not recompute them.

    Catalyst inlines a projected expression into every predicate that references it, so a line would be split or
    parsed once per predicate. Wrapping the expressions in a generator prevents this pushdown.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(values))
    )
