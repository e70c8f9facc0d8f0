"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from dialweave.llm.common.arrays import lengths_to_offsets
from dialweave.session import get_shuffle_partitions
from dialweave.shipping import ship_library

ArrayFunction = Callable[[pa.Array], pa.Array]

# Intermediate arrays can be up to 50x the size of the input text, so limit how much a task processes at once.
SLICE_BYTES = 4 << 20


def sanitize_text(column: str) -> Column:
    """Prepare a text column for Python tasks, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive texts that start in the same block of ``slice_bytes``. Texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(byte_offsets // slice_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def make_arrow_udf(
    spark: SparkSession, func: ArrayFunction, return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF.

    The UDF is marked nondeterministic only to stop Catalyst from inlining it into filters and evaluating it again.
    """
    ship_library(spark)

    def process_batch(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(process_batch, return_type).asNondeterministic()


def apply_text_udf(
    docs_df: DataFrame,
    column: str,
    func: ArrayFunction,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to produce one value per complete text in ``column``. No other column is sent to Python."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[text_slice])
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return make_arrow_udf(docs_df.sparkSession, process_slices, return_type)(
        sanitize_text(column)
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding group size.

    The partition count is fixed because AQE would coalesce partitions that are small in bytes but costly to process.
    """
    ship_library(rows.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    repartitioned_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    )
    return repartitioned_df.groupBy(*keys).applyInArrow(process_group, schema)
