"""Sample whole documents so that every source in the mix meets its target size.

All documents in a source share one sampling rate: target size divided by source size. The integer part is the number of
guaranteed copies. The fractional part is the probability of one extra copy, which is sampled with the cube method.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dialweave.llm.common.batches import map_groups
from dialweave.llm.common.keyed_rows import KeyedRows
from dialweave.llm.common.words import word_count
from dialweave.llm.mixing import cube
from dialweave.llm.mixing.targets import with_targets
from dialweave.operators.lookup import LookupTable
from dialweave.operators.ordering import with_row_number
from dialweave.scratch import materialize_table

_UNIT_SCHEMA = (
    "row bigint, place bigint, size bigint, first bigint, last bigint, chance double"
)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_repeats: int = 3,
    *,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    pool_size: int = 16384,
    leeway: float = cube.DEFAULT_TOLERANCE,
    seed: int = 0,
) -> DataFrame:
    """Return all ``docs`` with their ``size``, their source's ``source_size`` and ``target``, and a ``copies`` count.

    ``weights`` maps each ``source`` to a ``weight``; missing sources get weight zero. The mix is ``size_ratio`` times
    the input size and includes each document at most ``max_repeats`` times. Size defaults to the word count of
    ``text``; pass ``size`` to use another measure, such as token count.

    A null source is treated as its own source, and a null size as zero. Empty documents are sampled at their source's
    rate, and nothing is sampled from a source of size zero. Duplicate rows and rows with null ids are sampled
    individually. The result depends on the rows and the seed, not on row order or partitioning. Empty input returns no
    rows.

    A document's expected number of copies equals its source's sampling rate. If that would make a source miss its
    target by more than ``leeway`` times the median document size, the probabilities of up to ``cube.LANDING_SIZE`` of
    its documents are adjusted; see ``cube.run_landing_phase``.
    """
    if size_ratio < 0 or max_repeats < 1 or pool_size < 4 * cube.LANDING_SIZE:
        raise ValueError(
            f"share must be 0 or more, max_repeats 1 or more, pool_size {4 * cube.LANDING_SIZE} or more"
        )
    keyed = KeyedRows(
        docs,
        "mix-rows",
        source=_null_safe_source_key(source_column),
        draw=xxhash64(lit(seed), id_column),
        size=coalesce(word_count("text") if size is None else size, lit(0)).cast(
            "bigint"
        ),
    )
    numbered_df = with_row_number(
        keyed.narrow, ["source", "draw", "size", "content"], "place"
    )
    source_lookup = LookupTable(
        with_targets(
            _compute_source_stats(numbered_df, weights), size_ratio, max_repeats
        ),
        "source",
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rates_df = source_lookup.attach(numbered_df).withColumn("rate", rate)
    units_df = rates_df.select(
        "row", "place", "size", "first", "last", (col("rate") % 1).alias("chance")
    )
    sampled_df = rates_df.join(
        _run_balanced_sampling(units_df, keyed.count, pool_size, leeway, seed), "row"
    )
    copies = (floor("rate") + col("chance")).cast("int")
    return keyed.with_plan(
        sampled_df.select(
            "row", "size", "source_size", "target", copies.alias("copies")
        )
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mixed_df.withColumn("copy", explode(copy_indices)).drop("copies")


def _null_safe_source_key(column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(column).cast("string").alias("name"))


def _compute_source_stats(numbered_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's total size, its weight, and the ``first`` and ``last`` row numbers of its documents."""
    sources_df = numbered_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    source_weights_df = weights.groupBy(
        _null_safe_source_key("source").alias("source")
    ).agg(F.sum("weight").cast("double").alias("weight"))
    return sources_df.join(source_weights_df, "source", "left").fillna(0.0, "weight")


def _run_balanced_sampling(
    units_df: DataFrame, num_rows: int, pool_size: int, leeway: float, seed: int
) -> DataFrame:
    """Return each ``row`` with its inclusion probability (``chance``) resolved to 0 or 1.

    A pool is a contiguous range of row numbers, so a large source spans many pools. Only the two sources at a pool's
    boundaries can be left with fractional probabilities. Those rows repeat the flight phase in pools that cover wider
    ranges, until each source fits within a single pool.
    """
    resolved_dfs, span = [], pool_size
    while True:
        pooled_df = units_df.withColumn("pool", expr(f"(place - 1) div {span}"))
        sampled_df = map_groups(
            pooled_df,
            ["pool"],
            partial(_sample_pool, span=span, leeway=leeway, seed=seed),
            _UNIT_SCHEMA,
        )
        if span >= num_rows:
            return reduce(DataFrame.union, [*resolved_dfs, sampled_df]).select(
                "row", "chance"
            )
        materialized_df, _ = materialize_table(sampled_df, "mix-chances")
        is_resolved = col("chance") == rint("chance")
        resolved_dfs.append(materialized_df.filter(is_resolved))
        units_df = materialized_df.filter(~is_resolved)
        span = span * (pool_size // (2 * cube.LANDING_SIZE))


def _sample_pool(pool: pa.Table, span: int, leeway: float, seed: int) -> pa.Table:
    pool = pool.drop_columns("pool").sort_by("place")
    row_numbers, sizes, first_rows, last_rows = (
        pool[name].to_numpy() for name in ("place", "size", "first", "last")
    )
    probs = pool["chance"].to_numpy().copy()
    for start, end in pairwise(
        [*np.unique(first_rows, return_index=True)[1], len(pool)]
    ):
        source_slice = slice(start, end)
        rng = np.random.default_rng([seed % 2**64, span, row_numbers[start]])
        probs[source_slice] = cube.run_flight_phase(
            probs[source_slice], sizes[source_slice], rng
        )
        if (first_rows[start] - 1) // span == (last_rows[start] - 1) // span:
            probs[source_slice] = cube.run_landing_phase(
                probs[source_slice], sizes[source_slice], rng, leeway
            )
    return pool.drop_columns("chance").append_column("chance", pa.array(probs))
