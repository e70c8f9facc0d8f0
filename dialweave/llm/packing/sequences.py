"""Pack pieces into as few sequences as possible, and assemble the sequences."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from dialweave.llm.common.arrays import lengths_to_offsets, offsets_to_row_indices
from dialweave.llm.common.batches import map_groups
from dialweave.llm.common.keyed_rows import KeyedRows
from dialweave.llm.packing.local_search import pack
from dialweave.operators.ordering import with_row_number


def pack_pieces(
    pieces_df: DataFrame, capacity: int, *, pool_size: int = 8192, most_copies: int = 1
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` by its ``length``, filling sequences contiguously from 0.

    Pieces are ranked by length and distributed round-robin into pools of at most ``pool_size``, so every pool has the
    same length distribution regardless of input skew. Each pool is packed independently, using only the lengths.

    Duplicate rows are packed individually, and the result does not depend on input order or partitioning. A piece
    whose length is null or outside [1, ``capacity``] cannot be packed and gets nulls. Empty input returns no rows.

    If the mix repeats documents, set ``most_copies`` to the maximum number of copies. Duplicate rows then get a
    zero-based ``copy`` index, and up to that many go to different pools, so no sequence contains the same piece twice.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be positive")
    keyed = KeyedRows(
        pieces_df,
        "pieces",
        length=when(col("length").between(1, capacity), col("length")),
    )
    num_pools = max(1, most_copies, math.ceil(keyed.count / pool_size))
    ranked_df = with_row_number(keyed.narrow.dropna(), ["length", "content"], "rank")
    pooled_df = ranked_df.select(
        "row", "rank", "length", (col("rank") % num_pools).alias("pool")
    )
    pack_pool = partial(_pack_pool, capacity=capacity, pools=num_pools)
    packed_df = map_groups(
        pooled_df, ["pool"], pack_pool, "row bigint, sequence_id bigint, offset bigint"
    )
    if most_copies > 1:
        first_ranks_df = ranked_df.groupBy("length", "content").agg(
            F.min("rank").alias("first")
        )
        copy_index = (col("rank") - col("first")).alias("copy")
        packed_df = packed_df.join(
            ranked_df.join(first_ranks_df, ["length", "content"]).select(
                "row", copy_index
            ),
            "row",
        )
    invalid_df = keyed.narrow.filter(col("length").isNull()).select("row")
    return keyed.with_plan(packed_df.unionByName(invalid_df, allowMissingColumns=True))


def assemble_sequences(packed_df: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence, with its token ``ids`` as bytes, ``length``, and ``segments`` for attention masks."""
    segment_struct = struct("offset", "length", id_column, "piece", "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(segment_struct)).alias("segments"),
    )
    return sequences_df.select(
        "sequence_id",
        aggregate("segments.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        transform("segments", lambda segment: segment.dropFields("ids")).alias(
            "segments"
        ),
    )


def _pack_pool(pool: pa.Table, capacity: int, pools: int) -> pa.Table:
    pool = pool.sort_by("rank")
    lengths = pool["length"].to_numpy()
    bins = pack(lengths.tolist(), capacity)
    items = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(bin_) for bin_ in bins])
    bin_ids = offsets_to_row_indices(bin_offsets)
    token_offsets = lengths_to_offsets(lengths[items])
    sequence_id = bin_ids * pools + pool["pool"][0].as_py()
    offset = token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]]
    return pa.table(
        {"row": pool["row"].take(items), "sequence_id": sequence_id, "offset": offset}
    )
