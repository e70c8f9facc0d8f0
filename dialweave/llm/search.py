"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and every block is paired
with every shard. For each pair, a task builds an inverted index of the shard, accumulates each query's weighted
postings into a dense score array, and selects the top k. Only these local results are shuffled and merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from dialweave.llm.common.arrays import flatten_lists, offsets_to_row_indices
from dialweave.llm.common.batches import map_groups
from dialweave.llm.common.vectors import is_finite
from dialweave.scratch import materialize_table

_INT64_INFO = np.iinfo(np.int64)
_MATCH_COLUMNS = ("query", "query_id", "id", "score")


def quantize_embeddings(
    vectors: DataFrame,
    scale: int = 256,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Convert embeddings to sparse rows for ``top_matches``.

    Component i becomes term i with weight ``floor(scale * x)``. Null vectors and vectors with null or non-finite
    components are dropped.
    """
    vector = col(vector_column)
    return vectors.filter(is_finite(vector)).select(
        col(id_column).alias("id"),
        transform(vector, lambda _, idx: idx).alias("terms"),
        transform(
            vector, lambda component: floor(component.cast("double") * scale)
        ).alias("weights"),
    )


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_size: int = 8192,
    block_size: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Both inputs need an integer ``id`` and integer arrays ``terms`` and ``weights``. The score is the exact inner
    product; the job fails if a score in a shard's top k overflows 64 bits. Ties go to the smaller id. Rows with no
    terms score zero. Rows with any null or with mismatched array lengths are dropped. Duplicate candidates are ranked
    separately, and duplicate queries each get their own results. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, num_blocks = _assign_buckets(queries, block_size)
    candidates, num_shards = _assign_buckets(candidates, shard_size)
    query_rows = queries.withColumnRenamed("pile", "block").withColumns(
        {"shard": _explode_bucket_ids(num_shards), "asks": lit(True)}
    )
    candidate_rows = candidates.withColumnRenamed("pile", "shard").withColumns(
        {"block": _explode_bucket_ids(num_blocks), "asks": lit(False)}
    )
    search = partial(_search_shard, k=k, skip_own_id=skip_own_id)
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    local_top_k = map_groups(
        query_rows.unionByName(candidate_rows), ["shard", "block"], search, schema
    )
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    return local_top_k.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


class InvertedIndex:
    """An inverted index of one shard, mapping each term to its postings (row indices and weights)."""

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> None:
        self._rows = len(bounds) - 1
        self._heaviest = max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
        order = np.argsort(terms, kind="stable")
        order = order[weights[order] != 0]
        row_idx, weights = offsets_to_row_indices(bounds)[order], weights[order]
        unique_terms, starts = np.unique(terms[order], return_index=True)
        self._lists = {
            term: (row_idx[start:end], weights[start:end])
            for term, (start, end) in zip(
                unique_terms.tolist(), pairwise([*starts, len(order)])
            )
        }

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        """Return the inner product of one query with every row, using Python integers if int64 could overflow."""
        may_overflow = self._heaviest * sum(map(abs, weights)) > _INT64_INFO.max
        scores = np.zeros(self._rows, object if may_overflow else np.int64)
        for term, weight in zip(terms, weights):
            if weight and term in self._lists:
                row_idx, posting_weights = self._lists[term]
                np.add.at(
                    scores,
                    row_idx,
                    posting_weights.astype(scores.dtype, copy=False) * weight,
                )
        return scores


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered indices of the ``k`` highest scores without sorting. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]


def _assign_buckets(rows: DataFrame, bucket_size: int) -> tuple[DataFrame, int]:
    """Materialize valid rows with a ``row`` key; return them with a hash bucket (``pile``), plus the bucket count."""
    has_no_nulls = [
        forall(name, lambda value: value.isNotNull()) for name in ("terms", "weights")
    ]
    valid = rows.filter(
        col("id").isNotNull()
        & (size("terms") == size("weights"))
        & has_no_nulls[0]
        & has_no_nulls[1]
    )
    keyed = valid.select(
        monotonically_increasing_id().alias("row"),
        col("id").cast("bigint"),
        "terms",
        col("weights").cast("array<bigint>"),
    )
    materialized, num_rows = materialize_table(keyed, "sparse-rows")
    num_buckets = max(1, math.ceil(num_rows / bucket_size))
    return (
        materialized.withColumn("pile", pmod(xxhash64("row"), lit(num_buckets))),
        num_buckets,
    )


def _explode_bucket_ids(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _search_shard(rows: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    queries = rows.filter(rows["asks"])
    candidates = rows.filter(pc.invert(rows["asks"])).sort_by("id")
    matches = np.fromiter(
        _iter_matches(queries, candidates, k, skip_own_id),
        (np.int64, len(_MATCH_COLUMNS)),
    )
    return pa.table(dict(zip(_MATCH_COLUMNS, matches.T)))


def _iter_matches(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> Iterator[tuple[int, ...]]:
    ids = candidates["id"].to_numpy()
    inverted_index = InvertedIndex(
        flatten_lists(candidates["terms"])[0], *flatten_lists(candidates["weights"])
    )
    for query in zip(*queries.select(["row", "id", "terms", "weights"]).columns):
        row, query_id, terms, weights = (value.as_py() for value in query)
        eligible = ids != query_id if skip_own_id else slice(None)
        eligible_ids = ids[eligible]
        scores = inverted_index.scores(terms, weights)[eligible]
        for idx in top_k_indices(scores, k):
            yield row, query_id, eligible_ids[idx], scores[idx]
