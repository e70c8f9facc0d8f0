"""Near-duplicate detection for embeddings, using locality-sensitive hashing (LSH) and binary quantization.

Random hyperplanes partition the vectors into cells (LSH buckets) of bounded average size, which avoids quadratic work.
This is repeated over several layouts (hash tables), whose number is derived from the caller's accepted miss rate.
Within a cell, binary codes estimate the cosine similarity of every pair, and only candidate pairs are checked exactly.

Only the codes are shuffled to all their cells. A full vector is sent only to cells where it is in a candidate pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    lpad,
    posexplode,
    sequence,
    unhex,
    when,
    xxhash64,
)

from dialweave.llm.common.arrays import to_list_array, flatten_lists
from dialweave.llm.common.batches import make_arrow_udf, map_groups
from dialweave.llm.common.shuffles import eager_shuffle_cleanup
from dialweave.llm.common.vectors import is_finite
from dialweave.llm.dedup.binary_codes import (
    BinaryCodes,
    rescale_vectors,
    normalize_and_rotate,
)
from dialweave.llm.dedup.groups import SpanningForest, assign_component_ids, split_cells
from dialweave.operators.lookup import LookupTable
from dialweave.scratch import materialize_table

_INDEX_ENTRY_SCHEMA = "struct<words: array<bigint>, factor: float, planes: array<bigint>, step: float, cells: array<bigint>>"
_CODE_COLUMNS = ("words", "factor", "planes", "step")
_TILE_SORT_KEYS = [("part", "ascending"), ("node", "ascending")]
_PROBE_BATCH_SIZE = 64
# A pair is checked exactly unless its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6
# Allows for float32 rounding error in the estimates.
_ROUNDING_TOLERANCE = 1e-4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    miss_rate: float = 1e-3,
    part_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (smallest id in its connected component) and ``kept`` flag.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``; there are no false
    positives. A pair exactly at the threshold is missed with probability at most ``miss_rate``, more similar pairs far
    less often, and exact duplicates never. A ``miss_rate`` of zero compares all pairs exactly, using a number of tiles
    that is quadratic in the row count.

    Vectors that are null, empty or zero, or that contain null or non-finite components, are never linked. Vectors of
    different lengths are not linked to each other. Duplicate rows are all returned and are linked to each other. A row
    with a null id can be linked, but never supplies the ``component_id`` and is not kept. Empty input returns no rows.
    Each task holds at most about twice ``part_size`` vectors.
    """
    if not (0 < threshold <= 1 and 0 <= miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    vector = col(vector_column)
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    hashed_df = vectors.select(
        col(id_column).alias("id"),
        when(is_valid, _hash_vector(vector)).alias("node"),
        vector.alias("vector"),
    )
    search = CosineSearch.sized(vectors.count(), threshold, miss_rate, part_size, seed)
    with eager_shuffle_cleanup(vectors.sparkSession):
        index = _build_index(hashed_df, search)
        matches = _find_similar_pairs(index, search, part_size)

    edges = matches.filter(col("root") != col("node")).select(
        col("root").alias("low"), col("node").alias("high")
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = assign_component_ids(index.select("node", "id", "copies"), edges).join(
        link_counts, "node", "left"
    )
    component_id = coalesce("component_id", "id")
    labeled_df = (
        LookupTable(components, "node")
        .attach(hashed_df.drop("vector"), how="left")
        .fillna({"links": 0, "copies": 1})
    )
    return labeled_df.select(
        col("id").alias(id_column),
        (col("links") + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


@dataclass(frozen=True)
class CosineSearch:
    """Executor-side cosine similarity search over ``layouts`` LSH tables of ``planes`` hyperplanes each."""

    threshold: float
    planes: int
    layouts: int
    seed: int
    is_exact: bool = False

    @classmethod
    def sized(
        cls,
        num_vectors: int,
        threshold: float,
        miss_rate: float,
        part_size: int,
        seed: int,
    ) -> CosineSearch:
        """Choose enough planes that cells average at most half of ``part_size``, and layouts to meet ``miss_rate``."""
        if not miss_rate:
            return cls(threshold, 0, 1, seed, is_exact=True)
        num_planes = math.ceil(math.log2(max(2 * num_vectors / part_size, 1)))
        split_prob = 1 - (1 - math.acos(threshold) / math.pi) ** num_planes
        return cls(
            threshold,
            num_planes,
            math.ceil(math.log(miss_rate, split_prob)) if split_prob else 1,
            seed,
        )

    def index_entries(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's binary code, correction factor and cell in every layout."""
        lengths = vectors.value_lengths().to_numpy()
        entries = [
            self._entries(_lists_to_matrix(vectors.filter(lengths == length)))
            for length in np.unique(lengths)
        ]
        return pa.concat_arrays(entries).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    def screen_tile(self, tile: pa.Table) -> pa.Table:
        """Return the nodes in a candidate pair within one part or across two, using only their binary codes."""
        tile, is_candidate = tile.sort_by(_TILE_SORT_KEYS), np.zeros(len(tile), bool)
        for rows, columns, _ in self._promising_pairs(tile):
            is_candidate[rows] = is_candidate[columns] = True
        return tile.select(["cell", "tile", "part", "node"]).filter(is_candidate)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return the nodes linked within one part or across two, with their linked row count and local ``root``."""
        tile = tile.sort_by(_TILE_SORT_KEYS)
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        forest = SpanningForest(len(tile))
        for left, right in self._linked_pairs(tile):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            forest.link(left, right)
        result = pa.table(
            {
                "node": tile["node"],
                "root": tile["node"].take(forest.root),
                "links": link_counts,
            }
        )
        return result.filter(link_counts > 0)

    def _entries(self, vectors: np.ndarray) -> pa.Array:
        num_vectors, dimension = vectors.shape
        rotated = normalize_and_rotate(vectors, self.seed)
        normals = np.random.default_rng(self.seed).standard_normal(
            (rotated.shape[1], self.layouts * self.planes)
        )
        hash_bits = (rotated @ normals > 0).reshape(
            num_vectors, self.layouts, self.planes
        )
        layout_ids = dimension * self.layouts + np.arange(self.layouts)
        cells = (layout_ids << self.planes) + hash_bits @ (1 << np.arange(self.planes))
        words, factors, planes, steps = BinaryCodes.of(rotated, self.seed)
        code = [
            _matrix_to_lists(words),
            factors.astype(np.float32),
            _matrix_to_lists(planes),
            steps.astype(np.float32),
        ]
        return pa.StructArray.from_arrays(
            [*code, _matrix_to_lists(cells)], [*_CODE_COLUMNS, "cells"]
        )

    def _linked_pairs(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of linked pairs. Each pair is emitted only for the first layout in which it shares a cell."""
        vectors = rescale_vectors(_lists_to_matrix(tile["vector"]))
        norms = np.linalg.norm(vectors, axis=1)
        earlier_cells = _lists_to_matrix(tile["earlier_cells"]).T
        for rows, columns, is_candidate in self._promising_pairs(tile):
            for cells in earlier_cells:
                is_candidate &= cells[rows, None] != cells[columns]
            if is_candidate.any():
                cosines = (
                    vectors[rows]
                    @ vectors[columns].T
                    / np.outer(norms[rows], norms[columns])
                )
                left, right = np.nonzero(is_candidate & (cosines >= self.threshold))
                yield rows[left], columns[right]

    def _promising_pairs(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, column indices and a mask of pairs whose upper confidence bound meets the threshold."""
        parts = tile["part"].to_numpy()
        last_part_start = np.searchsorted(parts, parts[-1])
        num_queries = last_part_start or len(tile)
        words, factors, planes, steps = tile.select(_CODE_COLUMNS).columns
        codes = BinaryCodes(
            _lists_to_matrix(words),
            factors.to_numpy(),
            _lists_to_matrix(planes),
            steps.to_numpy(),
        )
        for start in range(0, num_queries, _PROBE_BATCH_SIZE):
            query_slice = slice(start, min(start + _PROBE_BATCH_SIZE, num_queries))
            target_slice = slice(max(last_part_start, start), len(tile))
            is_candidate = np.less.outer(np.r_[query_slice], np.r_[target_slice])
            if not self.is_exact:
                queries = codes.take(query_slice)
                targets = codes.take(target_slice)
                margin = (
                    _STANDARD_ERRORS * targets.standard_errors(queries, self.threshold)
                    + _ROUNDING_TOLERANCE
                )
                is_candidate &= targets.estimates(queries) >= self.threshold - margin
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            yield query_slice.start + rows, target_slice.start + columns, is_candidate[
                np.ix_(rows, columns)
            ]


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, used to group exact duplicates without comparing full vectors."""
    return unhex(
        concat(*(lpad(F.hex(xxhash64(lit(salt), vector)), 16, "0") for salt in (0, 1)))
    )


def _build_index(hashed_df: DataFrame, search: CosineSearch) -> DataFrame:
    """Materialize the distinct vectors with their binary codes, correction factors and cells."""
    distinct_df = (
        hashed_df.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    entry = make_arrow_udf(
        hashed_df.sparkSession, search.index_entries, _INDEX_ENTRY_SCHEMA
    )("vector")
    return materialize_table(
        distinct_df.withColumn("entry", entry).select(*distinct_df.columns, "entry.*"),
        "vector-codes",
    )[0]


def _find_similar_pairs(
    index: DataFrame, search: CosineSearch, part_size: int
) -> DataFrame:
    """Search every tile for links. A tile pairs a part of a cell with itself or another part; most cells have one."""
    entries = index.select("*", posexplode("cells").alias("layout", "cell"))
    paired_df = split_cells(entries, part_size).withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    tile_id = (least("part", "other") * col("parts") + greatest("part", "other")).alias(
        "tile"
    )
    codes = paired_df.select("cell", tile_id, "part", "node", *_CODE_COLUMNS)
    schema = "cell bigint, tile bigint, part bigint, node binary"
    candidates, _ = materialize_table(
        map_groups(codes, ["cell", "tile"], search.screen_tile, schema),
        "promising-nodes",
    )
    earlier_cells = F.slice(
        "cells", 1, (array_position("cells", col("cell")) - 1).cast("int")
    )
    tiles = (
        candidates.join(index, "node")
        .withColumn("earlier_cells", earlier_cells)
        .drop("id", "cells")
    )
    matches = map_groups(
        tiles,
        ["cell", "tile"],
        search.link_tile,
        "node binary, root binary, links bigint",
    )
    return materialize_table(matches, "links")[0]


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    values, offsets = flatten_lists(lists)
    return values.reshape(len(lists), offsets[1])


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
