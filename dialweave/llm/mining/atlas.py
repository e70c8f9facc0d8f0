"""Map a table's multi-index cells to shards, so that queries are routed only to shards that may contain matches.

Cells are grouped into regions of about one shard each. An oversized cell gets its own region and is split across
several shards. The layout has one entry per non-empty cell, so its size is bounded by the codebooks regardless of
table size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dialweave.llm.common.arrays import to_padded_matrix
from dialweave.llm.common.batches import make_arrow_udf
from dialweave.llm.mining.multi_index import (
    Codebooks,
    ScoreWindow,
    assign_to_centroids,
    widened,
)

_DISTANCE_COLUMNS = ("front_distance", "back_distance")


@dataclass(frozen=True)
class ShardLayout:
    """The non-empty ``cells``, their per-half ``codes`` and ``radii``, their ``regions``, and ``shards`` per region."""

    codebooks: Codebooks
    cells: np.ndarray
    codes: Sequence[np.ndarray]
    radii: Sequence[np.ndarray]
    regions: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, codebooks: Codebooks, shard_size: int) -> ShardLayout:
        """Build the shard layout for ``rows``, the output of ``assign_cells``."""
        aggregations = [
            count("*").alias("size"),
            *(F.max(name).alias(name) for name in _DISTANCE_COLUMNS),
        ]
        cell_stats = rows.groupBy("cell").agg(*aggregations).toArrow().sort_by("cell")
        cells, sizes, *radii = (column.to_numpy() for column in cell_stats.columns)
        codes = np.divmod(cells, len(codebooks.back))
        regions = _group_cells_into_regions(sizes, shard_size)
        centroids = codebooks.front[codes[0]], codebooks.back[codes[1]]
        shard_counts = np.ceil(np.bincount(regions, sizes) / shard_size).astype(
            np.int32
        )
        return cls(
            codebooks,
            cells,
            codes,
            list(map(widened, radii, centroids)),
            regions,
            shard_counts,
        )

    @property
    def region_by_cell(self) -> np.ndarray:
        regions = np.zeros(
            len(self.codebooks.front) * len(self.codebooks.back), np.int32
        )
        regions[self.cells] = self.regions
        return regions

    def routes(
        self,
        queries: pa.Array,
        windows: Iterable[Sequence[ScoreWindow]],
        best_only: bool,
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, the regions with a cell that may contribute to one of its score ``windows``.

        With ``best_only``, yield only the region of the cell whose centroid scores closest to the highest score the
        windows accept.
        """
        halves = self.codebooks.halves(
            to_padded_matrix(queries, common_dimension(queries, self.codebooks))
        )
        for idx, query_windows in enumerate(windows):
            centroid_scores = sum(
                (centroids @ points[idx])[codes]
                for (points, centroids), codes in zip(halves, self.codes)
            )
            margins = sum(
                np.linalg.norm(points[idx]) * radii
                for (points, _), radii in zip(halves, self.radii)
            )
            candidates = np.flatnonzero(
                np.any(
                    [
                        window.may_take_from(
                            centroid_scores - margins, centroid_scores + margins
                        )
                        for window in query_windows
                    ],
                    axis=0,
                )
            )
            if best_only and len(candidates):
                target_score = min(
                    centroid_scores.max(),
                    float(max(window.most for window in query_windows)),
                )
                candidates = candidates[
                    np.abs(centroid_scores[candidates] - target_score).argmin(
                        keepdims=True
                    )
                ]
            yield np.unique(self.regions[candidates])


def assign_cells(rows: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the ``cell`` of each row's ``vector`` and the distances from its two halves to that cell's centroids."""

    def assign_batch(vectors: pa.Array) -> pa.Array:
        halves = codebooks.halves(
            to_padded_matrix(vectors, common_dimension(vectors, codebooks))
        )
        (front_codes, back_codes), distances = zip(
            *(assign_to_centroids(*half) for half in halves)
        )
        cells = (front_codes * len(codebooks.back) + back_codes).astype(np.int32)
        return pa.StructArray.from_arrays(
            [cells, *distances], ["cell", *_DISTANCE_COLUMNS]
        )

    assign_udf = make_arrow_udf(
        rows.sparkSession,
        assign_batch,
        "cell int, " + ", ".join(f"{name} double" for name in _DISTANCE_COLUMNS),
    )
    return rows.withColumn("place", assign_udf("vector")).select(
        *rows.columns, "place.*"
    )


def common_dimension(vectors: pa.Array, codebooks: Codebooks) -> int:
    """Return the smallest dimension that fits both ``vectors`` and the codebooks."""
    return max(codebooks.dimensions, pc.max(pc.list_value_length(vectors)).as_py() or 0)


def _group_cells_into_regions(sizes: np.ndarray, shard_size: int) -> np.ndarray:
    """Return each cell's region id, starting a new region whenever a cell would exceed the shard's remaining capacity."""
    regions, region, remaining_capacity = [], -1, 0
    for size in sizes.tolist():
        if size > remaining_capacity:
            region = region + 1
            remaining_capacity = shard_size
        regions.append(region)
        remaining_capacity -= size
    return np.array(regions, np.int32)
