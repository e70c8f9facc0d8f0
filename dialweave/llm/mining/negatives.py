"""Mine hard negatives that score slightly below an anchor's positives, where they are unlikely to be false negatives.

Rows are sharded by multi-index cell. Each anchor runs two searches: one for its positives, then one for negatives in
score windows derived from those positives. Each search first probes one promising shard to raise the windows' score
thresholds, then scans only shards with a cell whose bounds meet those thresholds. The anchors routed to a shard are
split into blocks, so neither a large cell nor a frequently queried one overloads a task. Each shard emits only its
top-k rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    get,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from dialweave.llm.common.arrays import to_padded_matrix
from dialweave.llm.common.batches import make_arrow_udf, map_groups
from dialweave.llm.mining.atlas import ShardLayout, common_dimension, assign_cells
from dialweave.llm.mining.multi_index import Codebooks, MultiIndex, ScoreWindow
from dialweave.operators.groups import top_n_per_key
from dialweave.scratch import materialize_table

_RESULT_COLUMNS = ("anchor", "window", "id", "score")


class _SearchSpec(NamedTuple):
    """Search criteria: matching or different labels, results per window, and each anchor's score ranges (``ends``)."""

    same_label: bool
    size: int
    ends: Callable[[dict], list[tuple[float, float]]]

    def windows(self, anchor: dict) -> list[ScoreWindow]:
        """Build the anchor's score windows. If the probe filled a window, its lowest score becomes the lower bound."""
        thresholds = dict(anchor.get("floors") or [])
        return [
            ScoreWindow(self.size, thresholds.get(i, lower), upper)
            for i, (lower, upper) in enumerate(self.ends(anchor))
        ]


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    min_ratio: Fraction = Fraction(50, 100),
    max_ratio: Fraction = Fraction(95, 100),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    centroids: int = 16,
    sample_size: int = 8192,
    shard_size: int = 16384,
    block_size: int = 4096,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) training triplets from ``rows`` with integer vectors.

    Rows are scored by exact inner product with the anchor and ranked by descending score, then ascending id. Each
    anchor gets the top ``positives`` rows with the same label and a different id, numbered by ``positive_rank``. Each
    positive gets the top ``negatives`` rows with a different label whose ``negative_score`` is between ``min_ratio``
    and ``max_ratio`` times the ``positive_score``, numbered by ``rank``. A positive with no such rows, including any
    that scores below zero, produces no output.

    The codebooks have up to ``centroids`` entries each and are fitted on at most ``sample_size`` rows. Every row is
    indexed, and the result is exact regardless of the codebooks.

    Rows with a null id, label, vector or vector component are ignored. Shorter vectors are zero-padded. Duplicate rows
    can occupy several ranks, and duplicate anchors each produce their own results. Empty input returns no rows, and no
    other columns are read. The job fails if a retrieved score overflows 64 bits.
    """
    if min(positives, negatives, centroids, sample_size, shard_size, block_size) < 1:
        raise ValueError("all counts and sizes must be positive")
    keyed_df = rows.select(
        monotonically_increasing_id().alias("row"),
        col(id_column).cast("bigint").alias("id"),
        col(label_column).alias("label"),
        col(vector_column).cast("array<bigint>").alias("vector"),
        is_anchor.alias("asks"),
    )
    valid_df = keyed_df.dropna(subset=["id", "label"]).filter(
        forall("vector", lambda component: component.isNotNull())
    )
    sample = (
        valid_df.orderBy(xxhash64("id", "vector"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    codebooks = Codebooks.fit(to_padded_matrix(sample["vector"]), centroids)
    indexed_df, _ = materialize_table(
        assign_cells(valid_df, codebooks), "labelled-vectors"
    )
    layout = ShardLayout.of(indexed_df, codebooks, shard_size)
    anchors = indexed_df.filter("asks").select(*valid_df.columns)
    candidates_df = indexed_df.select(
        *valid_df.columns, get(lit(layout.region_by_cell), "cell").alias("region")
    )
    find_top_rows = partial(
        _find_top_rows, rows=candidates_df, atlas=layout, block_size=block_size
    )

    def get_negative_ranges(anchor: dict) -> list[tuple[int, int]]:
        return [
            (math.ceil(min_ratio * hit["score"]), math.floor(max_ratio * hit["score"]))
            for hit in anchor["positives"]
        ]

    positives_df = find_top_rows(
        anchors, _SearchSpec(True, positives, lambda _: [(-math.inf, math.inf)])
    )
    positives_agg = sort_array(collect_list(struct("rank", "id", "score"))).alias(
        "positives"
    )
    anchors, _ = materialize_table(
        anchors.join(
            positives_df.groupBy(col("anchor").alias("row")).agg(positives_agg), "row"
        ),
        "anchors",
    )
    anchor_lookup_df = anchors.select(
        col("row").alias("anchor"), col("id").alias("anchor_id"), "positives"
    )
    triplets_df = find_top_rows(
        anchors, _SearchSpec(False, negatives, get_negative_ranges)
    ).join(anchor_lookup_df, "anchor")
    positive = get("positives", col("window").cast("int"))
    return triplets_df.select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
        positive["rank"].alias("positive_rank"),
    )


def _find_top_rows(
    anchors: DataFrame,
    search: _SearchSpec,
    rows: DataFrame,
    atlas: ShardLayout,
    block_size: int,
) -> DataFrame:
    """Return the ``id``, ``score`` and ``rank`` of the top rows across all shards, per ``anchor`` and ``window``."""
    search_shards = partial(
        _search_routed_shards,
        search=search,
        rows=rows,
        atlas=atlas,
        block_size=block_size,
    )
    probe_routes_df = _route_anchors(anchors, search, atlas, is_probe=True)
    probe_hits_df, _ = materialize_table(
        search_shards(probe_routes_df, is_probe=True), "probed"
    )
    window_stats_df = probe_hits_df.groupBy("anchor", "window").agg(
        count("*").alias("found"), F.min("score").alias("floor")
    )
    thresholds_agg = map_from_entries(collect_list(struct("window", "floor"))).alias(
        "floors"
    )
    thresholds_df = (
        window_stats_df.filter(col("found") == search.size)
        .groupBy(col("anchor").alias("row"))
        .agg(thresholds_agg)
    )
    probed_anchors_df = probe_routes_df.select(
        *anchors.columns, get("regions", 0).alias("probed")
    ).join(thresholds_df, "row", "left")
    other_hits_df = search_shards(
        _route_anchors(probed_anchors_df, search, atlas, is_probe=False), is_probe=False
    )
    return top_n_per_key(
        probe_hits_df.union(other_hits_df),
        ["anchor", "window"],
        [desc("score"), "id"],
        search.size,
        "rank",
    )


def _route_anchors(
    anchors: DataFrame, search: _SearchSpec, atlas: ShardLayout, is_probe: bool
) -> DataFrame:
    """Add the ``regions`` that each anchor must search, and materialize the result."""

    def compute_routes(batch: pa.StructArray) -> pa.Array:
        windows = map(
            search.windows,
            pa.Table.from_struct_array(batch).drop_columns("vector").to_pylist(),
        )
        return pa.array(
            atlas.routes(batch.field("vector"), windows, is_probe), pa.list_(pa.int32())
        )

    route_udf = make_arrow_udf(anchors.sparkSession, compute_routes, "array<int>")
    return materialize_table(
        anchors.withColumn("regions", route_udf(struct(*anchors.columns))), "routes"
    )[0]


def _search_routed_shards(
    routed: DataFrame,
    is_probe: bool,
    search: _SearchSpec,
    rows: DataFrame,
    atlas: ShardLayout,
    block_size: int,
) -> DataFrame:
    """Return the top rows from the shards each anchor is routed to. Regions that no anchor queries are not shuffled.

    The probe pass searches only the first shard of its region; the second pass searches all the remaining shards.
    """

    def lookup_by_region(bucket_counts: np.ndarray) -> Column:
        return get(lit(bucket_counts), "region")

    def hash_to_bucket(bucket_counts: np.ndarray) -> Column:
        return pmod(xxhash64("row"), lookup_by_region(bucket_counts))

    def explode_buckets(bucket_counts: np.ndarray) -> Column:
        return explode(sequence(lit(0), lookup_by_region(bucket_counts) - 1))

    anchor_regions_df = routed.withColumn("region", explode("regions")).drop("regions")
    block_counts = np.zeros_like(atlas.shards)
    for region, num_anchors in anchor_regions_df.groupBy("region").count().collect():
        block_counts[region] = math.ceil(num_anchors / block_size)
    shard_counts = np.where(
        block_counts > 0, 1 if is_probe else atlas.shards, 0
    ).astype(np.int32)

    queries_df = anchor_regions_df.withColumns(
        {"block": hash_to_bucket(block_counts), "shard": explode_buckets(shard_counts)}
    )
    if not is_probe:
        queries_df = queries_df.filter(
            (col("shard") > 0) | ~col("region").eqNullSafe(col("probed"))
        )
    candidates_df = rows.withColumn("shard", hash_to_bucket(atlas.shards)).filter(
        col("shard") < lookup_by_region(shard_counts)
    )
    candidates_df = candidates_df.withColumns(
        {"asks": lit(False), "block": explode_buckets(block_counts)}
    )
    combined_df = queries_df.unionByName(candidates_df, allowMissingColumns=True)
    search_shard = partial(_search_shard, search=search, codebooks=atlas.codebooks)
    hits_df = map_groups(
        combined_df,
        ["region", "shard", "block"],
        search_shard,
        ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS),
    )
    return top_n_per_key(
        hits_df, ["anchor", "window"], [desc("score"), "id"], search.size, "rank"
    )


def _search_shard(met: pa.Table, search: _SearchSpec, codebooks: Codebooks) -> pa.Table:
    label_codes = met["label"].combine_chunks().dictionary_encode().indices
    met = met.drop_columns("label").append_column("label", label_codes)
    dimension = common_dimension(met["vector"], codebooks)
    anchors = met.filter(met["asks"])
    rows = met.filter(pc.invert(met["asks"])).sort_by("id")
    hits = np.fromiter(
        _found(anchors, rows, dimension, search, codebooks),
        (np.int64, len(_RESULT_COLUMNS)),
    )
    return pa.table(dict(zip(_RESULT_COLUMNS, hits.T)))


def _found(
    anchors: pa.Table,
    rows: pa.Table,
    dimension: int,
    search: _SearchSpec,
    codebooks: Codebooks,
) -> Iterator[tuple]:
    if not len(rows):
        return
    index = MultiIndex(to_padded_matrix(rows["vector"], dimension), codebooks)
    ids = rows["id"].to_numpy()
    labels = rows["label"].to_numpy()

    def is_eligible(anchor: dict, indices: np.ndarray) -> np.ndarray:
        has_same_label = labels[indices] == anchor["label"]
        return (
            has_same_label & (ids[indices] != anchor["id"])
            if search.same_label
            else ~has_same_label
        )

    for anchor, query in zip(
        anchors.drop_columns("vector").to_pylist(),
        to_padded_matrix(anchors["vector"], dimension),
    ):
        windows = search.windows(anchor)
        index.fill(windows, query, partial(is_eligible, anchor))
        for window_index, window in enumerate(windows):
            yield from (
                (anchor["row"], window_index, ids[row_index], score)
                for score, row_index in window.best
            )
