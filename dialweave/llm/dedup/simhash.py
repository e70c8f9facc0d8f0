"""Near-duplicate text detection using SimHash (Charikar, 2002) and sharded BK-trees.

With a single tree over all fingerprints, every query would visit a large fraction of the nodes. Instead, the 64 bits
are split into enough blocks that any two fingerprints within the radius match exactly on some combination of blocks
(Manku, Jain and Das Sarma, 2007). Each value of each combination gets its own small tree, and no match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from dialweave.llm.common.batches import apply_text_udf, map_groups
from dialweave.llm.dedup.bk_tree import BKForest
from dialweave.llm.dedup.groups import SpanningForest, assign_component_ids, split_cells
from dialweave.operators.lookup import LookupTable
from dialweave.scratch import materialize_table

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
# Require more matching blocks when the expected tree size for unrelated fingerprints exceeds this limit.
_TREE_SIZE = 256
_SHARD_SCHEMA = "cell bigint, part bigint, keys array<bigint>, fingerprints array<bigint>, edges array<bigint>"


def find_near_duplicate_texts(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = 4096,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (a signed 64-bit integer) and ``component_id``.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the smallest
    id in the connected component. Null and blank texts have fingerprint zero and are linked like any other text.
    Duplicate rows are all returned. A row with a null id can be linked, but never supplies the ``component_id``.
    ``shard_size`` limits the number of fingerprints per shard and does not affect the result. Empty input returns no
    rows. Each text is hashed whole, so task memory must be many times the size of the text.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError("shingle_words must be positive and max_distance from 0 to 31")
    fingerprint = apply_text_udf(
        docs, text_column, partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    hashed_df, _ = materialize_table(
        docs.select(col(id_column).alias("id"), fingerprint.alias("node")),
        "fingerprints",
    )
    distinct_df = hashed_df.groupBy("node").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    nodes, num_nodes = materialize_table(distinct_df, "fingerprints")
    edges, _ = materialize_table(
        _find_edges(
            _build_shards(nodes, num_nodes, max_distance, shard_size), max_distance
        ),
        "links",
    )
    components = LookupTable(assign_component_ids(nodes, edges).drop("copies"), "node")
    return components.attach(hashed_df, how="left").select(
        col("id").alias(id_column),
        col("node").alias("fingerprint"),
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicate_texts(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per component: the one with the smallest id (nulls last, ties broken by text hash).

    Components are computed from ids and fingerprints only. Full rows are shuffled once, for an anti join against the
    keys to drop. A second pass is needed only if a retained row has duplicates with the same id and text.
    """
    row_key = struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("content"),
    ).alias("key")
    texts = docs.select(row_key, col(text_column).alias("text"))
    components = find_near_duplicate_texts(
        texts, shingle_words, max_distance, id_column="key"
    )
    is_representative = (col("key") == col("component_id")).alias("leads")
    duplicate_keys = (
        components.groupBy("key", is_representative)
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    keys_to_drop = LookupTable(duplicate_keys.drop("count"), "key", may_broadcast=False)
    duplicate_representatives = LookupTable(keys_to_drop.table.filter("leads"), "key")

    keyed_df = docs.select(row_key, struct("*").alias("data"))
    deduplicated_df = keys_to_drop.missing(keyed_df)
    if duplicate_representatives.row_count:
        deduplicated_df = deduplicated_df.union(
            duplicate_representatives.matching(keyed_df).dropDuplicates(["key"])
        )
    return deduplicated_df.select("data.*")


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash fingerprint of each text after ASCII lowercasing.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles.
    """
    packed = b"".join(
        _compute_simhash(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def block_masks(num_nodes: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    Larger inputs get wider masks.
    """
    num_matching = 1
    while (
        num_matching < max_distance
        and num_nodes / 2 ** (64 * num_matching / (max_distance + num_matching))
        > _TREE_SIZE
    ):
        num_matching += 1
    bits = np.int64(1) << np.arange(64)
    blocks = [
        int(block.sum()) for block in np.array_split(bits, max_distance + num_matching)
    ]
    return [sum(combination) for combination in combinations(blocks, num_matching)]


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(batch)
    return np.packbits(votes > 0).tobytes()


def _build_shards(
    nodes: DataFrame, num_nodes: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Build one row of BK-trees per shard. Cells average half of ``shard_size``, so only skewed cells are split."""
    masks = block_masks(num_nodes, max_distance)
    keys = array(*(xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks))
    num_cells = max(1, math.ceil(2 * num_nodes * len(masks) / shard_size))
    entries = nodes.select("node", explode(keys).alias("key")).withColumn(
        "cell", pmod("key", lit(num_cells))
    )
    return map_groups(
        split_cells(entries, shard_size), ["cell", "part"], _build_shard, _SHARD_SCHEMA
    ).select(struct("cell", "part").alias("shard"), *BKForest._fields)


def _build_shard(entries: pa.Table) -> pa.Table:
    forest = BKForest.build(entries["key"].to_numpy(), entries["node"].to_numpy())
    arrays = {name: [values] for name, values in forest._asdict().items()}
    return pa.table(
        {"cell": entries["cell"][:1], "part": entries["part"][:1], **arrays}
    )


def _find_edges(shards: DataFrame, max_distance: int) -> DataFrame:
    """Query each shard with its own fingerprints and those from later parts of the same cell.

    The trees are broadcast if their measured size allows it. Otherwise they are shuffle-joined with their queries.
    """
    trees = LookupTable(shards, "shard")
    queries = trees.table.select(
        col("shard.cell"),
        explode(sequence(lit(0), "shard.part")).alias("part"),
        col("keys").alias("probe_keys"),
        col("fingerprints").alias("probes"),
    ).select(struct("cell", "part").alias("shard"), "probe_keys", "probes")

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                keys, query_fingerprints, *forest_arrays = (
                    scalar.values.to_numpy() for scalar in row
                )
                yield _find_spanning_edges(
                    BKForest(*forest_arrays), keys, query_fingerprints, max_distance
                )

    joined_df = trees.attach(queries).select("probe_keys", "probes", *BKForest._fields)
    return joined_df.mapInArrow(search_shards, "low bigint, high bigint").distinct()


def _find_spanning_edges(
    trees: BKForest, keys: np.ndarray, queries: np.ndarray, radius: int
) -> pa.RecordBatch:
    nodes, node_idx = np.unique(
        np.concatenate([queries, trees.fingerprints]), return_inverse=True
    )
    spanning_forest = SpanningForest(len(nodes))
    for query_idx, match_idx in trees.search(keys, queries, radius):
        spanning_forest.link(node_idx[query_idx], node_idx[len(queries) + match_idx])
    roots = nodes[spanning_forest.root]
    return pa.record_batch(
        {"low": roots[roots != nodes], "high": nodes[roots != nodes]}
    )
