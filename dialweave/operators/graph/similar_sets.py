"""Set similarity self-join on neighbor sets, without comparing all pairs of nodes.

Three lossless filters prune the candidate pairs: prefix and positional filters (Xiao, Wang, Lin and Yu, 2008)
and a bitmap filter (Sandes, Teodoro and Melo, 2020). Exact overlaps are then computed for the remaining pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from dialweave.operators.graph.adjacency import symmetrize_edges
from dialweave.operators.lookup import LookupTable
from dialweave.operators.ordering import with_row_number_per_key
from dialweave.scratch import checkpoint
from dialweave.session import get_shuffle_partitions

_ROWS_PER_SHARD = 2000
# Sets up to this size use three-member bucket keys when the first member is in over _LARGE_BUCKET_THRESHOLD sets.
_SMALL_SET_SIZE = 8
_LARGE_BUCKET_THRESHOLD = 64


def find_similar_neighbor_sets(
    edges: DataFrame, threshold: float, min_overlap: int
) -> DataFrame:
    """Return ``low``, ``high``, ``overlap`` and Jaccard ``similarity`` for the pairs that meet both thresholds."""
    members = checkpoint(
        _rank_members_by_frequency(symmetrize_edges(checkpoint(edges)), min_overlap)
    )
    overlaps = _count_overlaps(
        checkpoint(_generate_candidates(members, threshold, min_overlap)), members
    )
    similarity = col("overlap") / (col("sizes") - col("overlap"))
    return overlaps.filter(
        (col("overlap") >= min_overlap) & (similarity >= threshold)
    ).select(
        least("node", "other").alias("low"),
        greatest("node", "other").alias("high"),
        "overlap",
        similarity.alias("similarity"),
    )


def _rank_members_by_frequency(
    symmetric_edges: DataFrame, min_overlap: int
) -> DataFrame:
    """Rank each set's members (``place``) by ascending global frequency, so hubs come last."""
    member_bit = expr("shiftleft(1L, hash(neighbor) & 63)")
    set_stats = LookupTable(
        symmetric_edges.groupBy("node").agg(
            count("*").alias("size"), bit_xor(member_bit).alias("bitmap")
        ),
        "node",
    )
    members = set_stats.attach_each(
        symmetric_edges, {"node": "", "neighbor": "_of_neighbor"}
    ).drop("bitmap_of_neighbor")
    return with_row_number_per_key(
        members.filter(col("size") >= min_overlap),
        ["node"],
        ["size_of_neighbor", "neighbor"],
        "place",
    )


def _generate_candidates(
    members: DataFrame, threshold: float, min_overlap: int
) -> DataFrame:
    """Return the pairs that pass all filters, with the smaller set as ``node`` and the larger as ``other``."""
    size = col("size")
    other_size = col("other_size")
    required_overlap = _required_overlap(
        threshold / (1 + threshold) * (size + other_size), min_overlap
    )
    hamming_distance = bit_count(col("bitmap").bitwiseXOR(col("other_bitmap")))
    return (
        _generate_bucket_pairs(members, threshold, min_overlap)
        .filter(
            (size < other_size) | ((size == other_size) & (col("node") < col("other")))
        )
        .filter(least("room", "other_room") >= required_overlap)
        .filter(hamming_distance <= size + other_size - 2 * required_overlap)
        .select("node", "other", "size", (size + other_size).alias("sizes"))
        .distinct()
    )


def _generate_bucket_pairs(
    members: DataFrame, threshold: float, min_overlap: int
) -> DataFrame:
    """Return the pairs of sets that share a prefix bucket.

    From their first common member onward, both sets must have enough members to reach the required overlap. Hubs
    sort last, so they only pair sets that consist mostly of hubs. Small sets of that kind are common, and are paired
    only if they match on three members, which is all or most of their required overlap.
    """
    size = col("size")
    small_set_size = _SMALL_SET_SIZE if min_overlap >= 3 else 0
    max_shards = lit(get_shuffle_partitions(members.sparkSession))
    num_shards = least(ceil(col("size_of_neighbor") / _ROWS_PER_SHARD), max_shards)
    index_prefixes = _build_prefix_buckets(
        members,
        _required_overlap(2 * threshold / (1 + threshold) * size, min_overlap),
        small_set_size,
        small_set_size,
    )
    probe_prefixes = _build_prefix_buckets(
        members,
        _required_overlap(threshold * size, min_overlap),
        small_set_size,
        small_set_size / threshold,
    ).select(
        "neighbor",
        "next_two",
        pmod(xxhash64("node"), num_shards).alias("shard"),
        col("node").alias("other"),
        *(col(name).alias(f"other_{name}") for name in ("size", "room", "bitmap")),
    )
    replicated = index_prefixes.withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    )
    return replicated.join(probe_prefixes, ["neighbor", "next_two", "shard"])


def _build_prefix_buckets(
    members: DataFrame,
    required_overlap: Column,
    small_set_size: int,
    max_match_size: float,
) -> DataFrame:
    """Build bucket keys from each prefix member, alone or with each eligible pair of later members (``next_two``).

    A set that exceeds ``small_set_size`` but could still match a small set goes into both kinds of bucket.
    """
    members = members.withColumn("room", col("size") - col("place") + 1)
    in_prefix = col("room") >= required_overlap
    is_frequent = col("size_of_neighbor") > _LARGE_BUCKET_THRESHOLD
    single_member_keys = members.filter(
        in_prefix & (~is_frequent | (col("size") > small_set_size))
    ).withColumn("next_two", lit(0))

    following_window = (
        Window.partitionBy("node")
        .orderBy("place")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    frequent_members = members.filter(is_frequent & (col("size") <= max_match_size))
    prefix_members = frequent_members.withColumn(
        "later", collect_list("neighbor").over(following_window)
    ).filter(in_prefix)
    next_members = F.slice("later", 1, (col("room") - required_overlap + 2).cast("int"))
    pair_hashes = transform(
        next_members,
        lambda third, i: transform(
            F.slice(next_members, 1, i), lambda second: xxhash64(second, third)
        ),
    )
    return single_member_keys.unionByName(
        prefix_members.withColumn("next_two", explode(flatten(pair_hashes))).drop(
            "later"
        )
    )


def _required_overlap(overlap_bound: Column, min_overlap: int) -> Column:
    return greatest(ceil(overlap_bound - 1e-6), lit(min_overlap))


def _count_overlaps(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count the members of each pair's smaller set that are also in the larger set. Large sets are sharded."""
    candidate_nodes = candidates.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    members = LookupTable(candidate_nodes, "node").matching(
        members.select("node", "neighbor", "place")
    )
    last_shard = floor(col("size") / _ROWS_PER_SHARD)
    sharded_candidates = candidates.withColumn(
        "shard", explode(sequence(lit(0), last_shard))
    )
    node_members = members.select(
        "node", "neighbor", floor(col("place") / _ROWS_PER_SHARD).alias("shard")
    )
    other_members = members.select(col("node").alias("other"), "neighbor")
    common_members = sharded_candidates.join(node_members, ["node", "shard"]).join(
        other_members, ["other", "neighbor"]
    )
    return common_members.groupBy("node", "other", "sizes").agg(
        count("*").alias("overlap")
    )
