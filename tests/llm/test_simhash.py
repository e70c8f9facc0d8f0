import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from dialweave.llm import queries
from dialweave.llm.dedup import bk_tree
from dialweave.llm.dedup.bk_tree import BKForest
from dialweave.llm.dedup.groups import SpanningForest, split_cells
from dialweave.llm.dedup.simhash import (
    block_masks,
    drop_near_duplicate_texts,
    find_near_duplicate_texts,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import sort_rows, collect_sorted, tables_folder


def reference_fingerprint(text, shingle_size=4):
    words = corpus.split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def brute_force_groups(rows, shingle_size=4, max_distance=4):
    fingerprints = [reference_fingerprint(row[1], shingle_size) for row in rows]
    edges = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    group_ids = [
        corpus.min_id(rows[i][0] for i in group)
        for group in corpus.reference_components(len(rows), edges)
    ]
    return sort_rows(
        (row[0], fingerprint, group_id)
        for row, fingerprint, group_id in zip(rows, fingerprints, group_ids)
    )


def collect_unsigned_fingerprints(groups):
    return sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups.collect()
    )


def make_near_duplicate_chain(first_id, count):
    """Build documents that each differ from the previous by one word, so the first and last are dissimilar."""
    words = generate_text(first_id, 300).split()
    rows = []
    for step in range(count):
        words[7 * step % len(words)] = f"edit{step}"
        rows.append((first_id + count - step, " ".join(words)))
    return rows


def test_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in corpus.read_sample_rows("documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(rows)
    ]
    assert (
        collect_sorted(queries.simhash_duplicates(spark, tables_folder("sf0.001")))
        == expected
    )
    assert len({group_id for _, _, group_id in expected}) < len(expected)


def test_handles_edge_case_rows_chains_and_skewed_cells_without_broadcast(
    spark, as_if_large
):
    rows = (
        EDGE_CASE_DOCUMENTS
        + make_near_duplicate_chain(100, 60)
        + [(doc_id, generate_text(9, 50)) for doc_id in range(200, 240)]
    )
    assert collect_unsigned_fingerprints(
        find_near_duplicate_texts(
            with_colliding_columns(make_documents_df(spark, rows)), shard_size=6
        )
    ) == brute_force_groups(rows)


def test_custom_shingle_size_and_distance(spark):
    rows = make_near_duplicate_chain(1, 30) + [
        (doc_id, generate_text(doc_id, 20)) for doc_id in range(50, 70)
    ]
    assert collect_unsigned_fingerprints(
        find_near_duplicate_texts(make_documents_df(spark, rows), 2, 1)
    ) == brute_force_groups(rows, 2, 1)


def test_deduplication_keeps_one_complete_row_per_group(spark, any_size):
    deduplicated = drop_near_duplicate_texts(
        with_colliding_columns(
            make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (None, "one", "web")])
        )
    ).collect()
    assert sort_rows(row[:3] for row in deduplicated) == sort_rows(
        EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 4, 5, 8, 9, 10, 11, 12)
    )
    corpus.assert_colliding_columns_preserved(deduplicated)


def test_deduplicates_heavily_repeated_row_with_map_column(spark, as_if_large):
    rows = [(i, generate_text(i, 30)) for i in range(20)]
    docs = make_documents_df(spark, rows + rows[:1] * 10).withColumn(
        "headers", create_map(lit("id"), "doc_id")
    )
    deduplicated = drop_near_duplicate_texts(docs).collect()
    assert sorted((row.headers["id"], row.text) for row in deduplicated) == rows


def test_deduplication_shuffles_texts_once_without_sorting(spark):
    deduplicated = drop_near_duplicate_texts(
        make_documents_df(spark, [(i, generate_text(i // 2, 30)) for i in range(6)])
    )
    plan = deduplicated._jdf.queryExecution().executedPlan().toString()
    # One exchange for the texts, and one for the keys of the dropped rows.
    assert plan.count("Exchange") == 2 and "Sort" not in plan
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2, 4]


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicate_texts(make_documents_df(spark, []), 4, 4).collect() == []


@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-40, 40)), min_size=1),
    st.integers(0, 6),
)
def test_bk_forest_radius_search_matches_brute_force(entries, radius):
    keys, fingerprints = np.array(entries).T.copy()
    forest = BKForest.build(keys, fingerprints)
    actual = [
        pair
        for probes, nodes in forest.search(keys + 1, fingerprints, radius)
        for pair in zip(probes, nodes)
    ]
    assert sorted(actual) == [
        (probe, node)
        for probe, (key, fingerprint) in enumerate(entries)
        for node, other in enumerate(forest.fingerprints.tolist())
        if forest.keys[node] == key + 1
        and ((fingerprint ^ other) % 2**64).bit_count() <= radius
    ]
    assert sorted(zip(forest.keys, forest.fingerprints)) == sorted(entries)


def test_bk_forest_search_prunes_most_nodes(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)
    forest = BKForest.build(np.zeros(2000, int), fingerprints)
    visit_counts = []
    original_hamming = bk_tree.hamming
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda left, right: visit_counts.append(len(left))
        or original_hamming(left, right),
    )
    assert (
        sum(
            len(probes)
            for probes, _ in forest.search(np.zeros(2000, int), fingerprints, 4)
        )
        == 2000
    )
    assert sum(visit_counts) < 0.3 * 2000**2


@pytest.mark.parametrize(
    ("count", "masks"), [(10**5, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_block_masks_scale_with_table_size_without_false_negatives(count, masks):
    actual_masks = block_masks(count, 4)
    assert len(actual_masks) == masks
    for seed in range(500):
        flipped_bits = sum(1 << bit for bit in random.Random(seed).sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in actual_masks)


@given(
    st.lists(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
)
def test_spanning_forest_root_is_smallest_node_in_component(batches):
    forest = SpanningForest(20)
    for edges in batches:
        forest.link(*np.array(edges).T)
    assert forest.root.tolist() == [
        min(group) for group in corpus.reference_components(20, sum(batches, []))
    ]


def test_skewed_cell_is_split_evenly(spark):
    entries = spark.range(9000).selectExpr(
        "id as node", "if(id % 3 = 0, -1, id % 60) as cell"
    )
    parts = split_cells(entries, 200).groupBy("cell", "part").count().collect()
    assert sum(cell == -1 for cell, _, _ in parts) == 15
    assert max(size for _, _, size in parts) < 260
