import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from dialweave.llm import queries
from dialweave.llm.sharding import (
    FeistelPermutation,
    assign_shuffled_shards,
    write_shards,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import sort_rows, list_part_files, collect_sorted, tables_folder


def reference_permutation(index, size, seed=0):
    """Permute an index in pure Python: eight SplitMix64 Feistel rounds, cycle walking until it is in range."""

    def splitmix64(value):
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value %= 2**64
            value = (value ^ value >> shift) * multiplier
        return value

    radix = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    left, right = divmod(index, radix)
    for round_number in range(1, 9):
        left, right = (
            right,
            left
            ^ splitmix64(right + splitmix64(round_number * 0x9E3779B97F4A7C15 + seed))
            % radix,
        )
    return (
        position
        if (position := right * radix + left) < size
        else reference_permutation(position, size, seed)
    )


def test_query_assigns_shard_and_slot_by_permuted_row_number(spark):
    rows = sorted(corpus.read_sample_rows("documents"), key=lambda row: row["doc_id"])
    positions = [reference_permutation(index, len(rows)) for index in range(len(rows))]
    texts = [row["text"].encode() for row in rows]
    assert collect_sorted(queries.document_shards(spark, tables_folder("sf0.001"))) == [
        (
            row["doc_id"],
            len(text) + 1,
            zlib.crc32(text),
            "rows",
            position % 8,
            position // 8,
            None,
        )
        for row, text, position in zip(rows, texts, positions)
    ]


def test_edge_case_slot_assignment_is_independent_of_partitioning(spark, as_if_large):
    docs = corpus.with_colliding_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    ).withColumn("Shard", create_map(lit(1), lit(2)))
    sharded = assign_shuffled_shards(docs, 4).collect()
    assert sorted(row.slot * 4 + row.shard for row in sharded) == list(
        range(len(EDGE_CASE_DOCUMENTS))
    )
    assert sort_rows(row[:3] for row in sharded) == sort_rows(EDGE_CASE_DOCUMENTS)
    corpus.assert_colliding_columns_preserved(sharded)
    assert collect_sorted(
        assign_shuffled_shards(docs.repartition(3, "text"), 4)
    ) == sort_rows(map(tuple, sharded))


def test_null_and_empty_text_have_same_size_and_checksum(spark, tmp_path):
    make_documents_df(spark, [(1, None), (2, "")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(
        queries.document_shards(spark, str(tmp_path)).select("size", "text_crc32")
    ) == [(1, 0), (1, 0)]


def test_empty_table_returns_no_shard_assignments(spark):
    assert assign_shuffled_shards(make_documents_df(spark, []), 8).collect() == []


def test_written_shards_read_back_in_slot_order(spark, as_if_large, tmp_path):
    write_shards(
        assign_shuffled_shards(spark.range(500), 3, id_column="id", seed=7),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = list_part_files(tmp_path / "shards" / f"shard={shard}")
        ids = [
            row_id for path in files for row_id in pq.read_table(path)["id"].to_pylist()
        ]
        assert ids == FeistelPermutation(500, 7).backward(range(shard, 500, 3)).tolist()


@given(st.integers(0, 1100), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.forward(range(size))
    assert sorted(positions) == list(range(size))
    assert permutation.backward(positions).tolist() == list(range(size))


def test_permutation_supports_random_access_on_large_domain():
    permutation = FeistelPermutation(10**15 + 3)
    indices = [0, 10**9, 10**15 + 2]
    assert permutation.backward(permutation.forward(indices)).tolist() == indices
    with pytest.raises(ValueError):
        permutation.forward([10**15 + 3])


def test_permutation_is_well_shuffled_and_depends_on_seed():
    indices = np.arange(20_000)
    positions, other_positions = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    for baseline in (indices, np.roll(positions, 1), other_positions):
        assert abs(np.corrcoef(positions, baseline)[0, 1]) < 0.03
    assert np.bincount(positions[:4000] % 8).min() > 420
