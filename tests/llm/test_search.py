import math
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from dialweave.llm import queries
from dialweave.llm.search import top_k_indices, quantize_embeddings, top_matches
from dialweave.queries.statements import load_statement
from tests.llm.corpus import with_colliding_columns
from tests.support import sort_rows, collect_sorted, tables_folder

SPARSE_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def brute_force_top_k(query_rows, candidate_rows, k):
    expected = []
    for query_id, terms, weights in query_rows:
        query = dict(zip(terms, weights))
        scores = [
            (sum(query.get(term, 0) * weight for term, weight in zip(*row[1:])), row[0])
            for row in candidate_rows
        ]
        top_k = sorted(
            (-score, candidate_id)
            for score, candidate_id in scores
            if candidate_id != query_id
        )[:k]
        expected += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(top_k, 1)
        ]
    return sort_rows(expected)


def test_query_matches_sql(spark):
    folder = tables_folder("sf0.001")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(
            load_statement("embedding_top_matches", queries.SQL_FOLDER)
        )
        actual = queries.embedding_top_matches(spark, folder)
        assert (actual.columns, collect_sorted(actual)) == (
            expected.columns,
            sort_rows(expected.fetchall()),
        )


def test_handles_sparse_vectors_with_ties_across_shards_and_blocks(spark):
    rng = random.Random(0)
    sizes = [rng.randint(0, 5) for _ in range(300)]
    rows = [
        (i - 20, rng.sample(range(30), n), rng.choices([-2, -1, 0, 1, 2], k=n))
        for i, n in enumerate(sizes)
    ]
    candidate_rows = rows + rows[:25]
    query_rows = rows[::7] + rows[:1]
    input_dfs = (
        spark.createDataFrame(input_rows, SPARSE_SCHEMA)
        for input_rows in (query_rows, candidate_rows)
    )
    actual = top_matches(*input_dfs, 6, shard_size=9, block_size=10)
    assert collect_sorted(actual) == brute_force_top_k(query_rows, candidate_rows, 6)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, []),
        (2, [0.0, 0.0]),
        (3, [1.0]),
        (4, [-0.999, 1.0, 9.0]),
        (5, [2.0**47, 0.0]),
    ]
    df = quantize_embeddings(
        with_colliding_columns(
            spark.createDataFrame(
                valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
            )
        )
    )
    assert collect_sorted(
        top_matches(df.filter("id = 0 or id > 6 or id is null"), df, 9)
    ) == [
        (0, 1, 5, 2**62),
        (0, 2, 3, 128 * 256),
        (0, 3, 1, 0),
        (0, 4, 2, 0),
        (0, 5, 4, 128 * -256 - 256),
    ]


def test_scores_exceeding_int64_rank_exactly_or_raise_overflow(spark):
    query_df = spark.createDataFrame([(0, [5], [2**40])], SPARSE_SCHEMA)
    candidate_df = spark.createDataFrame(
        [(1, [5], [-(2**40)]), (2, [5], [7]), (3, [5], [2**40]), (4, [5], [2**41])],
        SPARSE_SCHEMA,
    )
    assert collect_sorted(top_matches(query_df, candidate_df.filter("id < 3"), 1)) == [
        (0, 1, 2, 7 * 2**40)
    ]
    with pytest.raises(PythonException, match="OverflowError"):
        top_matches(query_df, candidate_df, 1).collect()


def test_includes_self_matches_when_skip_own_id_is_false(spark):
    df = spark.createDataFrame([(1, [5], [3]), (2, [5], [2])], SPARSE_SCHEMA)
    assert collect_sorted(top_matches(df, df, 1, skip_own_id=False)) == [
        (1, 1, 1, 9),
        (2, 1, 1, 6),
    ]


def test_empty_queries_or_candidates_return_no_matches(spark):
    single_row_df = spark.createDataFrame([(1, [5], [3])], SPARSE_SCHEMA)
    empty_df = spark.createDataFrame([], SPARSE_SCHEMA)
    assert (
        top_matches(single_row_df, empty_df, 5).collect()
        == top_matches(empty_df, single_row_df, 5).collect()
        == []
    )


@given(st.lists(st.integers(-3, 3)), st.integers(1, 6))
def test_top_k_indices_breaks_ties_like_stable_sort(scores, k):
    expected = sorted(range(len(scores)), key=lambda i: -scores[i])[:k]
    assert sorted(top_k_indices(np.array(scores), k)) == sorted(expected)
