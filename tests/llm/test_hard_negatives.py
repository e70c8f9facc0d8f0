import math
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if, lit

from dialweave.llm import queries
from dialweave.llm.common.batches import map_groups
from dialweave.llm.mining import negatives
from dialweave.llm.mining.multi_index import (
    Codebooks,
    MultiIndex,
    ScoreWindow,
    multi_sequence,
)
from dialweave.llm.mining.negatives import mine_hard_negatives
from dialweave.queries.statements import load_statement
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_matches_sql, sort_rows, collect_sorted, tables_folder

LABELLED_SCHEMA = "vec_id bigint, embedding array<bigint>, label string"
SQL = load_statement("hard_negative_triples", queries.SQL_FOLDER)


def brute_force_triples(rows, anchors):
    expected = []
    for anchor_id, anchor, anchor_label in anchors:
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in rows
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ][:5]
        for positive_rank, (positive_id, positive_score) in enumerate(positives, 1):
            hard_negatives = [
                (vec_id, -s)
                for s, vec_id, label in ranked
                if label != anchor_label
                and 50 * positive_score <= -100 * s <= 95 * positive_score
            ][:3]
            expected += [
                (anchor_id, positive_id, rank, vec_id, positive_score, s, positive_rank)
                for rank, (vec_id, s) in enumerate(hard_negatives, 1)
            ]
    return sort_rows(expected)


def everything(rows):
    return np.ones(len(rows), bool)


def test_query_matches_sql(spark):
    folder = tables_folder("sf0.1")
    assert_matches_sql(queries.hard_negative_triples(spark, folder), folder, SQL)


def test_query_matches_sql_on_edge_case_vectors(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (i, [rng.uniform(-0.2, 1) for _ in range(rng.randint(0, 4))], i % 3)
        for i in range(-60, 160)
    ]
    rows += [
        (200, None, 1),
        (250, [1.0, None], 1),
        (300, [math.nan], 1),
        (350, [math.inf], 1),
        (400, [1.0], None),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_matches_sql(
        queries.hard_negative_triples(spark, str(tmp_path)), tmp_path, SQL
    )


def test_handles_ties_duplicates_and_label_skew_across_shards_and_blocks(spark):
    rng = random.Random(0)
    rows = [
        (i, rng.choices(range(-2, 4), k=5), rng.choice("aaabc")) for i in range(200)
    ]
    rows += (
        [(200 + i, rows[0][1], rng.choice("ab")) for i in range(100)]
        + rows[:15]
        + [(700, [0] * 5, "a")]
    )
    invalid_rows = [
        (None, [9] * 5, "a"),
        (14, None, "a"),
        (21, [9, None], "a"),
        (28, [9] * 5, None),
    ]
    df = with_colliding_columns(
        spark.createDataFrame(rows + invalid_rows, LABELLED_SCHEMA)
    )
    actual = mine_hard_negatives(
        df,
        col("vec_id") % 7 == 0,
        centroids=4,
        sample_size=20,
        shard_size=40,
        block_size=20,
    )
    assert collect_sorted(actual) == brute_force_triples(
        rows, [row for row in rows if row[0] % 7 == 0]
    )


def test_prunes_shards_and_bounds_task_size_on_skewed_clusters(spark, monkeypatch):
    def spy_map_groups(input_df, keys, *args):
        tasks.extend(
            input_df.groupBy(*keys)
            .agg(count_if("asks").alias("anchors"), count("*").alias("all"))
            .collect()
        )
        return map_groups(input_df, keys, *args)

    rng, tasks = np.random.default_rng(0), []
    cluster = np.maximum(rng.integers(-5, 12, 3000), 0)
    vectors = rng.integers(-99, 99, (12, 32))[cluster] + rng.integers(-9, 9, (3000, 32))
    rows = [(i, vector, "abc"[i % 3]) for i, vector in enumerate(vectors.tolist())]
    monkeypatch.setattr(negatives, "map_groups", spy_map_groups)
    df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    actual = mine_hard_negatives(
        df, col("vec_id") % 50 == 0, shard_size=200, block_size=8
    )
    assert collect_sorted(actual) == brute_force_triples(rows, rows[::50]) != []
    num_candidate_pairs = sum(
        task.anchors * (task.all - task.anchors) for task in tasks
    )
    assert num_candidate_pairs < 2 * len(rows[::50]) * len(rows) / 3
    assert max(task.all for task in tasks) < 300


@pytest.mark.parametrize(
    "rows", [[], [(1, [], "a"), (2, [], "b")], [(1, [3], "a"), (2, [2], "a")]]
)
def test_triple_requires_both_positive_and_negative(spark, rows):
    assert (
        mine_hard_negatives(
            spark.createDataFrame(rows, LABELLED_SCHEMA), lit(True), shard_size=1
        ).collect()
        == []
    )


@given(*[st.lists(st.integers(-5, 5), min_size=1, max_size=7)] * 2)
def test_multi_sequence_yields_each_cell_once_by_descending_sum(first, second):
    cells = list(multi_sequence(np.array(first), np.array(second)))
    sums = [first[i] + second[j] for i, j in cells]
    assert sorted(cells) == list(product(range(len(first)), range(len(second))))
    assert sums == sorted(sums, reverse=True)


def test_search_is_exact_and_scores_few_rows_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-99, 99, (8, 16))[rng.integers(8, size=4000)] + rng.integers(
        -5, 5, (4000, 16)
    )
    index = MultiIndex(vectors, Codebooks.fit(vectors[:500], 32))
    num_scored = 0
    for query in vectors[:40]:
        scores = (vectors @ query).tolist()
        windows = [
            ScoreWindow(5),
            ScoreWindow(3, max(scores) // 2, max(scores) * 95 // 100),
        ]
        num_scored += index.fill(windows, query, everything)
        for window in windows:
            in_range = sorted(
                (-score, row)
                for row, score in enumerate(scores)
                if window.least <= score <= window.most
            )
            assert window.best == [
                (-score, row) for score, row in in_range[: window.size]
            ]
    assert num_scored < 40 * len(vectors) / 4


def test_scores_exceeding_int64_rank_exactly():
    vectors = np.array([[2**40, 0], [2**41, 0], [2**41, 1], [-(2**50), 0]])
    window = ScoreWindow(2)
    MultiIndex(vectors, Codebooks.fit(vectors, 2)).fill(
        [window], np.array([2**40, 1]), everything
    )
    assert window.best == [(2**81 + 1, 2), (2**81, 1)]
