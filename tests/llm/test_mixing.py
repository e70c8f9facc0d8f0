import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from dialweave.llm import queries
from dialweave.llm.mixing import cube
from dialweave.llm.mixing.sampling import mix_sources, explode_copies
from dialweave.llm.mixing.targets import assign_cyclic_weights
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, words_of
from tests.support import sort_rows, collect_sorted, tables_folder


def reference_targets(sizes):
    """Allocate targets by cyclic weights 1, 2, 3, capping each at 3x its source size and redistributing the excess."""
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(sum(sizes.values()))
    while excess:
        for source in weights:
            targets[source] += excess * weights[source] / sum(weights.values())
        excess = sum(max(targets[source] - 3 * sizes[source], 0) for source in sizes)
        targets = {source: min(targets[source], 3 * sizes[source]) for source in sizes}
        weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 3 * sizes[source]
        }
    return {source: float(target) for source, target in targets.items()}


def totals(pairs):
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


def test_query_meets_each_source_target(spark):
    docs = {
        row["doc_id"]: row for row in corpus.read_sample_rows("documents", "sf0.01")
    }
    sizes = totals((doc["source"], len(words_of(doc["text"]))) for doc in docs.values())
    targets = reference_targets(sizes)
    rows = queries.source_mix(spark, tables_folder("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        doc = docs[row.doc_id]
        assert (row.size, row.source_size) == (
            len(words_of(doc["text"])),
            sizes[doc["source"]],
        )
        assert row.target == pytest.approx(targets[doc["source"]])
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / row.source_size) < 1
        )
    sampled_sizes = totals((docs[row.doc_id]["source"], row.taken) for row in rows)
    assert sampled_sizes == pytest.approx(
        targets, abs=np.median([row.size for row in rows]) / 2
    )


def test_handles_edge_case_rows_and_caps_undersized_sources(spark):
    docs = corpus.with_colliding_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (20, " ", "blank")])
    ).withColumn("size", lit("old"))
    mixed = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    rows = mixed.collect()
    targets = reference_targets(
        totals((row.source, len(words_of(row.text))) for row in rows)
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {(row.source, row.copies) for row in rows if row.source != "web"} == {
        *((source, 3) for source in ("", "books", "Émile", None)),
        ("blank", 0),
    }
    corpus.assert_colliding_columns_preserved(rows)
    expected = [
        (row.doc_id, row.text, copy) for row in rows for copy in range(row.copies)
    ]
    assert collect_sorted(
        explode_copies(mixed).select("doc_id", "text", "copy")
    ) == sort_rows(expected)


def test_sampling_across_pools_is_balanced_and_deterministic(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (i % 2500, rng.choice("aaabbcd"), int(rng.lognormvariate(4, 1)))
        for i in range(3000)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, tokens bigint")
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 2.5), ("c", 0.5), ("absent", 9.0)], ["source", "weight"]
    )

    def collect_mix(docs, seed):
        return mix_sources(
            docs, weights, 0.8, size=col("tokens"), pool_size=150, seed=seed
        ).collect()

    first_run = collect_mix(docs, 0)
    budget = 0.8 * sum(size for _, _, size in rows)
    targets = {"a": budget / 4, "b": budget * 2.5 / 4, "c": budget / 8, "d": 0}
    assert totals(
        (row.source, row.copies * row.size) for row in first_run
    ) == pytest.approx(targets, abs=10)
    expected_doc_counts = totals(
        (row.source, row.target / row.source_size) for row in first_run
    )
    assert totals((row.source, row.copies) for row in first_run) == pytest.approx(
        expected_doc_counts, abs=1.5
    )
    assert sort_rows(collect_mix(docs.repartition(5), 0)) == sort_rows(first_run)


def test_empty_table_returns_empty_mix(spark):
    docs = make_documents_df(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))).collect() == []


@given(
    st.lists(st.tuples(st.floats(0, 1), st.sampled_from([0, 1, 7, 7, 500, 10**6]))),
    st.integers(0, 9),
)
def test_flight_phase_preserves_totals_and_landing_phase_rounds_remainder(units, seed):
    probs, sizes = np.array(units * 3).reshape(-1, 2).T
    flight_probs = cube.run_flight_phase(probs, sizes, np.random.default_rng(seed))
    assert cube.is_fractional(flight_probs).sum() <= cube.LANDING_SIZE
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes), abs=1e-3
    )
    sample = cube.run_landing_phase(flight_probs, sizes, np.random.default_rng(seed))
    assert (
        set(sample) <= {0, 1}
        and (sample == flight_probs)[~cube.is_fractional(flight_probs)].all()
    )
    assert abs((sample - probs) @ sizes) <= sizes.max(initial=0) + 1e-3


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    rng = np.random.default_rng(0)
    probs = rng.uniform(0.1, 0.9, 150)
    sizes = rng.integers(1, 1000, 150)
    errors = (
        np.mean([cube.run_flight_phase(probs, sizes, rng) for _ in range(600)], axis=0)
        - probs
    )
    z_scores = errors / np.sqrt(probs * (1 - probs) / 600)
    assert np.abs(z_scores).max() < 4 and z_scores.std() < 1.15


@pytest.mark.parametrize("count", [10, 50])
def test_landing_phase_preserves_inclusion_probabilities_and_stays_near_target(count):
    rng, runs = np.random.default_rng(0), 400
    probs = np.full(count, 0.3)
    sizes = rng.integers(1, 1000, count)
    samples = np.array(
        [
            cube.run_landing_phase(cube.run_flight_phase(probs, sizes, rng), sizes, rng)
            for _ in range(runs)
        ]
    )
    assert np.abs(samples.mean(axis=0) - 0.3).max() < 4 * np.sqrt(0.3 * 0.7 / runs)
    assert np.abs((samples - probs) @ sizes).max() < sizes.mean() / 4


def test_oversized_document_keeps_inclusion_probability_only_with_high_tolerance():
    rng = np.random.default_rng(0)
    probs = np.full(6, 0.2)
    sizes = np.array([100, 10, 10, 10, 10, 10])
    bounded_samples, unbiased_samples = (
        [cube.run_landing_phase(probs, sizes, rng, tolerance) for _ in range(400)]
        for tolerance in (1, np.inf)
    )
    assert np.abs(np.array(bounded_samples) @ sizes - 30).max() <= 10
    assert np.mean(unbiased_samples, axis=0) == pytest.approx(probs, abs=0.08)
