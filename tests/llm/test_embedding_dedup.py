import math

import numpy as np
import pytest

from dialweave.llm import queries
from dialweave.llm.dedup.binary_codes import BinaryCodes, normalize_and_rotate
from dialweave.llm.dedup.embeddings import CosineSearch, find_near_duplicate_vectors
from tests.llm import corpus
from tests.support import sort_rows, collect_sorted, tables_folder


def make_vectors_df(spark, rows, kind="float"):
    return spark.createDataFrame(rows, f"vec_id bigint, embedding array<{kind}>")


def make_vector_with_cosine(vector, cosine, rng):
    """Return a random vector with the given cosine similarity to the unit vector ``vector``."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(count, dimension, rng):
    samples = rng.standard_normal((count, dimension))
    return samples / np.linalg.norm(samples, axis=1, keepdims=True)


def brute_force_duplicates(matrix):
    vectors = matrix.astype(np.float32).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = corpus.reference_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), min(component), i == min(component))
        for i, component in enumerate(components)
    ]


def test_query_matches_brute_force(spark):
    rows = sorted(corpus.read_sample_rows("embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_duplicates(np.array([row["embedding"] for row in rows]))
    assert (
        collect_sorted(queries.embedding_duplicates(spark, tables_folder("sf0.001")))
        == expected
    )


def test_handles_exact_duplicates_transitive_chains_and_skewed_cluster(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    rows = list(random_unit_vectors(200, 48, rng))
    rows += (
        [make_vector_with_cosine(rows[0], 0.98, rng) for _ in range(130)]
        + [rows[1]] * 30
        + [rows[0]] * 3
    )
    for _ in range(20):
        rows.append(make_vector_with_cosine(rows[-1], 0.97, rng))
    matrix = rng.permutation(np.array(rows))
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, enumerate(matrix.tolist())), part_size=40, miss_rate=1e-7
    )
    assert collect_sorted(result_df) == brute_force_duplicates(matrix)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = random_unit_vectors(1500, 64, rng)
    paired_vectors = [
        make_vector_with_cosine(vector, 0.9501 if i < 1000 else 0.9499, rng)
        for i, vector in enumerate(base_vectors)
    ]
    result_df = find_near_duplicate_vectors(
        make_vectors_df(
            spark, enumerate(np.vstack([base_vectors, paired_vectors]).tolist())
        ),
        part_size=256,
    )
    link_counts = [n_links for _, n_links, _, _ in collect_sorted(result_df)]
    assert sum(link_counts[:1000]) >= 995 and max(link_counts) == 1
    assert not any(link_counts[1000:1500])


def test_zero_miss_rate_finds_all_links_at_threshold(spark):
    rng = np.random.default_rng(4)
    base_vectors = random_unit_vectors(300, 100, rng)
    matrix = np.vstack(
        [
            base_vectors,
            [make_vector_with_cosine(vector, 0.95, rng) for vector in base_vectors],
        ]
    )
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, enumerate(matrix.tolist())), part_size=150, miss_rate=0
    )
    assert collect_sorted(result_df) == brute_force_duplicates(matrix)


def test_handles_edge_case_vectors(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 0.0],
        [3.0],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(singletons)] + [
        (120, None),
        (121, [1.0, math.nan]),
    ]
    rows += [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e-300, 2e-300]),
        (3, [1e300, 2e300]),
        (None, [2.0, 4.0]),
    ]
    result_df = find_near_duplicate_vectors(
        corpus.with_colliding_columns(
            make_vectors_df(spark, [*rows, (None, [-1.0, -2.0])], "double")
        )
    )
    assert collect_sorted(result_df) == sort_rows(
        [(None, 0, None, False), (None, 4, 1, False), (1, 4, 1, True), (1, 4, 1, True)]
        + [(2, 4, 1, False), (3, 4, 1, False)]
        + [(vec_id, 0, vec_id, True) for vec_id, _ in rows[:11]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.95])
def test_estimates_are_unbiased_and_within_error_bounds(cosine):
    # Use one sparse pair under many rotations, since the guarantee must not depend on the data.
    pair = np.zeros((2, 20))
    pair[0, 0], pair[1, :2] = 1, (cosine, math.sqrt(1 - cosine**2))
    errors, bounds = [], []
    for seed in range(1500):
        codes = BinaryCodes.of(normalize_and_rotate(pair, seed), seed)
        errors.append(codes.estimates(codes)[1, 0] - cosine)
        bounds.append(3 * codes.standard_errors(codes, cosine)[0])
    assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(len(errors))
    assert np.mean(np.abs(errors) <= bounds) > 0.99


def test_error_bounds_prune_unrelated_pairs():
    rotated = normalize_and_rotate(
        random_unit_vectors(1000, 64, np.random.default_rng(3)), 0
    )
    codes = BinaryCodes.of(rotated[:500], 0)
    probes = BinaryCodes.of(rotated[500:], 0)
    assert (
        codes.estimates(probes) + 6 * codes.standard_errors(probes, 0.95) >= 0.95
    ).mean() < 1e-4


def test_candidate_pair_fraction_decreases_with_table_size():
    searches = [
        CosineSearch.sized(count, 0.95, 1e-3, 4096, 0)
        for count in (10**3, 10**6, 10**9)
    ]
    small, medium, large = (search.layouts / 2**search.planes for search in searches)
    assert small == 1 and medium < 0.05 and large < 1e-4
