import math
from fractions import Fraction

import numpy as np
import pytest

from dialweave.llm import queries
from dialweave.llm.whitening.model import WhiteningModel
from dialweave.llm.whitening.refinement import compute_eigenpairs, precise_matmul
from tests.llm import corpus
from tests.support import tables_folder

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "apart": np.arange(1.0, 41),
    "falling over twelve orders": np.logspace(0, -12, 40),
    "closer than single precision": 1 + 1e-9 * np.arange(40),
    "clusters within clusters": np.add.outer(
        [1, 1 + 1e-4, 2, 3], [0, 1e-12, 1e-10, 1e-8, 1e-6]
    ).ravel(),
    "repeated": np.repeat([5.0, 2.0, 0.0], 10),
    "beyond the range of single precision": 1e200 * np.arange(1.0, 9),
    "as wide as real embeddings": 1 / np.arange(1.0, 769),
    "zero": np.zeros(5),
    "one dimension": np.array([3.0]),
}


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues),) * 2)
    )
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def assert_matches_reference_whitening(result_df, rows):
    """Compare the query result with an SVD of the quantized, deduplicated and centred input vectors."""
    quantized = {
        vec_id: tuple(math.floor(64 * entry) + 10**6 for entry in vector)
        for vec_id, vector in rows
    }
    training_vectors = np.array(sorted(set(quantized.values())))
    count = len(training_vectors)
    column_sums = training_vectors.sum(axis=0)
    _, singular_values, components = np.linalg.svd(
        (count * training_vectors - column_sums) / count**1.5, full_matrices=False
    )
    num_components = min(16, len(column_sums))

    result_df = result_df.orderBy("vec_id", "component").toPandas()
    scaled_deviations = (
        count * np.array([quantized[vec_id] for vec_id in sorted(quantized)])
        - column_sums
    )
    whitened = result_df.whitened.to_numpy().reshape(-1, num_components)
    expected = (scaled_deviations / count @ components.T / singular_values)[
        :, :num_components
    ]
    assert result_df.component.tolist() == list(range(1, num_components + 1)) * len(
        quantized
    ) and set(result_df.n) == {count}
    assert (
        result_df.deviation[::num_components].tolist()
        == np.square(scaled_deviations).sum(axis=1).tolist()
    )
    assert (
        np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max()
        < 1e-10
    )
    assert result_df.explained[:num_components].tolist() == pytest.approx(
        (singular_values**2 / (singular_values**2).sum())[:num_components], rel=1e-12
    )
    assert (
        result_df.identity_error.nunique() == 1 and result_df.identity_error[0] < 1e-12
    )


def test_query_matches_reference_on_sample_table(spark):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in corpus.read_sample_rows("embeddings", "sf0.1")
    ]
    assert_matches_reference_whitening(
        queries.whitened_components(spark, tables_folder("sf0.1")), rows
    )


def test_query_handles_duplicate_and_invalid_vectors(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(60, 5)).tolist()))
    rows += [(100 + i, rows[0][1]) for i in range(40)]
    invalid_rows = [
        (-1, None),
        (-2, [None] * 5),
        (-3, [math.nan] * 5),
        (-4, [1.0] * 4 + [math.inf]),
        (-5, []),
        (-6, [1.0]),
    ]
    spark.createDataFrame(rows + invalid_rows, VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_matches_reference_whitening(
        queries.whitened_components(spark, str(tmp_path)), rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]]
)
def test_zero_variance_input_yields_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_components(spark, str(tmp_path)).collect() == []


def test_drops_zero_variance_components_and_preserves_other_columns(spark):
    corners = [(None, [x, y, x + y, 7.0]) for x in (0.0, 1.0) for y in (0.0, 1.0)]
    vectors_df = corpus.with_colliding_columns(
        spark.createDataFrame(corners * 2, VECTOR_SCHEMA)
    ).selectExpr("*", "'old' as whitened")
    results = WhiteningModel.fit(vectors_df, 4).apply(vectors_df).collect()
    whitened = np.array([row.whitened for row in results])
    assert whitened.shape == (8, 2) and np.allclose(
        np.cov(whitened.T, bias=True), np.eye(2), atol=1e-14
    )
    corpus.assert_colliding_columns_preserved(results)


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_refinement_reaches_double_precision(spectrum):
    matrix, _ = make_matrix_with_spectrum(SPECTRA[spectrum])
    (eigenvalues, eigenvectors), tolerance = (
        compute_eigenpairs(matrix),
        1e-14 * SPECTRA[spectrum].max(),
    )
    assert np.abs(eigenvalues - np.sort(SPECTRA[spectrum])[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() <= 1e-14


def test_refinement_converges_on_randomly_clustered_eigenvalues():
    rng = np.random.default_rng(0)
    for _ in range(200):
        true_eigenvalues = np.cumsum(
            10.0 ** rng.uniform(-17, 0, rng.integers(2, 65))
        ) + rng.choice([0, 1, 1000])
        matrix, _ = make_matrix_with_spectrum(true_eigenvalues)
        eigenvalues, eigenvectors = compute_eigenpairs(matrix)
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            <= 1e-13 * true_eigenvalues.max()
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() <= 1e-13
        )


def test_precise_matmul_reaches_extended_precision():
    to_fractions = np.vectorize(lambda entry: Fraction(*entry.as_integer_ratio()))
    rng = np.random.default_rng(0)
    left = (
        rng.uniform(1, 2, (4, 2000)).astype(np.longdouble)
        / 3
        * np.logspace(-30, 30, 4)[:, None]
    )
    right = rng.uniform(1, 2, (2000, 3)).astype(np.longdouble) / 7
    relative_error = (
        to_fractions(precise_matmul(left, right))
        / (to_fractions(left) @ to_fractions(right))
        - 1
    )
    assert np.abs(relative_error).max() < 16 * float(np.finfo(np.longdouble).eps)


def test_refinement_recovers_eigenvectors_unresolved_in_single_precision():
    matrix, true_eigenvectors = make_matrix_with_spectrum(
        SPECTRA["closer than single precision"]
    )
    float32_eigenvectors, (_, eigenvectors) = np.linalg.eigh(matrix.astype(np.float32))[
        1
    ], compute_eigenpairs(matrix)
    assert np.abs((float32_eigenvectors * true_eigenvectors).sum(axis=0)).min() < 0.5
    assert (
        np.abs((eigenvectors[:, ::-1] * true_eigenvectors).sum(axis=0)).min()
        > 1 - 1e-10
    )
