"""Symmetric eigendecomposition, computed in single precision and iteratively refined using matrix products.

Refinement converges quadratically for eigenvectors with well-separated eigenvalues (Ogita and Aishima, 2018). Those
whose eigenvalues are indistinguishable at the current error are only orthogonalized. Each such cluster is then solved
as a smaller eigenproblem, shifted by its mean eigenvalue to widen the relative gaps (Ogita and Aishima, 2019).
"""

from __future__ import annotations

import numpy as np

# Eigenvalues are clustered unless their gap exceeds this multiple of the error.
_EIGENVALUE_GAP_FACTOR = 1000
_MAX_ITERATIONS = 30
# Double-precision iterations are fast, but rounding limits them to roughly this error per dimension.
_DOUBLE_TOLERANCE = 64 * np.finfo(np.float64).eps
# On platforms with extended precision, further iterations reduce the error to roughly the result's rounding error.
_FINAL_TOLERANCE = max(64 * np.finfo(np.longdouble).eps, 4 * np.finfo(np.float64).eps)


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors as columns, each with its largest-magnitude entry positive."""
    scale = 2.0 ** np.frexp(np.abs(matrix).max())[1]
    matrix = matrix / scale
    _, vectors = np.linalg.eigh(matrix.astype(np.float32))
    _, vectors = refine_eigenpairs(matrix, vectors, _DOUBLE_TOLERANCE * len(matrix))
    values, vectors = refine_eigenpairs(
        matrix.astype(np.longdouble), vectors, _FINAL_TOLERANCE * len(matrix)
    )
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return (values[order] * scale).astype(np.float64), (vectors * signs)[
        :, order
    ].astype(np.float64)


def refine_eigenpairs(
    matrix: np.ndarray, vectors: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Refine approximate ``vectors`` in the precision of ``matrix`` and return the eigenvalues and eigenvectors.

    The final iteration only reorthogonalizes the vectors.
    """
    vectors = vectors.astype(matrix.dtype)
    identity = np.eye(len(matrix), dtype=matrix.dtype)
    for iteration in range(_MAX_ITERATIONS):
        gram_residual = identity - precise_matmul(vectors.T, vectors)
        projected = precise_matmul(vectors.T, precise_matmul(matrix, vectors))
        # Symmetrize, since dividing by a small gap would amplify rounding asymmetry into a loss of orthogonality.
        gram_residual = (gram_residual + gram_residual.T) / 2
        projected = (projected + projected.T) / 2
        values = projected.diagonal() / (1 - gram_residual.diagonal())
        spectral_norm = np.abs(values).max()
        error = np.linalg.norm(
            projected - np.diag(values)
        ) + spectral_norm * np.linalg.norm(gram_residual)
        if iteration and error <= tolerance * spectral_norm:
            return values, vectors + precise_matmul(vectors, gram_residual / 2)
        cluster_ids = _cluster_eigenvalues(
            values, _EIGENVALUE_GAP_FACTOR * max(error, tolerance * spectral_norm)
        )
        is_separated = cluster_ids != cluster_ids[:, None]
        correction = np.divide(
            projected + gram_residual * values,
            values - values[:, None],
            out=gram_residual / 2,
            where=is_separated,
        )
        vectors = _solve_cluster_subspaces(
            matrix, vectors + precise_matmul(vectors, correction), values, cluster_ids
        )
    raise np.linalg.LinAlgError(
        f"the eigenvectors did not settle in {_MAX_ITERATIONS} steps"
    )


def precise_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` in the precision of ``left``, using only float64 products for speed.

    Rows and columns are split so that their high-order parts have few enough bits to multiply exactly (Ozaki et al.,
    2012). The low-order terms are small enough that their rounding error is negligible in extended precision.
    """
    if left.dtype == np.float64:
        return left @ right
    bits = (np.finfo(np.float64).nmant - len(right).bit_length()) // 2
    (left_high, left_low), (right_high, right_low) = _split_high_low(
        left, bits, axis=1
    ), _split_high_low(right, bits, axis=0)
    return (left_high @ right_high).astype(left.dtype) + (
        left_high @ right_low + left_low @ right.astype(np.float64)
    )


def _split_high_low(
    matrix: np.ndarray, bits: int, axis: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``matrix`` into a high-order part and a remainder, both float64.

    The high-order part is rounded to ``bits`` bits relative to the largest magnitude along ``axis``.
    """
    matrix_f64 = matrix.astype(np.float64)
    shift = bits - np.frexp(np.abs(matrix_f64).max(axis=axis, keepdims=True))[1]
    high = np.ldexp(np.rint(np.ldexp(matrix_f64, shift)), -shift)
    return high, (matrix - high).astype(np.float64)


def _cluster_eigenvalues(values: np.ndarray, max_gap: float) -> np.ndarray:
    """Return a cluster ID for each value, grouping consecutive sorted values that are at most ``max_gap`` apart."""
    order = np.argsort(values)
    cluster_ids = np.empty(len(values), np.int64)
    cluster_ids[order] = np.cumsum(
        np.diff(values[order], prepend=values.min()) > max_gap
    )
    return cluster_ids


def _solve_cluster_subspaces(
    matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Rotate each cluster's ``vectors`` in place into the eigenvectors of the subspace they span (Rayleigh-Ritz)."""
    clustered = np.flatnonzero(np.bincount(cluster_ids)[cluster_ids] > 1)
    transformed = precise_matmul(matrix, vectors[:, clustered])
    for cluster_id in np.unique(cluster_ids[clustered]):
        in_cluster = cluster_ids[clustered] == cluster_id
        basis = vectors[:, clustered[in_cluster]]
        shift = values[clustered[in_cluster]].mean()
        _, rotation = np.linalg.eigh(
            precise_matmul(basis.T, transformed[:, in_cluster] - shift * basis).astype(
                np.float64
            )
        )
        vectors[:, clustered[in_cluster]] = precise_matmul(basis, rotation)
    return vectors
