"""PCA whitening: project vectors onto their principal components and scale them to identity covariance."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, size

from dialweave.llm.common.arrays import to_list_array, to_padded_matrix
from dialweave.llm.common.batches import make_arrow_udf
from dialweave.llm.common.vectors import is_finite
from dialweave.llm.whitening.moments import Moments, sum_dimensions, compute_moments
from dialweave.llm.whitening.refinement import compute_eigenpairs
from dialweave.scratch import materialize_table


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors with per-dimension sums ``totals``.

    The columns of ``axes`` are the principal components, in descending order of ``variances``. ``identity_error`` is
    the maximum absolute difference between the identity matrix and the training covariance recomputed after whitening.
    """

    count: int
    totals: list[int | float]
    moments: Moments
    variances: np.ndarray
    axes: np.ndarray
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls, rows: DataFrame, components: int, *, vector_column: str = "embedding"
    ) -> WhiteningModel:
        """Fit on deduplicated vectors, so that duplicates do not bias the mean or the principal components.

        Vectors are ignored if they are null or empty, contain null or non-finite values, or do not have the most common
        length (ties go to the longest). Zero-variance directions cannot be scaled, so the model may have fewer
        ``components`` than requested, and has none for an empty input or a single vector. Components with equal
        variance form an arbitrary orthogonal basis of their subspace.
        """
        if components < 1:
            raise ValueError("components must be positive")
        vectors_df = rows.select(col(vector_column).alias("vector"))
        length = size("vector")
        distinct_df, count = materialize_table(
            vectors_df.filter(is_finite(col("vector")) & (length > 0)).distinct(),
            "vectors",
        )
        if not count:
            return cls(
                0,
                [],
                Moments(np.zeros(0), np.zeros(0), np.zeros((0, 0))),
                np.zeros(0),
                np.zeros((0, 0)),
            )
        length_counts_df = distinct_df.groupBy(length.alias("length")).count()
        dimensions, count = length_counts_df.orderBy(
            desc("count"), desc("length")
        ).first()
        training_df = distinct_df.filter(length == dimensions)

        totals = sum_dimensions(training_df)
        moments = compute_moments(
            training_df, np.array([total / count for total in totals])
        )
        variances, axes = compute_eigenpairs(moments.covariance)
        rank = np.count_nonzero(
            variances > variances[0] * dimensions * np.finfo(np.float64).eps
        )
        num_components = min(components, rank, count - 1)
        model = cls(
            count, totals, moments, variances[:num_components], axes[:, :num_components]
        )
        return replace(model, identity_error=model._error_on(training_df))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, rows: DataFrame, *, vector_column: str = "embedding") -> DataFrame:
        """Filter ``rows`` to finite vectors of the fitted length and add their projections as the array ``whitened``.

        Duplicate rows and rows with nulls in other columns are kept. An existing ``whitened`` column is replaced.
        No shuffle is required.
        """
        moments = self.moments
        scaled_axes = self.axes / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            projected = (
                moments.centred(to_padded_matrix(vectors, len(scaled_axes)))
                @ scaled_axes
            )
            return to_list_array(
                projected.ravel(), np.arange(len(vectors) + 1) * projected.shape[1]
            )

        whiten_udf = make_arrow_udf(rows.sparkSession, whiten, "array<double>")
        return rows.filter(self._fits(col(vector_column))).withColumn(
            "whitened", whiten_udf(vector_column)
        )

    def _fits(self, vector: Column) -> Column:
        return (
            is_finite(vector) & (size(vector) == len(self.totals)) & lit(self.count > 0)
        )

    def _error_on(self, training_df: DataFrame) -> float:
        whitened_df = self.apply(training_df, vector_column="vector").select(
            col("whitened").alias("vector")
        )
        covariance = compute_moments(
            whitened_df, np.zeros(len(self.variances))
        ).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
