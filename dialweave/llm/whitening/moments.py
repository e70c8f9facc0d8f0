"""Mean and covariance of a vector column. Each task emits one partial Gram matrix, regardless of partition size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from dialweave.llm.common.arrays import to_padded_matrix
from dialweave.shipping import ship_library


@dataclass(frozen=True)
class Moments:
    """Mean and covariance of a set of vectors.

    The mean is stored as ``origin`` plus ``shift`` to preserve precision when it far exceeds the standard deviation.
    """

    origin: np.ndarray
    shift: np.ndarray
    covariance: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.origin - self.shift


def sum_dimensions(vectors_df: DataFrame) -> list[int | float]:
    """Return the element-wise sum of the ``vector`` column. The result is exact for integers."""
    totals_df = vectors_df.select(posexplode("vector")).groupBy("pos").agg(F.sum("col"))
    return [total for _, total in sorted(totals_df.collect())]


def compute_moments(vectors_df: DataFrame, origin: np.ndarray) -> Moments:
    """Compute the mean and population covariance of the ``vector`` column. ``origin`` should be close to the mean.

    ``origin`` is subtracted from each vector before multiplication. Appending a constant dimension lets a single matrix
    product also yield the count and the sums.
    """
    ship_library(vectors_df.sparkSession)
    partials_df = vectors_df.select("vector").mapInArrow(
        partial(_compute_gram_entries, origin=origin), "entry bigint, product double"
    )
    totals = (
        partials_df.groupBy("entry")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("entry")
    )
    means = np.zeros((len(origin) + 1,) * 2)
    upper_indices = np.triu_indices_from(means)
    means[upper_indices] = means.T[upper_indices] = (
        totals["product"].to_numpy() / totals["product"][-1].as_py()
    )
    shift = means[-1, :-1]
    return Moments(origin, shift, means[:-1, :-1] - np.outer(shift, shift))


def _compute_gram_entries(
    batches: Iterator[pa.RecordBatch], origin: np.ndarray
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(origin) + 1,) * 2)
    for batch in batches:
        centred = np.column_stack(
            [
                to_padded_matrix(batch["vector"], len(origin)) - origin,
                np.ones(len(batch)),
            ]
        )
        gram += centred.T @ centred
    if gram.any():
        upper_triangle = gram[np.triu_indices_from(gram)]
        yield pa.record_batch(
            {"entry": np.arange(len(upper_triangle)), "product": upper_triangle}
        )
