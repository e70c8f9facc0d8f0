"""Column expressions over embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )


def quantize_vector(vector: Column, scale: int, offset: int = 0) -> Column:
    """Quantize each component x to ``floor(scale * x) + offset``. Return null if the vector fails ``is_finite``."""
    return when(
        is_finite(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale) + offset),
    )
