"""Reader for the similarity score's weight vector: one number per line, starting at degree 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from dialweave.sources.text import with_line_numbers, read_lines


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read ``idx`` and ``weight``. A non-numeric line fails the job, since skipping it would shift later indices."""
    error_message = concat(lit("weights file: no number on line "), "line_id")
    weight = coalesce(col("line").try_cast("double"), raise_error(error_message))
    return with_line_numbers(read_lines(spark, path)).select(
        (col("line_id") - 1).alias("idx"), weight.alias("weight")
    )
