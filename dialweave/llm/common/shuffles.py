"""Clean up shuffle files between steps to free disk space."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from dialweave.session import session_defaults


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files eagerly instead of waiting for garbage collection.

    Intended for steps that each end by writing a table.
    """
    return session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
