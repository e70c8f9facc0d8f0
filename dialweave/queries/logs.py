"""Queries over ``gateway_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialweave.plans import logs as plan
from dialweave.sources.tables import TableReader


def log_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each agent's rotated log files against a full calendar to identify days with no log."""
    return plan.compute_daily_coverage(TableReader(spark, folder).read("gateway_log"))
