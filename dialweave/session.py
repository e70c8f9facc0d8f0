"""Spark session setup for the CLI, and temporary config overrides for any session."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each application runs a single job, so its streams and batches can share Python workers and generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session or create one. ``spark-submit`` settings take precedence over ``DEFAULTS``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # The submitted settings are only visible once the JVM is connected.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for setting, value in DEFAULTS.items():
        conf.setIfMissing(setting, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting such as ``128m`` in bytes."""
    amount, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def session_defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings in ``values`` that the user has not already set."""
    with session_settings(
        spark,
        {
            name: value
            for name, value in values.items()
            if spark.conf.get(name, None) is None
        },
    ):
        yield


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply all settings in ``values``, restoring the previous ones on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
