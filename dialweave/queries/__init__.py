"""Queries over logs stored as Parquet tables. Each takes a SparkSession and the table folder and returns a DataFrame.

A job of the same name in ``dialweave.jobs`` runs the same plan with file input and output. The ``sql`` folder
contains a reference SQL implementation of each exact query, and the tests compare the two results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dialweave.catalog import public_functions
from dialweave.queries import (
    accounts,
    archives,
    calls,
    customers,
    devices,
    hosts,
    keyed,
    logs,
    models,
    network,
    quality,
    subjects,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = public_functions(
    calls,
    archives,
    subjects,
    accounts,
    devices,
    hosts,
    customers,
    keyed,
    logs,
    network,
    models,
    quality,
)
