"""File-based ETL jobs. Each takes a ``Run`` plus input and output paths, and can be run from the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from itertools import permutations
from typing import Any

from pyspark.sql import SparkSession

from dialweave import files
from dialweave.catalog import public_functions
from dialweave.jobs import (
    accounts,
    archives,
    calls,
    customers,
    devices,
    hosts,
    keyed,
    models,
    streams,
    subjects,
    tables,
)
from dialweave.jobs.run import Run
from dialweave.settings import Settings

JOBS: dict[str, Callable[..., None]] = public_functions(
    calls,
    archives,
    subjects,
    accounts,
    devices,
    hosts,
    customers,
    keyed,
    models,
    streams,
    tables,
)


def run_job(
    spark: SparkSession, name: str, settings: Settings = Settings(), **arguments: Any
) -> dict[str, Any]:
    """Run the job called ``name`` and return its counts."""
    job, run = JOBS[name], Run(spark, settings)
    validate_no_path_overlap(
        spark,
        {
            param: path
            for param, path in arguments.items()
            if param in path_parameters(job)
        },
    )
    job(run, **arguments)
    return run.report()


def path_parameters(job: Callable[..., None]) -> list[str]:
    """Return the names of a job's path parameters, which are its required parameters after ``run``."""
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def validate_no_path_overlap(spark: SparkSession, paths: dict[str, str]) -> None:
    """Raise ``ValueError`` if an output path overlaps any other path.

    Replacing an output would move any path nested under it, and an output inside an input would be read back as data.
    """
    for output, other in permutations(paths, 2):
        if output.endswith("output") and files.overlap(
            spark, paths[output], paths[other]
        ):
            raise ValueError(
                f"{output} ({paths[output]}) overlaps {other} ({paths[other]})"
            )
