"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, the folder lies in the session's warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None)
            or _get_warehouse_scratch_root(spark)
        )
    return sc.getCheckpointDir()


def _get_warehouse_scratch_root(spark: SparkSession) -> str:
    """Return a scratch path in the warehouse. Local disk is allowed only in local mode, where all tasks share it."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse.startswith("file:")
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{warehouse}/dialweave-scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed, observation.get


def materialize_table(
    rows: DataFrame, prefix: str, *partition_cols: str
) -> tuple[DataFrame, int]:
    """Write ``rows`` to the scratch directory and return the reloaded DataFrame with its row count.

    Unlike a checkpoint, this also resets the size estimate, which otherwise grows without bound in iterative
    self-joins. Filters on ``partition_cols`` benefit from partition pruning.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    observation = Observation()
    observed = rows.observe(observation, count("*").alias("rows"))
    observed.write.parquet(
        path, partitionBy=list(partition_cols) or None, compression="zstd"
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["rows"],
    )
