"""Segment numbers by calling behaviour to distinguish service lines, heavy users and infrequent callers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    stack,
)

from dialweave.operators.clustering import Centroids, fit_k_means
from dialweave.operators.key_ranges import find_range_index
from dialweave.operators.ordering import with_row_number
from dialweave.plans.calls import filter_mobile_calls
from dialweave.scratch import checkpoint
from dialweave.sinks.models import load_model, save_model

PROFILE_COUNT_COLUMNS = ("calls_out", "calls_in", "contacts")
NUM_SEGMENTS = 5


def build_calling_profiles(records: DataFrame) -> DataFrame:
    """Count ``calls_out``, ``calls_in`` and ``contacts`` per ``number``, excluding self-calls."""
    caller, callee = col("caller"), col("callee")
    pairs = (
        filter_mobile_calls(records)
        .filter(caller != callee)
        .groupBy(
            least(caller, callee).alias("low"), greatest(caller, callee).alias("high")
        )
        .agg(
            count_if(caller < callee).alias("up"),
            count_if(caller > callee).alias("down"),
        )
    )
    endpoints = pairs.select(
        stack(lit(2), "low", "up", "down", "high", "down", "up").alias(
            "number", "made", "taken"
        )
    )
    return endpoints.groupBy("number").agg(
        F.sum("made").alias("calls_out"),
        F.sum("taken").alias("calls_in"),
        count("*").alias("contacts"),
    )


def segment_profiles(
    records: DataFrame, model_dir: str, train: bool = True
) -> DataFrame:
    """Assign each calling profile a k-means ``segment`` using log-scaled counts. Segment 0 is the least active.

    The centroids are saved to ``model_dir``, or loaded from it if ``train`` is false.
    """
    profiles = checkpoint(build_calling_profiles(records)).withColumn(
        "point", array(*map(log1p, PROFILE_COUNT_COLUMNS))
    )
    if train:
        centroids = _fit_centroids(profiles)
        save_model(records.sparkSession, centroids, f"{model_dir}/model")
    else:
        centroids = load_model(records.sparkSession, Centroids, f"{model_dir}/model")
    return profiles.withColumn("segment", centroids.nearest()["cluster"]).drop("point")


def has_converged(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the k-means model saved in ``model_dir`` converged."""
    return load_model(spark, Centroids, f"{model_dir}/model").settled


def _fit_centroids(profiles: DataFrame) -> Centroids:
    """Fit k-means, initializing from equal-sized groups in ascending order of total call count."""
    ranked = with_row_number(
        profiles, [col("calls_out") + col("calls_in"), "number"], "place"
    )
    group_size, remainder = divmod(profiles.count(), NUM_SEGMENTS)
    start_rows = [
        group * group_size + min(group, remainder) + 1
        for group in range(1, NUM_SEGMENTS)
    ]
    return fit_k_means(
        ranked,
        len(PROFILE_COUNT_COLUMNS),
        find_range_index(col("place"), start_rows),
        NUM_SEGMENTS,
    )
