"""Classifiers for pairs of phone numbers: link prediction and same-owner detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from dialweave.operators.learning import LogisticModel, compute_roc_auc
from dialweave.operators.lookup import LookupTable
from dialweave.plans.calls import (
    PeriodSplit,
    build_contact_edges,
    split_history_and_recent,
)
from dialweave.plans.pair_features import build_pair_features
from dialweave.scratch import checkpoint
from dialweave.settings import SIZE_LIMIT
from dialweave.sinks.folders import write_json
from dialweave.sinks.models import load_model, save_model

NEW_CONTACT_FEATURES = (
    "log_overlap",
    "log_allocation",
    "log_traffic",
    "containment",
    "both_active",
)
SAME_OWNER_FEATURES = (
    "log_overlap",
    "jaccard",
    "containment",
    "affinity",
    "concurrent",
    "adjacent",
)


def build_new_contact_examples(
    calls: PeriodSplit, max_degree: int = SIZE_LIMIT
) -> DataFrame:
    """Build features for historical second-degree pairs, labelled ``connected`` if they share a recent call."""
    non_adjacent_pairs = build_pair_features(calls.history, max_degree).filter(
        ~col("adjacent")
    )
    recent_edges = build_contact_edges(calls.recent).withColumn("connected", lit(True))
    examples = non_adjacent_pairs.select(
        "low", "high", "overlap", *NEW_CONTACT_FEATURES
    ).join(recent_edges, ["low", "high"], "left")
    return checkpoint(examples.fillna({"connected": False}))


def predict_new_contacts(
    records: DataFrame, model_dir: str, train: bool = True, max_degree: int = SIZE_LIMIT
) -> DataFrame:
    """Predict the probability that each historical second-degree pair shares a call in the latest month.

    Training uses the same split shifted back one month, so the latest month cannot leak into the model. The model
    is saved to ``model_dir``, or loaded from it if ``train`` is false. Evaluation metrics are also written there.
    """
    calls = split_history_and_recent(records)
    if train:
        examples = build_new_contact_examples(
            split_history_and_recent(calls.history), max_degree
        )
        model = LogisticModel.fit(examples, NEW_CONTACT_FEATURES, "connected")
        save_model(records.sparkSession, model, f"{model_dir}/model")
    else:
        model = load_model(records.sparkSession, LogisticModel, f"{model_dir}/model")
    scored = _score_examples(
        build_new_contact_examples(calls, max_degree), model, "connected"
    )
    _write_metrics(scored, model, "connected", model_dir)
    return scored


def build_same_owner_examples(
    records: DataFrame, owners: DataFrame, max_degree: int = SIZE_LIMIT
) -> DataFrame:
    """Build labelled features for pairs with known owners. Pairs whose ``low`` ends in 0, 1 or 2 are ``held_out``."""
    owner_lookup = LookupTable(owners, "number")
    pairs = owner_lookup.attach_each(
        owner_lookup.staged(build_pair_features(records, max_degree)),
        {"low": "_low", "high": "_high"},
    )
    flags = {
        "same_owner": col("owner_low") == col("owner_high"),
        "held_out": substring("low", -1, 1).isin("0", "1", "2"),
    }
    return checkpoint(
        pairs.withColumns(flags).select(
            "low", "high", "overlap", *SAME_OWNER_FEATURES, *flags
        )
    )


def predict_same_owner(
    records: DataFrame,
    owners: DataFrame,
    model_dir: str,
    train: bool = True,
    max_degree: int = SIZE_LIMIT,
) -> DataFrame:
    """Predict the probability that two numbers with shared contacts have the same owner, using only call features.

    The model is saved to ``model_dir``, or loaded from it if ``train`` is false. Evaluation metrics for the
    holdout set are also written there.
    """
    examples = build_same_owner_examples(records, owners, max_degree)
    if train:
        model = LogisticModel.fit(
            examples.filter(~col("held_out")), SAME_OWNER_FEATURES, "same_owner"
        )
        save_model(records.sparkSession, model, f"{model_dir}/model")
    else:
        model = load_model(records.sparkSession, LogisticModel, f"{model_dir}/model")
    scored = _score_examples(examples, model, "same_owner", "held_out")
    _write_metrics(scored.filter("held_out"), model, "same_owner", model_dir)
    return scored


def _score_examples(
    examples: DataFrame, model: LogisticModel, *extra_columns: str
) -> DataFrame:
    return examples.select(
        col("low").alias("number_a"),
        col("high").alias("number_b"),
        "overlap",
        *extra_columns,
        model.probability().alias("probability"),
    )


def _write_metrics(
    scored: DataFrame, model: LogisticModel, label_column: str, model_dir: str
) -> None:
    metrics = compute_roc_auc(scored, ["probability", "overlap"], label_column)
    write_json(
        metrics.withColumn("trained", lit(model.trained)), f"{model_dir}/quality"
    )


def is_trained(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the model in ``model_dir`` was trained on examples of both classes."""
    return load_model(spark, LogisticModel, f"{model_dir}/model").trained


def read_metrics(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Read the latest ROC AUC values for ``probability`` and ``overlap`` from ``model_dir``."""
    return dict(
        spark.read.json(
            f"{model_dir}/quality", "score string, area_under_roc double"
        ).collect()
    )
