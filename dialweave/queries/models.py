"""Models trained on ``call_records``. Each query saves its fitted model to a new path under the shared scratch folder.

The matching jobs in ``dialweave.jobs.models`` run the same plans on configured input files and write to output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialweave.plans import degree_weights, models, segments
from dialweave.plans.calls import split_history_and_recent
from dialweave.plans.customers import get_latest_owners
from dialweave.scratch import checkpoint, new_scratch_path
from dialweave.sources.tables import TableReader


def new_contact_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of a call in the latest month for each pair of second-degree contacts."""
    return models.predict_new_contacts(
        TableReader(spark, folder).call_records(),
        new_scratch_path(spark, "new-contacts"),
    )


def same_owner_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that two numbers with similar contacts belong to the same customer."""
    tables = TableReader(spark, folder)
    return models.predict_same_owner(
        tables.call_records(),
        get_latest_owners(tables.customers()),
        new_scratch_path(spark, "same-owner"),
    )


def degree_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the similarity score's weight vector, using later calls between second-degree contacts as labels."""
    weights = checkpoint(
        degree_weights.fit_weights(
            split_history_and_recent(TableReader(spark, folder).call_records())
        )
    )
    degree_weights.write_weights(weights, new_scratch_path(spark, "degree-weights"))
    return weights


def calling_profile_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster calling profiles into five segments that distinguish service lines, heavy users and infrequent callers."""
    return segments.segment_profiles(
        TableReader(spark, folder).call_records(), new_scratch_path(spark, "segments")
    )
