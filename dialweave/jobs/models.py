"""Jobs that train models on call records.

Each saves its model to ``<output>/model``. With ``score_only``, it skips training and applies the saved model.
"""

from __future__ import annotations

from dialweave.jobs.run import Run
from dialweave.plans import degree_weights, models, segments
from dialweave.plans.customers import get_latest_owners
from dialweave.scratch import checkpoint
from dialweave.sinks.folders import write_table
from dialweave.sources.records import parse_customers


def new_contact_prediction(
    run: Run, calls: str, output: str, score_only: bool = False
) -> None:
    """Predict which second-degree contacts will call each other (scores/)."""
    calls_df = checkpoint(
        run.call_records(calls).select("folder_month", "caller", "callee")
    )
    scores_df = models.predict_new_contacts(
        calls_df, output, not score_only, run.settings.lists.size_limit
    )
    write_table(scores_df, f"{output}/scores")
    run.note(
        trained=models.is_trained(run.spark, output),
        area_under_roc=models.read_metrics(run.spark, output),
    )


def same_owner_model(
    run: Run, calls: str, customers: str, output: str, score_only: bool = False
) -> None:
    """Predict which phone numbers with similar contacts belong to the same customer (scores/)."""
    owners_df = get_latest_owners(
        parse_customers(run.lines(customers), run.settings.customers)
    )
    scores_df = models.predict_same_owner(
        run.call_records(calls),
        owners_df,
        output,
        not score_only,
        run.settings.lists.size_limit,
    )
    write_table(scores_df, f"{output}/scores")
    run.note(
        trained=models.is_trained(run.spark, output),
        area_under_roc=models.read_metrics(run.spark, output),
    )


def calling_profile_segments(
    run: Run, calls: str, output: str, score_only: bool = False
) -> None:
    """Cluster phone numbers into five segments by calling behaviour (segments/)."""
    write_table(
        segments.segment_profiles(run.call_records(calls), output, not score_only),
        f"{output}/segments",
    )
    run.note(settled=segments.has_converged(run.spark, output))


def degree_weight_fit(run: Run, calls: str, output: str) -> None:
    """Fit the weight vector for the similarity score, and write it in the format the scoring jobs expect."""
    weights = degree_weights.fit_weights(
        run.call_periods(calls), run.settings.lists.size_limit
    )
    degree_weights.write_weights(weights, output)
