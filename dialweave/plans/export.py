"""Run all three label jobs for a request list as resumable stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dialweave import files
from dialweave.plans import accounts, customers, labels, similarity
from dialweave.plans.calls import PeriodSplit
from dialweave.settings import Settings
from dialweave.sinks.folders import write_table, write_text


@dataclass(frozen=True)
class CaseInputs:
    """The parsed request list and the source datasets to match it against."""

    requests: DataFrame
    customers: DataFrame
    visits: DataFrame
    calls: PeriodSplit
    weights: DataFrame


def _build_customer_number_labels(inputs: CaseInputs, settings: Settings) -> DataFrame:
    matched = customers.match_requests(inputs.customers, inputs.requests)
    return labels.build_customer_labels(
        customers.select_first_numbers(matched, settings.reports.customer_numbers)
    )


def _build_shared_account_labels(inputs: CaseInputs, settings: Settings) -> DataFrame:
    counts = accounts.count_subscriber_accounts(inputs.visits, settings.accounts)
    return labels.build_account_labels(
        accounts.find_co_users(counts, inputs.requests, settings.lists.size_limit)
    )


def _build_similar_caller_labels(inputs: CaseInputs, settings: Settings) -> DataFrame:
    top_candidates = similarity.find_similar_from_calls(
        inputs.calls,
        inputs.requests,
        inputs.weights,
        settings.lists.size_limit,
        settings.reports,
    )
    return labels.build_caller_labels(top_candidates)


STAGES = {
    "customer_numbers": _build_customer_number_labels,
    "shared_accounts": _build_shared_account_labels,
    "similar_callers": _build_similar_caller_labels,
}


def export_labels(
    inputs: CaseInputs, work_dir: str, output_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the stages not yet complete in ``work_dir``, write all labels to ``output_dir``, and return them.

    Only reuse ``work_dir`` with the same inputs and settings. The output is ``label<TAB>number`` lines sorted by
    request, in one file by default. Set ``settings.output.files`` to range-partition it into several ordered files.
    """
    spark = inputs.requests.sparkSession
    for name, stage in STAGES.items():
        if not files.is_write_complete(spark, f"{work_dir}/{name}"):
            write_table(stage(inputs, settings), f"{work_dir}/{name}")
    all_labels = (
        spark.read.schema(labels.LABEL_SCHEMA)
        .parquet(*(f"{work_dir}/{name}" for name in STAGES))
        .distinct()
    )
    sort_keys = ["request_id", "code", "label_no", "number"]
    sorted_labels = all_labels.repartitionByRange(
        settings.output.files or 1, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_text(sorted_labels.select("label", "number"), output_dir)
    return all_labels
