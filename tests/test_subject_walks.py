"""Test two-hop traversals from subjects for edge-case correctness and shuffle volume. All calls are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from dialweave.operators.lookup import LookupTable
from dialweave.plans.calls import split_history_and_recent
from dialweave.plans.similarity import find_similar_from_calls
from dialweave.settings import Reports
from dialweave.sources.tables import SCHEMAS
from tests.support import assert_same_rows, configured, sum_plan_metric, collect_sorted

OLD, NEW = 202401, 202402
LIMIT = 8
NUMBERS = [f"13000000{n:03d}" for n in range(40)]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_call_records_df(spark, calls):
    return spark.createDataFrame(
        [(1, *call, None, None) for call in calls], SCHEMAS["call_records"]
    )


def requests(spark, numbers):
    rows = [(line_id, number, "case") for line_id, number in enumerate(numbers)]
    return spark.createDataFrame(rows, "line_id bigint, tel string, caseid string")


def make_uniform_weights_df(spark):
    return spark.createDataFrame(
        [(degree, 1.0) for degree in range(101)], SCHEMAS["degree_weights"]
    )


def generate_edge_case_calls():
    """Generate two months of calls, each with its own hubs, self-calls, duplicates and null numbers."""
    rng = random.Random(0)
    calls = [
        (month, *rng.choices(NUMBERS, k=2)) for month in (OLD, NEW) for _ in range(130)
    ]
    calls += [
        (month, number, number) for month in (OLD, NEW) for number in NUMBERS[::5]
    ]
    return [*calls, *calls[::3], (OLD, None, NUMBERS[0]), (NEW, NUMBERS[1], None)]


def build_contact_map(calls):
    contacts = defaultdict(set)
    for _, caller, callee in calls:
        if caller and callee:
            contacts[caller].add(callee)
            contacts[callee].add(caller)
    return contacts


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("min_overlap", [1, 3])
def test_pruning_keeps_all_matches_even_when_shared_contacts_become_hubs(
    spark, min_overlap
):
    calls = generate_edge_case_calls()
    contact_maps = (
        build_contact_map(call for call in calls if call[0] == month)
        for month in (OLD, NEW)
    )
    history, recent = (
        {
            number: contacts
            for number, contacts in contact_map.items()
            if len(contacts) <= LIMIT
        }
        for contact_map in contact_maps
    )
    shared_contacts = {
        (subject, candidate): subject_contacts
        & history.keys()
        & recent.get(candidate, set())
        for subject, subject_contacts in history.items()
        for contact in subject_contacts
        for candidate in history.get(contact, set()) - {subject}
    }
    matches = {
        pair: contacts
        for pair, contacts in shared_contacts.items()
        if len(contacts) >= min_overlap
    }
    assert any(contacts - recent.keys() for contacts in matches.values())

    report_settings = Reports(similar_numbers=len(NUMBERS), min_overlap=min_overlap)
    requests_df = requests(spark, [*NUMBERS, NUMBERS[0], None])
    result_df = find_similar_from_calls(
        split_history_and_recent(make_call_records_df(spark, calls)),
        requests_df,
        make_uniform_weights_df(spark),
        LIMIT,
        report_settings,
    )
    expected = [(*pair, len(contacts)) for pair, contacts in matches.items()]
    assert_same_rows(
        collect_sorted(result_df.select("subject", "candidate", "overlap")), expected
    )


def test_candidates_that_cannot_reach_min_overlap_are_pruned_before_shuffle(spark):
    subject, match, *others = NUMBERS
    shared_contacts = others[:3]
    non_matches = others[3:]
    calls = [(OLD, subject, contact) for contact in shared_contacts] + [
        (NEW, match, contact) for contact in shared_contacts
    ]
    calls += [
        (OLD, shared_contacts[0], candidate) for candidate in (match, *non_matches)
    ]
    with configured(spark, NO_BROADCAST_CONF):
        periods = split_history_and_recent(make_call_records_df(spark, calls))
        result_df = find_similar_from_calls(
            periods, requests(spark, [subject]), make_uniform_weights_df(spark)
        )
        assert [tuple(row) for row in result_df.collect()] == [
            (subject, match, "case", 3, 3.0, 0)
        ]
    assert sum_plan_metric(result_df, "shuffleRecordsWritten") <= 2


def test_in_place_lookup_shuffles_only_probe_side(spark):
    original_aqe_setting = spark.conf.get("spark.sql.adaptive.enabled")
    with configured(spark, NO_BROADCAST_CONF):
        count_lookup = LookupTable.in_place(
            spark.range(1000).groupBy((col("id") % 500).alias("key")).count(), "key"
        )
        joined_df = count_lookup.attach(spark.range(3).toDF("key"))
        assert sorted(map(tuple, joined_df.collect())) == [(0, 2), (1, 2), (2, 2)]
    assert sum_plan_metric(joined_df, "shuffleRecordsWritten") == 3
    assert spark.conf.get("spark.sql.adaptive.enabled") == original_aqe_setting
