"""Tests that compare the sketch-based approximate queries with exact counts."""

from bisect import bisect_left
from collections import defaultdict

import pytest

from dialweave.queries import QUERIES
from dialweave.queries.statements import load_statement
from tests.support import collect_sorted, run_sql, tables_folder


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else tables_folder("sf0.1")


def fraction_within_tolerance(pairs, rel_tol, abs_tol):
    return sum(
        abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
        for estimate, exact in pairs
    ) / len(pairs)


def test_host_audiences(spark, folder):
    _, exact_rows = run_sql(
        folder,
        """SELECT host, count(*), count(DISTINCT subscriber) FROM mobile_visits
           WHERE host IS NOT NULL AND subscriber NOT IN ('', 'none') GROUP BY host ORDER BY host""",
    )
    approx_rows = collect_sorted(QUERIES["approx_host_audience"](spark, folder))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    audience_pairs = [
        (estimate[2], exact[2]) for estimate, exact in zip(approx_rows, exact_rows)
    ]
    assert fraction_within_tolerance(audience_pairs, 0.05, 0) == 1


def test_heavy_hosts(spark, folder):
    exact_counts = dict(run_sql(folder, load_statement("host_visit_counts"))[1])
    total = sum(exact_counts.values())
    approx_rows = collect_sorted(QUERIES["approx_heavy_hosts"](spark, folder))
    assert {host for host, _, _ in approx_rows} >= {
        host for host, visits in exact_counts.items() if visits >= 0.002 * total
    }
    for host, visits, reported_total in approx_rows:
        assert exact_counts[host] >= 0.001 * total
        assert abs(visits - exact_counts[host]) <= 0.001 * total
        assert reported_total == total


def test_sampled_split_keys(spark, folder):
    keys = sorted(
        key for (key,) in run_sql(folder, "SELECT DISTINCT row_key FROM keyed_puts")[1]
    )
    splits = collect_sorted(QUERIES["approx_key_range_splits"](spark, folder))
    assert [split_no for split_no, _ in splits] == list(range(1, 10))
    for split_no, key in splits:
        rank = bisect_left(keys, key)
        assert keys[rank] == key
        assert abs(rank - split_no * len(keys) / 10) <= 0.03 * len(keys) + 1


def test_two_hop_reach(spark, folder):
    adjacency = defaultdict(set)
    for number, peer in run_sql(folder, load_statement("shared/contacts"))[1]:
        adjacency[number].add(peer)
    approx_rows = collect_sorted(QUERIES["approx_two_hop_reach"](spark, folder))
    assert {number: degree for number, degree, _ in approx_rows} == {
        number: len(neighbors) for number, neighbors in adjacency.items()
    }
    reach_pairs = [
        (
            reach,
            len(
                adjacency[number].union(
                    *(adjacency[peer] for peer in adjacency[number])
                )
            ),
        )
        for number, _, reach in approx_rows
    ]
    assert fraction_within_tolerance(reach_pairs, 0.1, 2) >= 0.95
    assert fraction_within_tolerance(reach_pairs, 0.3, 3) == 1
