"""Tests for call archive upserts: late records, corrections, duplicates and failures. All calls are synthetic."""

from datetime import datetime

import pytest

from dialweave import files
from dialweave.plans import call_archive as plan
from dialweave.plans.call_archive import call_archive, upsert_records
from dialweave.sinks.divided_table import PartitionedTable
from dialweave.sources.tables import SCHEMAS
from tests.support import sum_plan_metric, iter_plan_nodes, collect_sorted

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 15) for month in (1, 2, 3))
# (record id, start time, duration) tuples, keyed by monthly input folder.
RECORDS_BY_MONTH = {
    202401: [
        (1, JANUARY, 10),
        (1, JANUARY, 10),
        (2, datetime(1970, 1, 1), 20),
        (3, None, None),
        (3, None, 30),
    ],
    202402: [(4, FEBRUARY, 40), (5, JANUARY, 50)],
    202403: [(2, MARCH, 21), (9_000_000, MARCH, 60), (None, MARCH, 70)],
}
EXPECTED_ROWS = [
    (1, 202401, 10),
    (2, 202403, 21),
    (3, 202401, 30),
    (4, 202402, 40),
    (5, 202401, 50),
    (9_000_000, 202403, 60),
]


@pytest.fixture
def archive(spark, tmp_path):
    return call_archive(spark, str(tmp_path / "archive"))


def apply(archive, month, calls=None):
    rows = [
        (record_id, month, "a", "b", start, duration)
        for record_id, start, duration in calls or RECORDS_BY_MONTH[month]
    ]
    return upsert_records(
        archive, archive.spark.createDataFrame(rows, SCHEMAS["call_records"]), month
    )


def collect_archive_rows(archive):
    return collect_sorted(
        archive.read().select("record_id", "call_month", "duration_s")
    )


@pytest.mark.usefixtures("any_size")
def test_upsert_rewrites_only_affected_partitions(archive):
    assert [apply(archive, 202401), apply(archive, 202402)] == [
        [197001, 202401],
        [202401, 202402],
    ]
    unchanged_files = set(archive.read([202401, 202402]).inputFiles())
    assert apply(archive, 202403) == [197001, 202403]
    assert collect_archive_rows(archive) == EXPECTED_ROWS
    assert unchanged_files < set(archive.read().inputFiles())
    assert [apply(archive, 202401), apply(archive, 202403)] == [[], []]


def test_loading_in_reverse_order_produces_the_same_archive(archive):
    for month in reversed(RECORDS_BY_MONTH):
        apply(archive, month)
    assert collect_archive_rows(archive) == EXPECTED_ROWS


def test_partition_rewrite_does_not_shuffle_unchanged_records(archive, monkeypatch):
    def replace_spy(table, months, df, load_id):
        df.collect()
        shuffle_counts.append(sum_plan_metric(df, "shuffleRecordsWritten"))
        original_replace(table, months, df, load_id)

    shuffle_counts = []
    original_replace = PartitionedTable.replace
    apply(
        archive,
        202402,
        [
            (record_id, FEBRUARY if record_id % 2 else JANUARY, 10)
            for record_id in range(1000)
        ],
    )
    monkeypatch.setattr(PartitionedTable, "replace", replace_spy)
    corrected = (0, JANUARY, 11)
    late = (1000, FEBRUARY, 12)
    on_time = (1001, MARCH, 13)
    assert apply(archive, 202403, [corrected, late, on_time]) == [
        202401,
        202402,
        202403,
    ]
    unchanged_rows = [
        (record_id, 202401 + record_id % 2, 10) for record_id in range(1, 1000)
    ]
    assert collect_archive_rows(archive) == [
        (0, 202401, 11),
        *unchanged_rows,
        (1000, 202402, 12),
        (1001, 202403, 13),
    ]
    assert shuffle_counts == [len([corrected, late])]


def test_load_with_late_records_is_scanned_once(archive, monkeypatch):
    def replace_spy(table, months, df, load_id):
        df.collect()
        scans = (
            node
            for node in iter_plan_nodes(df)
            if node.nodeName().startswith("Scan parquet")
        )
        scanned_row_counts.append(
            sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        )
        original_replace(table, months, df, load_id)

    scanned_row_counts = []
    original_replace = PartitionedTable.replace
    monkeypatch.setattr(PartitionedTable, "replace", replace_spy)
    apply(
        archive,
        202402,
        [
            (record_id, FEBRUARY if record_id % 10 else JANUARY, 10)
            for record_id in range(1000)
        ],
    )
    assert scanned_row_counts == [1000]


@pytest.mark.usefixtures("any_size")
def test_upsert_looks_up_only_ids_up_to_the_max_stored_id(archive, monkeypatch):
    def shared_spy(incoming_df, existing_df, month):
        looked_up_ids.append(collect_sorted(incoming_df.select("record_id")))
        return original_shared(incoming_df, existing_df, month)

    looked_up_ids, original_shared = [], plan._shared
    monkeypatch.setattr(plan, "_shared", shared_spy)
    apply(archive, 202401, [(-3, None, None), (0, JANUARY, 10)])
    duplicate = (0, None, 11)
    without_id = (None, FEBRUARY, 99)
    apply(
        archive,
        202402,
        [(-4, FEBRUARY, 40), duplicate, duplicate, without_id, (1, JANUARY, 12)],
    )
    apply(archive, 202403, [(2, FEBRUARY, 20)])
    assert looked_up_ids == [[(-4,), (0,)]]
    expected = [
        (-4, 202402, 40),
        (-3, 202401, None),
        (0, 202402, 11),
        (1, 202401, 12),
        (2, 202402, 20),
    ]
    assert collect_archive_rows(archive) == expected


def test_greatest_uses_only_current_partition_versions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), "id bigint, month int", "month"
    )
    assert table.greatest("id") is None
    table.replace(
        [1, 2], spark.createDataFrame([(5, 1), (9, 2)], table.schema), "first"
    )
    assert table.greatest("id") == 9
    table.replace([2], spark.createDataFrame([(3, 2)], table.schema), "second")
    assert table.greatest("id") == 5


@pytest.mark.usefixtures("any_size")
def test_amended_load_updates_only_records_with_a_higher_version(archive):
    apply(
        archive,
        202403,
        [(1, JANUARY, 10), (2, FEBRUARY, 20), (3, MARCH, None), (4, JANUARY, 40)],
    )
    amended = [(1, None, 99), (2, MARCH, 19), (3, MARCH, 0), (4, JANUARY, 40)]
    assert apply(archive, 202403, amended) == [202402, 202403]
    assert collect_archive_rows(archive) == [
        (1, 202401, 10),
        (2, 202403, 19),
        (3, 202403, 0),
        (4, 202401, 40),
    ]


@pytest.mark.usefixtures("any_size")
def test_out_of_order_load_replaces_only_earlier_versions(archive):
    apply(archive, 202401, [(1, JANUARY, 10), (2, None, None)])
    apply(archive, 202403, [(3, MARCH, 30)])
    assert apply(
        archive, 202402, [(1, None, None), (3, datetime(2023, 12, 15), 99)]
    ) == [202401, 202402]
    assert collect_archive_rows(archive) == [
        (1, 202402, None),
        (2, 202401, None),
        (3, 202403, 30),
    ]


def test_load_without_valid_records_is_recorded_and_rewrites_nothing(archive):
    apply(archive, 202402)
    rows_before = collect_archive_rows(archive)
    assert apply(archive, 202403, [(None, MARCH, 70), (None, None, None)]) == []
    assert (
        upsert_records(
            archive, archive.spark.createDataFrame([], SCHEMAS["call_records"]), 202404
        )
        == []
    )
    assert (collect_archive_rows(archive), list(archive.loads())) == (
        rows_before,
        ["202402", "202403", "202404"],
    )


def test_failed_write_leaves_existing_partitions_readable_and_can_be_retried(
    archive, monkeypatch
):
    def fail_on_commit(*_):
        raise OSError("lost the connection")

    apply(archive, 202401)
    rows_before = collect_archive_rows(archive)
    snapshot_df = archive.read()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_text", fail_on_commit)
        apply(archive, 202403)
    assert (collect_archive_rows(archive), len(archive.unused_folders())) == (
        rows_before,
        1,
    )
    apply(archive, 202403)
    apply(archive, 202402)
    assert (collect_archive_rows(archive), snapshot_df.count()) == (
        EXPECTED_ROWS,
        len(rows_before),
    )
