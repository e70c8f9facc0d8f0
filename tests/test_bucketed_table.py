"""Tests for BucketedTable: stable layout, exactly-once loads and shuffle-free reads."""

from dataclasses import replace
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from dialweave import files
from dialweave.settings import KeySpread, Pace
from dialweave.sinks.bucketed_table import BucketedTable
from dialweave.streaming.delivery import start_merge_stream
from tests.support import configured, sum_plan_metric, iter_plan_nodes, collect_sorted

SPLIT_KEYS = ["010000", "020000", "030000"]


@pytest.fixture
def table(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("row_key").agg(F.sum("n").alias("n"))

    return BucketedTable(
        spark,
        str(tmp_path / "it's a table"),
        sum_by_key,
        KeySpread(ranges=4, table_buckets=3),
    )


@pytest.fixture
def loaded(spark, table):
    table.presplit(make_counts_df(spark, 0), SPLIT_KEYS)
    for load_id in ("jan", "feb", "mar"):
        table.merge(make_counts_df(spark, 0, 40_000, 2), load_id)
    return table


def make_counts_df(spark, *span):
    return spark.range(*span).select(
        format_string("%06d", "id").alias("row_key"), lit(1).cast("bigint").alias("n")
    )


def requests(spark, *span):
    return make_counts_df(spark, *span).select(col("row_key").alias("wanted"))


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_first_load_with_enough_keys_sets_permanent_evenly_spaced_split_keys(
    spark, table
):
    table.merge(make_counts_df(spark, 2), "few")
    assert table.split_keys() is None
    table.merge(make_counts_df(spark, 400), "jan")
    table.merge(make_counts_df(spark, 1000), "feb")
    assert table.split_keys() == ["000100", "000200", "000300"]
    assert collect_sorted(table.read()) == [
        (f"{key:06d}", 1 + (key < 2) + (key < 400)) for key in range(1000)
    ]


def test_merge_adds_one_file_per_bucket_to_affected_ranges_only(spark, loaded):
    files_before = list_data_files(loaded)
    loaded.merge(make_counts_df(spark, 20_000, 21_000), "apr")
    assert files_before < list_data_files(loaded)
    assert [path.parent.name for path in list_data_files(loaded) - files_before] == [
        "range_no=2"
    ] * 3


@pytest.mark.usefixtures("as_if_large")
def test_read_after_three_loads_does_not_shuffle(loaded):
    df = loaded.read()
    assert {row.n for row in df.collect()} == {3}
    assert "Exchange" not in [node.nodeName() for node in iter_plan_nodes(df)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_shuffles_only_the_keys_and_prunes_ranges(spark, loaded, how):
    result_df = loaded.answer(requests(spark, 19_500, 20_500), "wanted", how)
    actual = sorted(
        (row.wanted, row.range_no, row.n) for row in result_df.collect() if row.n
    )
    assert actual == [
        (f"{key:06d}", key // 10_000, 3) for key in range(19_500, 20_500, 2)
    ]
    assert 1000 <= sum_plan_metric(result_df, "shuffleRecordsWritten") <= 2 * 1000
    assert sum_plan_metric(result_df, "numFiles") == 2 * 3 * 3


def test_point_lookup_prunes_buckets_and_bloom_filters_exclude_missing_keys(
    spark, loaded
):
    hit_df, miss_df = (
        loaded.answer(requests(spark, key, key + 1), "wanted")
        for key in (15_000, 15_001)
    )
    assert [row.n for row in hit_df.collect()] == [3] and miss_df.collect() == []
    assert (
        "SelectedBucketsCount: 1 out of 3" in next(iter_plan_nodes(hit_df)).toString()
    )
    probe_sql = "SELECT avg(bloom_filter_excludes::INT) FROM parquet_bloom_probe(?, 'row_key', '015001')"
    assert (
        duckdb.execute(probe_sql, [f"{loaded.path}/*/range_no=1/*.parquet"]).fetchone()[
            0
        ]
        > 0.8
    )


def test_load_that_fails_before_commit_is_invisible_and_can_be_retried(
    spark, loaded, monkeypatch
):
    def fail_on_commit(session, path, text):
        if "apr" in text:
            raise OSError("lost the connection")
        original_publish(session, path, text)

    original_publish = files.publish_text
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_text", fail_on_commit)
        loaded.merge(make_counts_df(spark, 2), "apr")
    snapshot_df = loaded.read().filter("row_key < '000002'")
    assert [
        loaded.merge(make_counts_df(spark, 2), load_id)
        for load_id in ("may", "apr", "apr")
    ] == [True, True, False]
    assert collect_sorted(snapshot_df) == [("000000", 3)]
    assert collect_sorted(loaded.read().filter("row_key < '000002'")) == [
        ("000000", 5),
        ("000001", 2),
    ]


def test_reopened_table_uses_its_persisted_layout(spark, loaded):
    for catalog_table in spark.catalog.listTables(pattern="dialweave_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    reopened = replace(loaded, spread=KeySpread(ranges=7, table_buckets=5))
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        reopened.merge(make_counts_df(spark, 200), "apr")
        assert (
            reopened.answer(requests(spark, 200), "wanted").agg(F.sum("n")).first()[0]
            == 500
        )
    assert reopened.split_keys() == SPLIT_KEYS


@pytest.mark.usefixtures("as_if_large")
def test_small_table_uses_few_buckets_and_is_not_shuffled(spark, table):
    table = replace(table, spread=KeySpread(ranges=4))
    for load_id in ("jan", "feb", "mar"):
        table.merge(make_counts_df(spark, 4000), load_id)
    table_df = table.read()
    result_df = table.answer(requests(spark, 500), "wanted")
    assert (table.buckets(), len(list_data_files(table))) == (2, 3 * 4 * 2)
    assert {row.n for row in table_df.collect() + result_df.collect()} == {3}
    assert "Exchange" not in [node.nodeName() for node in iter_plan_nodes(table_df)]
    assert sum_plan_metric(result_df, "shuffleRecordsWritten") <= 2 * 500
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_load_of_unknown_size_uses_full_parallelism(spark, table):
    table = replace(table, spread=KeySpread(ranges=4))
    table.merge(make_counts_df(spark, 400), "small")
    table.merge(
        spark.createDataFrame([("000000", 1)], "row_key string, n bigint"),
        "of unknown size",
    )
    assert (table.buckets(), table.split_keys()) == (8, ["000100", "000200", "000300"])
    assert collect_sorted(table.read()) == [
        (f"{key:06d}", 1 + (key == 0)) for key in range(400)
    ]


def test_table_with_oversized_buckets_is_rebucketed_within_the_same_ranges(
    spark, loaded
):
    total_bytes = sum(path.stat().st_size for path in list_data_files(loaded))
    snapshot_df = loaded.read()
    large_bucket_table, small_bucket_table = (
        replace(loaded, spread=KeySpread(bucket_bytes=total_bytes // buckets))
        for buckets in (6, 12)
    )
    assert (
        large_bucket_table.merge(make_counts_df(spark, 2), "apr")
        and loaded.buckets() == 3
    )
    assert [
        small_bucket_table.merge(make_counts_df(spark, 2), "may") for _ in range(2)
    ] == [True, False]
    assert loaded.buckets() >= 12 and loaded.split_keys() == SPLIT_KEYS
    result_df = loaded.answer(requests(spark, 3), "wanted").select("wanted", "n")
    assert collect_sorted(result_df) == [("000000", 5), ("000001", 2), ("000002", 3)]
    assert [df.agg(F.sum("n")).first()[0] for df in (snapshot_df, loaded.read())] == [
        60_000,
        60_004,
    ]


def test_presplit_replaces_the_table_without_deleting_files(spark, loaded):
    files_before = list_data_files(loaded)
    loaded.presplit(make_counts_df(spark, 0), [])
    assert (loaded.read().collect(), loaded.loads(), list_data_files(loaded)) == (
        [],
        {},
        files_before,
    )
    assert len(loaded.unused_folders()) == 1


def test_streaming_merge_compacts_the_table_periodically(spark, table, tmp_path):
    table = replace(table, spread=replace(table.spread, compact_after=2))
    df = make_counts_df(spark, 1000)
    df.union(df).repartition(3).write.parquet(str(tmp_path / "inbox"))
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    start_merge_stream(stream_df, table, Pace(until_idle=True)).awaitTermination()
    assert collect_sorted(table.read()) == [(f"{key:06d}", 2) for key in range(1000)]
    assert len(table.read().inputFiles()) == 4 * 3
