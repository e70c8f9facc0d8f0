"""Test that table loads are applied exactly once across failures and retries."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dialweave import files
from dialweave.sinks.bucketed_table import BucketedTable
from dialweave.sinks.stored_table import MergeOnReadTable
from tests.support import collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return MergeOnReadTable(
        spark,
        str(tmp_path / "table"),
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )


def make_counts_df(spark, num_keys):
    return spark.range(num_keys, numPartitions=2).select(
        col("id").alias("key"), lit(1).cast("bigint").alias("n")
    )


def test_read_before_first_load_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_repeated_load_is_idempotent(spark, table):
    assert [
        table.merge(make_counts_df(spark, 2), load_id)
        for load_id in ("jan", "feb", "jan")
    ] == [True, True, False]
    assert collect_sorted(table.read()) == [(0, 2), (1, 2)]
    assert list(table.loads()) == ["jan", "feb"]


def test_merge_rejects_older_batch_id_after_checkpoint_loss(spark, table):
    table.merge(make_counts_df(spark, 1), "stream", 5)
    with pytest.raises(ValueError, match="already holds batch 5"):
        table.merge(make_counts_df(spark, 1), "stream", 0)


def test_load_that_fails_before_manifest_commit_is_not_visible(
    spark, table, monkeypatch
):
    def fail_publish(*_):
        raise OSError("lost the connection")

    table.merge(make_counts_df(spark, 1), "jan")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_text", fail_publish)
        table.merge(make_counts_df(spark, 2), "feb")
    assert collect_sorted(table.read()) == [(0, 1)]
    assert table.merge(make_counts_df(spark, 2), "feb")
    assert collect_sorted(table.read()) == [(0, 2), (1, 1)]
    assert len(table.unused_parts()) == 1


def test_compaction_preserves_existing_reader_snapshot(spark, table):
    table.merge(make_counts_df(spark, 1), "stream", 0)
    snapshot_df = table.read()
    for batch_id in range(1, 10):
        table.merge(make_counts_df(spark, batch_id + 1), "stream", batch_id)
    assert collect_sorted(table.read()) == [(key, 10 - key) for key in range(10)]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 3
    assert collect_sorted(snapshot_df) == [(0, 1)]


def test_read_rejects_mismatched_table_type(spark, table):
    table.merge(make_counts_df(spark, 1), "jan")
    with pytest.raises(ValueError, match="another kind of table"):
        BucketedTable(spark, table.path, table.combine).read()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_text(spark, str(tmp_path / "note"), "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, str(tmp_path / "note"), "second")
    assert files.read_text(spark, str(tmp_path / "note")) == "first"
