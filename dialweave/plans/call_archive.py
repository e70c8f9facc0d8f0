"""Maintain the call archive, which stores the latest version of each record, partitioned by call month."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    month,
    shiftright,
    struct,
    when,
    year,
)

from dialweave.operators.lookup import LookupTable
from dialweave.scratch import checkpoint_with_metrics, materialize_table
from dialweave.session import session_defaults
from dialweave.sinks.divided_table import PartitionedTable

SCHEMA = (
    "record_id bigint, call_month int, folder_month int, caller string, callee string, start_ts timestamp_ntz, "
    "duration_s int"
)
# Record versions are compared on these columns in order, and the greatest takes precedence. Nulls sort lowest.
_PRECEDENCE_COLUMNS = ("folder_month", "start_ts", "duration_s", "caller", "callee")
# Switches assign record IDs sequentially, so one folder's records span only a few blocks of 2 ** _BLOCK_BITS IDs.
_BLOCK_BITS = 10
# Concurrent writers let a task keep one file open per month, which avoids sorting and spilling the rows it copies.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def call_archive(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the archive table, partitioned by ``call_month``."""
    return PartitionedTable(spark, path, SCHEMA, "call_month")


def upsert_records(
    archive: PartitionedTable, records: DataFrame, folder_month: int
) -> list[int]:
    """Upsert one folder's ``records`` and return the months whose partitions were rewritten.

    Late-arriving records go to their call month, and records without a timestamp fall back to the folder month.
    A newer version replaces the stored one, even across partitions. Duplicates and older versions are ignored, so
    the upsert is idempotent and folders can be loaded in any order. Records without an ID cannot be deduplicated
    and are dropped.
    """
    offered, folder = _stage_incoming_records(
        records, folder_month, archive.greatest("record_id")
    )
    if folder["last"] is None:
        changes, months = offered, set(folder["months"])
        unchanged = archive.read(months)
    else:
        changes, unchanged, months = _reconcile_records(archive, offered, folder)

    # Copy unchanged records as is. Rebalance late records by month so each task doesn't write a small file per month.
    is_late = col("is_late")
    upserts = changes.filter(~is_late).unionByName(
        changes.filter(is_late).hint("rebalance", "call_month")
    )
    with session_defaults(archive.spark, _UNSORTED_WRITE_CONF):
        archive.replace(
            months,
            unchanged.unionByName(upserts.select(*unchanged.columns)),
            str(folder_month),
        )
    return sorted(months)


def _reconcile_records(
    archive: PartitionedTable, offered: DataFrame, folder: dict[str, Any]
) -> tuple[DataFrame, DataFrame, set[int]]:
    """Return the incoming records to upsert, the unchanged records in the affected months, and those months."""
    incoming_candidates = offered.filter("may_be_stored")
    stored_candidates = _prune_by_id_blocks(
        incoming_candidates,
        archive.read().filter(
            col("record_id").between(folder["first"], folder["last"])
        ),
    )
    observation = Observation()
    matched_ids = _shared(
        incoming_candidates, stored_candidates, folder["number"]
    ).observe(
        observation,
        collect_set("lost_by").alias("months"),
        count_if(isnull("lost_by")).alias("undecided"),
    )
    changes = offered
    replaced_ids = _build_id_lookup(matched_ids)
    insert_months = set(folder["months"])
    delete_months = set(observation.get["months"])

    # Incoming versions can only be stale or duplicates when a folder is reprocessed or loaded out of order.
    if observation.get["undecided"]:
        is_newer = col("is_newer")
        compared, metrics = checkpoint_with_metrics(
            _compare_versions(incoming_candidates, stored_candidates, replaced_ids),
            months=collect_set(when(is_newer, col("stored_month"))),
        )
        changes = _build_id_lookup(compared.filter(~is_newer)).missing(offered)
        replaced_ids = _build_id_lookup(compared.filter(is_newer))
        insert_months = set(changes.agg(collect_set("call_month")).first()[0])
        delete_months = set(metrics["months"])

    unchanged = replaced_ids.missing(archive.read(delete_months)).unionByName(
        archive.read(insert_months - delete_months)
    )
    return changes, unchanged, delete_months | insert_months


def _stage_incoming_records(
    records: DataFrame, folder_month: int, max_stored_id: int | None
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the latest version of each record, collecting metrics during the write to avoid a second scan.

    The metrics are the folder month (``number``), the call ``months``, and the ``first`` and ``last`` IDs that may
    already be archived. Staged files are partitioned by ``may_be_stored`` and ``is_late`` to enable partition pruning
    in later steps.
    """
    latest_versions = (
        records.dropna(subset="record_id")
        .groupBy("record_id")
        .agg(F.max(struct(*_PRECEDENCE_COLUMNS)).alias("version"))
    )
    observation = Observation()
    with_call_month = latest_versions.select("record_id", "version.*").withColumn(
        "call_month", _call_month()
    )
    may_be_stored = (
        lit(False) if max_stored_id is None else col("record_id") <= max_stored_id
    )
    partition_cols = {
        "may_be_stored": may_be_stored,
        "is_late": col("call_month") != folder_month,
    }
    candidate_id = when(col("may_be_stored"), col("record_id"))
    observed = with_call_month.withColumns(partition_cols).observe(
        observation,
        F.min("folder_month").alias("number"),
        F.min(candidate_id).alias("first"),
        F.max(candidate_id).alias("last"),
        collect_set("call_month").alias("months"),
    )
    with session_defaults(records.sparkSession, _UNSORTED_WRITE_CONF):
        staged, _ = materialize_table(observed, "calls", *partition_cols)
    return staged, observation.get


def _shared(
    offered: DataFrame, stored: DataFrame, folder_month: int | None
) -> DataFrame:
    """Return each ``record_id`` present in both inputs. Many incoming records are new, so the join omits versions.

    A stored version from an earlier folder is always replaced, and ``lost_by`` is its call month. For all other
    matches, ``lost_by`` is null.
    """
    replaced_month = when(col("folder_month") < folder_month, col("call_month"))
    # Force a sort-merge join, or Spark would estimate size from the compressed files and broadcast millions of IDs.
    incoming_ids = offered.select("record_id").hint("merge")
    return stored.select("record_id", replaced_month.alias("lost_by")).join(
        incoming_ids, "record_id", "left_semi"
    )


def _compare_versions(
    offered: DataFrame, stored: DataFrame, shared: LookupTable
) -> DataFrame:
    """Return each ``record_id`` in ``shared``, its ``stored_month`` and whether the incoming version ``is_newer``."""
    version = struct(*_PRECEDENCE_COLUMNS)
    stored_versions = stored.select(
        "record_id", version.alias("former"), col("call_month").alias("stored_month")
    )
    joined = shared.matching(offered).join(
        shared.matching(stored_versions), "record_id"
    )
    return joined.select(
        "record_id", "stored_month", (version > col("former")).alias("is_newer")
    )


def _build_id_lookup(records: DataFrame) -> LookupTable:
    return LookupTable(records.select("record_id"), "record_id")


def _prune_by_id_blocks(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop stored records outside the incoming ID blocks before the shuffle, if the blocks can be broadcast."""
    block = shiftright("record_id", _BLOCK_BITS).alias("block")
    blocks = LookupTable(offered.select(block).distinct(), "block")
    return blocks.matching(stored.select("*", block)) if blocks.is_small else stored


def _call_month() -> Column:
    return coalesce(year("start_ts") * 100 + month("start_ts"), "folder_month")
