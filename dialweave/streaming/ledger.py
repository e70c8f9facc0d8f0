"""The log collector's ledger, which tracks every discovered file and how much of it has been delivered.

The ledger is a table partitioned by day and stored alongside the delivered lines. Executors list the directories, and
the listing is joined to the ledger to find new data, so the driver only collects one batch's files at a time.
"""

from __future__ import annotations

import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when

from dialweave import files
from dialweave.functions.text import extract_file_name
from dialweave.plans.logs import extract_file_date
from dialweave.session import get_shuffle_partitions
from dialweave.settings import GatewayLogs
from dialweave.shipping import ship_library
from dialweave.sinks.divided_table import PartitionedTable
from dialweave.streaming.byte_ranges import list_file_infos

# An absent file may reappear and be resumed. A replaced file is permanently gone, and its name can be reused.
PRESENT = "present"
ABSENT = "absent"
REPLACED = "replaced"
DELIVERED = "delivered"
UNFINISHED = "unfinished"
LOST = "lost"
PASSED_OVER = "passed_over"

ENTRY_SCHEMA = (
    "folder string, file_name string, day string, generation int, is_log boolean, state string, size bigint, "
    "changed_ns bigint, delivered_bytes bigint, events bigint, guard bigint, due boolean, lost_events bigint"
)

_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "size": pa.int64(),
        "changed_ns": pa.int64(),
    }
)
_FOLDERS_PER_TASK = 16
# Capped because every task lists the root to find its assigned directories.
_MAX_LISTING_TASKS = 64


class LedgerEntry(NamedTuple):
    """The tracked state of one file. ``generation`` numbers a directory's tailed logs and is stable across renames.

    ``guard`` is a checksum that identifies the bytes already delivered. ``due`` is set while a file has more lines
    ready than fit in its last batch. ``guard`` and ``events`` are None for files that are read once in full.
    ``lost_events`` counts undelivered events that already had sequence numbers when the file disappeared.
    """

    folder: str
    file_name: str
    day: str
    generation: int = 0
    is_log: bool = True
    state: str = PRESENT
    size: int = 0
    changed_ns: int = 0
    delivered_bytes: int = 0
    events: int | None = 0
    guard: int | None = 0
    due: bool = False
    lost_events: int = 0


class LedgerChange(NamedTuple):
    """One batch's update to a ledger entry. ``folder_events`` counts the directory's lines numbered before the batch."""

    before: LedgerEntry | None
    after: LedgerEntry
    folder_events: int = 0

    @classmethod
    def parsed(
        cls, before: Sequence | None, after: Sequence, folder_events: int
    ) -> LedgerChange:
        """Deserialize a change from its JSON array representation."""
        return cls(before and LedgerEntry(*before), LedgerEntry(*after), folder_events)

    def without(self, lost_bytes: int, lost_events: int) -> LedgerChange:
        """Return a copy marked as replaced, minus the bytes and events lost when the file disappeared mid-batch."""
        entry = self.after._replace(
            state=REPLACED,
            due=False,
            delivered_bytes=self.after.delivered_bytes - lost_bytes,
        )
        if entry.events is not None:
            entry = entry._replace(
                events=entry.events - lost_events,
                lost_events=entry.lost_events + lost_events,
            )
        return self._replace(after=entry)


def ledger_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the ledger table of the stream that writes to ``output``."""
    return PartitionedTable(spark, f"{output}/_ledger", ENTRY_SCHEMA, "day")


def get_partition_day(file_name: str, logs: GatewayLogs) -> str:
    """Return a file's ledger partition: the date in its name, falling back to the current UTC date."""
    date_match = re.search(logs.date_pattern, file_name)
    return (
        date_match[0]
        if date_match and date_match[0]
        else f"{datetime.now(UTC):%Y-%m-%d}"
    )


def count_recorded_batches(ledger: PartitionedTable) -> int:
    return ledger.loads().get("batch", -1) + 1


def record(
    ledger: PartitionedTable, changes: Sequence[LedgerChange], batch_id: int
) -> None:
    """Upsert a delivered batch's entries into the ledger, overwriting only the affected day partitions."""

    def to_dataframe(entries: list[LedgerEntry]) -> DataFrame:
        return ledger.spark.createDataFrame(
            pa.Table.from_pylist([entry._asdict() for entry in entries]), ENTRY_SCHEMA
        )

    old_entries = [change.before for change in changes if change.before]
    new_entries = [change.after for change in changes]
    days = {entry.day for entry in old_entries + new_entries}
    unchanged_df = ledger.read(days)
    if old_entries:
        unchanged_df = unchanged_df.join(
            broadcast(to_dataframe(old_entries)), ["folder", "generation"], "left_anti"
        )
    merged_df = unchanged_df.unionByName(to_dataframe(new_entries)).repartition(
        min(len(days), get_shuffle_partitions(ledger.spark)), "day"
    )
    ledger.replace(days, merged_df, "batch", batch_id)


def build_file_report(
    spark: SparkSession, output: str, logs: GatewayLogs = GatewayLogs()
) -> DataFrame:
    """Return one row per file with its ``status``, delivered ``events`` and bytes, and unread bytes.

    A log file is ``delivered`` if fully read, ``unfinished`` if it has pending lines or an incomplete last line, or
    ``lost`` if it disappeared while unfinished. Any other file, such as a compressed copy, is ``passed_over``.
    """
    unread_bytes = col("size") - col("delivered_bytes")
    status = when(~col("is_log"), PASSED_OVER).when(unread_bytes == 0, DELIVERED)
    return (
        ledger_table(spark, output)
        .read()
        .select(
            extract_file_name(col("folder")).alias("agent"),
            "file_name",
            when(col("is_log"), extract_file_date(logs.date_pattern)).alias(
                "tracker_day"
            ),
            status.when(col("state") == PRESENT, UNFINISHED)
            .otherwise(LOST)
            .alias("status"),
            "events",
            "delivered_bytes",
            unread_bytes.alias("unread_bytes"),
        )
    )


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root``, even hidden ones, as relative ``folder``, ``file_name``, ``size`` and ``changed_ns``."""
    ship_library(spark)
    uri = files.qualify_path(spark, root)
    num_tasks = min(
        1
        + sum(not child.is_file for child in _list_children(uri)) // _FOLDERS_PER_TASK,
        _MAX_LISTING_TASKS,
    )
    schema = "folder string, file_name string, size bigint, changed_ns bigint"
    return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        partial(_list_assigned_files, uri, num_tasks), schema
    )


def _list_children(uri: str) -> list[FileInfo]:
    file_system, root = files.resolve_arrow_path(uri)
    return file_system.get_file_info(FileSelector(root, allow_not_found=True))


def _list_assigned_files(
    uri: str, tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = files.resolve_arrow_path(uri)
    task_ids = {task_id for batch in batches for task_id in batch["id"].to_pylist()}
    for child in _list_children(uri):
        if zlib.crc32(child.base_name.encode()) % tasks in task_ids:
            file_infos = (
                [child]
                if child.is_file
                else list_file_infos(file_system, child.path, recursive=True)
            )
            rows = [
                (*posixpath.split(info.path[len(root) + 1 :]), info.size, info.mtime_ns)
                for info in file_infos
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_LISTING_SCHEMA))
            )
