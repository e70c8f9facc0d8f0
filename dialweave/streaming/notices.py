"""Notifications: small JSON manifests that pin each batch's byte ranges, so task and batch retries read the same data.

Spark's file source streams the notifications, and its tasks read the byte ranges listed in them.
"""

from __future__ import annotations

import json
import posixpath
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from dialweave import files
from dialweave.session import get_shuffle_partitions, get_setting_bytes
from dialweave.shipping import ship_library
from dialweave.streaming import byte_ranges
from dialweave.streaming.byte_ranges import ByteRange, plan_tasks
from dialweave.streaming.ledger import LedgerChange

RecordBatches = Iterator[pa.RecordBatch]

# start and stop bound a single byte range; begin and end bound all the bytes that its ledger change adds from the file.
_BYTE_RANGE_SCHEMA = (
    "notice int, task int, change int, file string, generation int, guard bigint, begin bigint, end bigint, "
    "start bigint, stop bigint, lines bigint, lines_before bigint, events_before bigint, taken_before bigint"
)
_LINE_SCHEMA = (
    "file_path string, line binary, line_no bigint, generation int, start_offset bigint, event_no bigint, "
    "taken_before bigint"
)


class NotificationLog:
    """A log of sequentially numbered notifications, stored in ``folder``, for the files under ``root``.

    If ``numbered`` is set, lines include their ``line_no`` in the file. A file too large for one task is then read
    twice, first to count the lines in each byte range. The same applies to any file whose events the ledger counts.
    """

    def __init__(
        self, spark: SparkSession, root: str, folder: str, numbered: bool
    ) -> None:
        self._spark = spark
        self._root = root
        self._folder = files.qualify_path(spark, folder)
        self._numbered = numbered
        self._losses = f"{self._folder}-lost"
        self._task_bytes = min(
            byte_ranges.TASK_BYTES,
            get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes"),
        )

    def lines(self, fail_on_loss: bool) -> DataFrame:
        """Return a stream of the lines in all published ranges. Spark archives a notification once the next batch starts.

        ``event_no`` numbers each directory's lines from 1. ``taken_before`` counts the directory's preceding lines in
        the same notification.
        """
        file_system, folder = files.resolve_arrow_path(self._folder)
        file_system.create_dir(folder)
        reader = self._spark.readStream.options(
            cleanSource="archive", sourceArchiveDir=f"{self._folder}-delivered"
        )
        ranges_df = reader.json(
            self._folder, _BYTE_RANGE_SCHEMA, mode="FAILFAST", pathGlobFilter="*.json"
        )
        read_batches = partial(
            _read_line_batches, losses=None if fail_on_loss else self._losses
        )
        lines = self._in_tasks(
            ranges_df.dropna(subset="task"), read_batches, _LINE_SCHEMA
        )
        return lines if self._numbered else lines.drop("line_no")

    def announced(self, notification_id: int) -> list[LedgerChange]:
        """Return the ledger changes in a notification, or an empty list if it has not been published yet."""
        if not files.exists(self._spark, self._path(notification_id)):
            return []
        header, _, _ = files.read_text(
            self._spark, self._path(notification_id)
        ).partition("\n")
        return [
            LedgerChange.parsed(*change) for change in json.loads(header)["changes"]
        ]

    def announce(
        self, notification_id: int, changes: Sequence[LedgerChange]
    ) -> list[LedgerChange]:
        """Publish the byte ranges that ``changes`` add, and return the changes with updated event counts."""
        ranges = list(plan_byte_ranges(changes, self._task_bytes))
        line_counts = self._line_counts(
            {
                index: byte_range
                for index, byte_range in enumerate(ranges)
                if self._is_counted(byte_range)
            }
        )
        lines_per_file = [change.after.events or 0 for change in changes]
        lines_per_folder = Counter()
        for index, byte_range in enumerate(ranges):
            _, entry, folder_events = changes[byte_range["change"]]
            byte_range |= {
                "notice": notification_id,
                "lines": line_counts.get(index, 0),
                "lines_before": lines_per_file[byte_range["change"]],
            }
            byte_range |= {
                "events_before": folder_events + lines_per_folder[entry.folder],
                "taken_before": lines_per_folder[entry.folder],
            }
            lines_per_file[byte_range["change"]] += byte_range["lines"]
            lines_per_folder[entry.folder] += byte_range["lines"]
        changes = [
            (
                change
                if change.after.events is None
                else change._replace(after=change.after._replace(events=event_count))
            )
            for change, event_count in zip(changes, lines_per_file)
        ]
        byte_ranges.store(
            self._path(notification_id),
            "\n".join(map(json.dumps, [{"changes": changes}, *ranges])).encode(),
        )
        return changes

    def as_delivered(
        self, notification_id: int, changes: Sequence[LedgerChange]
    ) -> list[LedgerChange]:
        """Return the ``changes`` of a processed notification, minus the byte ranges that tasks reported as lost."""
        changes = list(changes)
        for name in files.list_names(self._spark, f"{self._losses}/{notification_id}"):
            if name.endswith(".json"):
                lost_range = json.loads(
                    files.read_text(
                        self._spark, f"{self._losses}/{notification_id}/{name}"
                    )
                )
                changes[lost_range["change"]] = changes[lost_range["change"]].without(
                    lost_range["stop"] - lost_range["start"], lost_range["lines"]
                )
        return changes

    def _is_counted(self, byte_range: dict) -> bool:
        return byte_range["guard"] is not None or (
            self._numbered and byte_range["stop"] < byte_range["end"]
        )

    def _line_counts(self, ranges: dict[int, dict]) -> dict[int, int]:
        if not ranges:
            return {}
        rows = [
            {
                "task": byte_range["task"],
                "number": index,
                "stretch": json.dumps(byte_range),
            }
            for index, byte_range in ranges.items()
        ]
        ranges_df = self._spark.createDataFrame(
            pa.Table.from_pylist(rows), "task int, number bigint, stretch string"
        )
        return dict(
            self._in_tasks(
                ranges_df, _count_lines, "number bigint, lines bigint"
            ).collect()
        )

    def _in_tasks(
        self,
        ranges_df: DataFrame,
        process_ranges: Callable[[str, RecordBatches], RecordBatches],
        schema: str,
    ) -> DataFrame:
        """Run ``process_ranges`` per task. Grouping avoids starting Python workers for a small batch's empty partitions."""
        root = self._root

        def process_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return process_ranges(root, batches)

        ship_library(self._spark)
        partitioned_df = ranges_df.repartitionById(
            get_shuffle_partitions(self._spark), "task"
        )
        return partitioned_df.groupBy("task").applyInArrow(process_group, schema)

    def _path(self, notification_id: int) -> str:
        return f"{self._folder}/{notification_id}.json"


def plan_byte_ranges(
    changes: Sequence[LedgerChange], task_bytes: int
) -> Iterator[dict]:
    """Split the new bytes in ``changes`` into ordered byte ranges and assign them to tasks."""
    begin_offsets = [
        change.before.delivered_bytes if change.before else 0 for change in changes
    ]
    new_ranges = (
        ByteRange(change_index, begin, changes[change_index].after.delivered_bytes)
        for change_index, begin in enumerate(begin_offsets)
    )
    for task_id, task_ranges in enumerate(plan_tasks(new_ranges, task_bytes)):
        for change_index, start, stop in task_ranges:
            entry = changes[change_index].after
            file_fields = {
                "file": posixpath.join(entry.folder, entry.file_name),
                "generation": entry.generation,
            }
            change_fields = {
                "guard": entry.guard,
                "begin": begin_offsets[change_index],
                "end": entry.delivered_bytes,
            }
            yield {
                "task": task_id,
                "change": change_index,
                **file_fields,
                **change_fields,
                "start": start,
                "stop": stop,
            }


def read_byte_range(root: str, byte_range: dict) -> tuple[int, pa.Array]:
    """Return the offset of a range's first line, and its lines. A renamed file is located by its ``guard`` checksum."""
    file_system, path = files.resolve_arrow_path(f"{root}/{byte_range['file']}")
    start, stop, begin, end, checksum = (
        byte_range[name] for name in ("start", "stop", "begin", "end", "guard")
    )

    def iter_candidate_paths() -> Iterator[str]:
        yield path
        if checksum is not None:
            sibling_files = byte_ranges.list_file_infos(
                file_system, posixpath.dirname(path)
            )
            yield from (
                info.path
                for info in sorted(sibling_files, key=lambda info: -info.mtime_ns)
                if info.size >= end
            )

    for candidate in iter_candidate_paths():
        with suppress(FileNotFoundError), file_system.open_input_file(
            candidate
        ) as file:
            if byte_ranges.holds(file, end, checksum):
                return byte_ranges.read_lines(file, start, stop, begin, end)
    raise FileNotFoundError(
        f"{byte_range['file']} vanished before its lines were delivered; see stream.fail_on_loss"
    )


def _count_lines(root: str, batches: RecordBatches) -> RecordBatches:
    for batch in batches:
        line_counts = [
            len(read_byte_range(root, json.loads(range_json))[1])
            for range_json in batch["stretch"].to_pylist()
        ]
        yield pa.record_batch({"number": batch["number"], "lines": line_counts})


def _read_line_batches(
    root: str, batches: RecordBatches, losses: str | None
) -> RecordBatches:
    """Yield each range's lines. A missing range is recorded in the ``losses`` directory, or fails the task if that is None."""
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        try:
            start_offset, lines = read_byte_range(root, byte_range)
        except FileNotFoundError:
            if losses is None:
                raise
            name = "{notice}/{change}-{start}.json".format_map(byte_range)
            byte_ranges.store(f"{losses}/{name}", json.dumps(byte_range).encode())
            continue
        line_indices = np.arange(len(lines))
        line_sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
        yield pa.record_batch(
            {
                "file_path": pa.repeat(
                    f"{posixpath.basename(root)}/{byte_range['file']}", len(lines)
                ),
                "line": lines,
                "line_no": byte_range["lines_before"] + 1 + line_indices,
                "generation": np.full(len(lines), byte_range["generation"], np.int32),
                "start_offset": start_offset + np.cumsum(line_sizes) - line_sizes,
                "event_no": byte_range["events_before"] + 1 + line_indices,
                "taken_before": byte_range["taken_before"] + line_indices,
            }
        )
