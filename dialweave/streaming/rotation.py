"""Plan the next batch for append-only logs that are rotated by rename or by copytruncate.

Offsets are tracked per file, so file names and arrival order cannot cause a file to be skipped or affect another
file's offset. An offset follows the content: on rotation, it moves to the new file that contains the delivered bytes.

Each changed folder is planned by a single task, which only probes the changed files.
"""

from __future__ import annotations

import json
import math
import re
import time
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from dialweave import files
from dialweave.settings import GatewayLogs
from dialweave.streaming import byte_ranges
from dialweave.streaming.ledger import (
    ABSENT,
    PRESENT,
    REPLACED,
    LedgerChange,
    LedgerEntry,
    get_partition_day,
)

# A file's size and modification time.
FileStamp = tuple[int, int]

_COPY_POLL_SECONDS = 0.02


@dataclass(frozen=True)
class RollingLogPolicy:
    """Selects the log files in an agent's folder: the live file and uncompressed files with a date in their name.

    A rotated file is complete, so its last line is read even without a trailing newline.
    """

    logs: GatewayLogs = GatewayLogs()

    def includes(self, name: str) -> bool:
        is_compressed = name.lower().endswith(tuple(self.logs.packed_suffixes))
        return name == self.logs.live_file or (
            bool(re.search(self.logs.date_pattern, name)) and not is_compressed
        )

    def may_grow(self, name: str) -> bool:
        return name == self.logs.live_file

    def place(self, name: str) -> tuple:
        """Return a sort key: date, then name in natural order (.10 after .9), with the live file last."""
        date_match = re.search(self.logs.date_pattern, name)
        name_parts = re.split("([0-9]+)", name)
        name_parts[1::2] = map(int, name_parts[1::2])
        return (
            name == self.logs.live_file,
            date_match[0] if date_match else "",
            name_parts,
            name,
        )


class DailyLogPolicy(RollingLogPolicy):
    """Selects only the live file and files named ``[<live file>.]<date>[.<number>]``. Any of them may still grow."""

    def includes(self, name: str) -> bool:
        live_pattern = re.escape(self.logs.live_file)
        return bool(
            re.fullmatch(
                rf"{live_pattern}|({live_pattern}\.)?(?:{self.logs.date_pattern})(\.[0-9]+)?",
                name,
            )
        )

    def may_grow(self, name: str) -> bool:
        return True


def grown_files(
    root: str,
    listing: DataFrame,
    ledger: DataFrame,
    most_files: int,
    kind: RollingLogPolicy,
) -> list[LedgerChange]:
    """Return one batch's ledger changes, in log order per folder. Folders are added until ``most_files`` is reached."""
    entries_df = ledger.select(
        "folder", when(col("state") != REPLACED, col("file_name")), struct("*")
    )
    joined_df = listing.join(
        entries_df.toDF("folder", "file_name", "entry"), ["folder", "file_name"], "full"
    )
    entry = col("entry")
    is_listed = isnotnull("size")
    folder_window = Window.partitionBy("folder")
    was_present = entry["state"].eqNullSafe(PRESENT)
    is_caught_up = was_present & ~entry["due"] & (entry["size"] == col("size"))
    has_changed = when(
        is_listed, ~is_caught_up | (entry["changed_ns"] != col("changed_ns"))
    ).otherwise(was_present)
    changed_df = joined_df.select(
        "*",
        bool_or(has_changed).over(folder_window).alias("folder_changed"),
        coalesce(F.max(entry["generation"]).over(folder_window) + 1, lit(0)).alias(
            "next_generation"
        ),
        coalesce(
            F.sum(entry["events"] + entry["lost_events"]).over(folder_window), lit(0)
        ).alias("folder_events"),
        F.sum(when(is_listed, crc32("file_name")).otherwise(0))
        .over(folder_window)
        .alias("names"),
    ).filter(
        has_changed
        | (col("folder_changed") & (col("file_name") == kind.logs.live_file))
    )

    def plan_folder(rows: pa.Table) -> pa.Table:
        changes = _plan_folder_changes(root, kind, most_files, rows.to_pylist())
        return pa.table({"files": [len(changes)], "changes": [json.dumps(changes)]})

    plans_df = changed_df.groupBy("folder").applyInArrow(
        plan_folder, "files bigint, changes string"
    )
    # Order folders by a hash of their changes to avoid starving any of them.
    sort_key = xxhash64("changes")
    queue_df = plans_df.filter(col("files") > 0).orderBy(sort_key).limit(most_files)
    files_ahead = F.sum("files").over(
        Window.partitionBy(col("files") > 0).orderBy(sort_key)
    ) - col("files")
    selected_plans = (
        queue_df.withColumn("files_ahead", files_ahead)
        .filter(col("files_ahead") < most_files)
        .collect()
    )
    return [
        LedgerChange.parsed(*change)
        for row in selected_plans
        for change in json.loads(row.changes)
    ]


def _plan_folder_changes(
    root: str, kind: RollingLogPolicy, most_files: int, rows: list[dict]
) -> list[LedgerChange]:
    """Plan one folder's ledger changes, deferring to the next poll if its file names changed since the listing."""
    folder_info = rows[0]
    listed_files = {
        row["file_name"]: (row["size"], row["changed_ns"])
        for row in rows
        if row["size"] is not None
    }
    entries = {
        row["file_name"]: LedgerEntry(**row["entry"]) for row in rows if row["entry"]
    }
    folder = LogFolder(root, folder_info["folder"], kind)
    try:
        changes = list(
            folder.changes(
                listed_files, entries, folder_info["next_generation"], most_files
            )
        )
    except FileNotFoundError:
        return []
    if (
        sum(zlib.crc32(name.encode()) for name in folder.names())
        != folder_info["names"]
    ):
        return []
    return [
        change._replace(folder_events=folder_info["folder_events"])
        for change in changes
    ]


class LogFolder:
    """Planning state for one folder in one batch. Only folders directly under the root contain agent logs."""

    def __init__(self, root: str, folder: str, kind: RollingLogPolicy) -> None:
        self._file_system, self._path = files.resolve_arrow_path(f"{root}/{folder}")
        self._folder = folder
        self._kind = kind
        logs = kind.logs
        self._bytes_left = logs.batch_bytes
        self._lines_left = logs.batch_lines * logs.batches_at_once or math.inf

    def names(self) -> list[str]:
        return [
            info.base_name
            for info in byte_ranges.list_file_infos(self._file_system, self._path)
        ]

    def changes(
        self,
        listed_files: Mapping[str, FileStamp],
        entries: Mapping[str, LedgerEntry],
        next_generation: int,
        most_files: int,
    ) -> Iterator[LedgerChange]:
        """Reconcile the ledger ``entries`` with ``listed_files`` and advance their offsets until the batch is full.

        After the first ``most_files`` files, only renames are recorded in this batch.
        """
        self._await_truncation(listed_files, entries)
        successors = self._successors(listed_files, entries)
        matched_entries = set(successors.values())
        generations = count(next_generation)
        for index, name in enumerate(
            sorted(listed_files.keys() | entries.keys(), key=self._kind.place)
        ):
            before = successors.get(name)
            same_name_entry = entries.get(name)
            if index >= most_files and before in (None, same_name_entry):
                self._bytes_left = 0
                continue
            if (
                same_name_entry
                and same_name_entry not in matched_entries
                and (name in listed_files or same_name_entry.state == PRESENT)
            ):
                yield LedgerChange(
                    same_name_entry,
                    same_name_entry._replace(
                        state=REPLACED if name in listed_files else ABSENT, due=False
                    ),
                )
            if name in listed_files:
                entry = before or LedgerEntry(
                    self._folder, "", "", next(generations), self._is_log(name)
                )
                if (
                    after := self._advanced(
                        self._as_listed(entry, name, listed_files[name])
                    )
                ) != before:
                    yield LedgerChange(before, after)

    def _await_truncation(
        self, listed_files: Mapping[str, FileStamp], entries: Mapping[str, LedgerEntry]
    ) -> None:
        """Wait for a copytruncate rotation to finish, since lines are duplicated until the live file is truncated.

        A new file that is still a prefix of the live file ``copy_wait_ms`` after it last grew is a separate log.
        Only growth up to the live file's listed size resets the timeout; otherwise a mirror would block forever.
        """
        live_name = self._kind.logs.live_file
        timeout_seconds = self._kind.logs.copy_wait_ms / 1000
        if not (live_size := listed_files.get(live_name, (0, 0))[0]):
            return
        log_names = filter(self._is_log, listed_files.keys() - {live_name})
        new_names = [
            name
            for name in log_names
            if name not in entries or not self._holds(entries[name], name)
        ]
        copied_bytes = {
            name: min(listed_files[name][0], live_size) for name in new_names
        }
        last_growth_at = {
            name: min(listed_files[name][1] / 1e9, time.time()) for name in new_names
        }
        while sizes := self._copies_of_live(
            [
                name
                for name in copied_bytes
                if time.time() < last_growth_at[name] + timeout_seconds
            ]
        ):
            last_growth_at |= {
                name: time.time()
                for name, size in sizes.items()
                if min(size, live_size) > copied_bytes[name]
            }
            copied_bytes = {name: min(size, live_size) for name, size in sizes.items()}
            time.sleep(min(timeout_seconds, _COPY_POLL_SECONDS))

    def _copies_of_live(self, names: Iterable[str]) -> dict[str, int]:
        """Return the current size of each file whose entire content is a prefix of the live file."""
        sizes = {}
        for name in names:
            with self._open(name) as file, self._open(
                self._kind.logs.live_file
            ) as live_file:
                if byte_ranges.holds(
                    live_file, size := file.size(), byte_ranges.guard(file, size)
                ):
                    sizes[name] = size
        return sizes

    def _successors(
        self, listed_files: Mapping[str, FileStamp], entries: Mapping[str, LedgerEntry]
    ) -> dict[str, LedgerEntry]:
        """Map each listed file to the ledger entry it resumes from, if any.

        A new file containing the live file's delivered bytes inherits its offset, even if the live file still has them.
        Whichever file resumes from that offset, the other is read from the start, so the same lines are delivered.
        """
        live_name = self._kind.logs.live_file
        successors = {
            name: entry
            for name, entry in entries.items()
            if name in listed_files and self._holds(entry, name)
        }
        unmatched_names = sorted(
            filter(self._is_log, listed_files.keys() - successors.keys() - {live_name}),
            key=self._kind.place,
        )
        for name, entry in sorted(
            entries.items(), key=lambda item: item[0] != live_name
        ):
            if entry.is_log and (name == live_name or successors.get(name) != entry):
                candidates = (
                    unmatched_names
                    if name == live_name
                    else self._renamed_alike(entry, unmatched_names, listed_files)
                )
                if successor := next(
                    filter(partial(self._holds, entry), candidates), None
                ):
                    unmatched_names.remove(successor)
                    successors = {
                        file_name: other
                        for file_name, other in successors.items()
                        if other != entry
                    } | {successor: entry}
        return successors

    def _renamed_alike(
        self,
        entry: LedgerEntry,
        names: Iterable[str],
        listed_files: Mapping[str, FileStamp],
    ) -> list[str]:
        """Return rename candidates: files with the entry's size and modification time, or its partition day.

        Matching content alone does not prove a rename: the old file may have been deleted as a similar one arrived.
        """
        stamp = (entry.size, entry.changed_ns)
        return [
            name
            for name in names
            if listed_files[name] == stamp
            or get_partition_day(name, self._kind.logs) == entry.day
        ]

    def _as_listed(
        self, entry: LedgerEntry, name: str, stamp: FileStamp
    ) -> LedgerEntry:
        day = (
            entry.day
            if name == entry.file_name
            else get_partition_day(name, self._kind.logs)
        )
        return entry._replace(
            file_name=name, day=day, state=PRESENT, size=stamp[0], changed_ns=stamp[1]
        )

    def _advanced(self, entry: LedgerEntry) -> LedgerEntry:
        start = entry.delivered_bytes
        if (
            not entry.is_log
            or entry.size == start
            or self._bytes_left <= 0
            or self._lines_left <= 0
        ):
            return entry._replace(due=entry.is_log and entry.size > start)
        with self._open(entry.file_name) as file:
            if not byte_ranges.holds(file, start, entry.guard):
                raise FileNotFoundError(
                    f"{entry.file_name} was replaced while it was being probed"
                )
            size = file.size()
            readable_end = (
                byte_ranges.find_last_line_end(file, start, size)
                if self._kind.may_grow(entry.file_name)
                else size
            )
            end = readable_end
            if start + self._bytes_left < readable_end:
                end = byte_ranges.find_next_line_start(file, start + self._bytes_left)
            if self._lines_left < math.inf:
                end, line_count = byte_ranges.scan_first_lines(
                    file, start, end, self._lines_left
                )
                self._lines_left -= line_count + (
                    byte_ranges.find_last_line_end(file, start, end) < end
                )
            self._bytes_left -= end - start
            return entry._replace(
                size=size,
                delivered_bytes=end,
                guard=byte_ranges.guard(file, end),
                due=end < readable_end,
            )

    def _is_log(self, name: str) -> bool:
        return (
            bool(self._folder) and "/" not in self._folder and self._kind.includes(name)
        )

    def _holds(self, entry: LedgerEntry, name: str) -> bool:
        if not entry.delivered_bytes:
            return True
        with self._open(name) as file:
            return byte_ranges.holds(file, entry.delivered_bytes, entry.guard)

    def _open(self, name: str) -> pa.NativeFile:
        return self._file_system.open_input_file(f"{self._path}/{name}")
