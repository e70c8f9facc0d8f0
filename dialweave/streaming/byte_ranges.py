"""Utilities for reading lines from raw byte ranges of files, regardless of file name.

Spark's built-in text reader skips names starting with ``_`` or ``.``, decompresses by file extension and strips byte
order marks. A log collector must do none of that. Line feed is the only line terminator.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem

from dialweave.files import resolve_arrow_path

TASK_BYTES = 32 * 1024 * 1024

_PROBE_BYTES = 64 * 1024
_GUARD_BYTES = 4096
# Estimated cost of opening a file, expressed as bytes read.
_INITIAL_READ_BYTES = 256 * 1024


class ByteRange(NamedTuple):
    """Covers the lines that start in bytes ``[start, stop)`` of a file. ``file`` is a source-defined identifier."""

    file: Any
    start: int
    stop: int


def plan_tasks(
    byte_ranges: Iterable[ByteRange], task_bytes: int
) -> list[list[ByteRange]]:
    """Split large byte ranges and pack small ones into tasks of roughly ``task_bytes`` each."""
    tasks, remaining_bytes = [], 0
    for file, start, stop in byte_ranges:
        for offset in range(start, stop, task_bytes):
            if remaining_bytes <= 0:
                tasks.append([])
                remaining_bytes = task_bytes
            tasks[-1].append(ByteRange(file, offset, min(offset + task_bytes, stop)))
            remaining_bytes -= min(task_bytes, stop - offset) + _INITIAL_READ_BYTES
    return tasks


def list_file_infos(
    file_system: FileSystem, folder: str, recursive: bool = False
) -> list[FileInfo]:
    listing = file_system.get_file_info(
        FileSelector(folder, allow_not_found=True, recursive=recursive)
    )
    return [info for info in listing if info.is_file]


def store(uri: str, content: bytes) -> None:
    """Write a small file atomically."""
    file_system, path = resolve_arrow_path(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(f"{path}.draft") as temp_file:
        temp_file.write(content)
    file_system.move(f"{path}.draft", path)


def guard(file: pa.NativeFile, end: int) -> int:
    """Compute a checksum of the file's leading bytes and the bytes just before ``end``."""
    size = min(end, _GUARD_BYTES)
    return zlib.crc32(file.read_at(size, 0) + file.read_at(size, end - size))


def holds(file: pa.NativeFile, end: int, expected_checksum: int | None) -> bool:
    """Return whether the file has at least ``end`` bytes and matches ``expected_checksum``, if given."""
    return file.size() >= end and (
        expected_checksum is None or guard(file, end) == expected_checksum
    )


def read_lines(
    file: pa.NativeFile, start: int, stop: int, begin: int, end: int
) -> tuple[int, pa.Array]:
    """Return the offset of a split's first line, and all of its lines without line feeds.

    The split ``[start, stop)`` is part of the range ``[begin, end)``, and no line extends beyond that range.
    """
    start, stop = (
        pos if pos in (begin, end) else min(find_next_line_start(file, pos), end)
        for pos in (start, stop)
    )
    content = file.read_at(stop - start, start)
    return start, pa.array(
        content.removesuffix(b"\n").split(b"\n") if content else [], pa.binary()
    )


def find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size. Adjacent tasks agree on this boundary."""
    if offset == 0:
        return 0
    for start in range(offset - 1, file.size(), _PROBE_BYTES):
        if (newline_index := file.read_at(_PROBE_BYTES, start).find(b"\n")) >= 0:
            return start + newline_index + 1
    return file.size()


def find_last_line_end(file: pa.NativeFile, start: int, stop: int) -> int:
    """Return the offset just past the last line feed in ``[start, stop)``, or ``start`` if there is none."""
    for chunk_end in range(stop, start, -_PROBE_BYTES):
        chunk_start = max(chunk_end - _PROBE_BYTES, start)
        if (
            newline_index := file.read_at(chunk_end - chunk_start, chunk_start).rfind(
                b"\n"
            )
        ) >= 0:
            return chunk_start + newline_index + 1
    return start


def scan_first_lines(
    file: pa.NativeFile, start: int, stop: int, max_lines: int
) -> tuple[int, int]:
    """Scan up to ``max_lines`` lines of a byte range and return the end offset and the number of line feeds."""
    line_count = 0
    for offset in range(start, stop, _PROBE_BYTES):
        chunk = file.read_at(min(_PROBE_BYTES, stop - offset), offset)
        *lines, remainder = chunk.split(b"\n", max_lines - line_count)
        line_count += len(lines)
        if line_count == max_lines:
            return offset + len(chunk) - len(remainder), line_count
    return stop, line_count
