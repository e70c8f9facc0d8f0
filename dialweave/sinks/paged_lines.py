"""A text sink for lines of any length. Each line is split across rows (pages) and never fully materialized."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from dialweave import files


class PagedTextDataSource(DataSource):
    """Writes rows with ``text`` and ``folder`` columns in order. A line's first page must start with a line feed.

    Each task writes one file per ``folder``. Rows with a null ``folder`` go to a file in the output root.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_lines"

    @classmethod
    def registered(cls, spark: SparkSession) -> str:
        """Register the format and return its name. Its code is pickled by value, so executors need not install it."""
        for module in (sys.modules[__name__], files):
            cloudpickle.register_pickle_by_value(module)
        spark.dataSource.register(cls)
        return cls.name()

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _PageWriter(self.options["path"])


@dataclass
class _StagedFilesMessage(WriterCommitMessage):
    """Maps each folder to the staged file a task wrote for it."""

    by_folder: dict[str | None, str]


@dataclass
class _PageWriter(DataSourceArrowWriter):
    """Writes hidden staging files. On job commit, only files from accepted task attempts are moved into place."""

    path: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFilesMessage:
        (file_system, output_dir), staged_paths = (
            files.resolve_arrow_path(self.path),
            {},
        )
        for folder, chunks in groupby(_split_by_folder(iterator), itemgetter(0)):
            file_system.create_dir(output_dir)
            staged_paths[folder] = f"{output_dir}/_draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                staged_paths[folder], compression=None
            ) as file:
                for index, (_, content) in enumerate(chunks):
                    file.write(content if index else content[1:])
                file.write(b"\n")
        return _StagedFilesMessage(staged_paths)

    def commit(self, messages: list[_StagedFilesMessage]) -> None:
        file_system, output_dir = files.resolve_arrow_path(self.path)
        file_system.create_dir(output_dir)
        for task_index, message in enumerate(messages):
            for folder, staged_path in message.by_folder.items():
                target = (
                    output_dir
                    if folder is None
                    else f"{output_dir}/{files.partition_dir_name('folder', folder)}"
                )
                file_system.create_dir(target)
                file_system.move(staged_path, f"{target}/part-{task_index:05d}.txt")
        file_system.open_output_stream(f"{output_dir}/_SUCCESS").close()


def _split_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.Buffer]]:
    """Yield the folder and concatenated text for each run of consecutive same-folder rows in a batch."""
    for batch in batches:
        folder_runs = pc.run_end_encode(batch["folder"])
        texts = pa.ListArray.from_arrays(
            [0, *folder_runs.run_ends.to_pylist()], batch["text"]
        )
        for folder, joined in zip(
            folder_runs.values.to_pylist(), pc.binary_join(texts, "")
        ):
            yield folder, joined.as_buffer()
