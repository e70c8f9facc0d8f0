"""Incrementally merge a directory into a stored table, ingesting each file exactly once across runs."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, explode, from_json, unix_millis

from dialweave import files
from dialweave.sinks.bucketed_table import BucketedTable
from dialweave.sinks.stored_table import MergeOnReadTable

_LOAD_PREFIX = "files-"


def merge_new_files(
    table: MergeOnReadTable | BucketedTable,
    path: str,
    read_files: Callable[[Column], DataFrame],
    one_per_key: bool = False,
) -> int:
    """Merge the files under ``path`` that ``table`` has not ingested yet, and return their count.

    ``read_files`` reads the files matching a predicate. Each load's file list is written first and takes effect only
    when the load commits. A file modified since it was merged raises an error, as its old rows cannot be retracted.
    The listing is joined against the recorded file lists, so only new or modified files are collected to the driver.
    """
    spark = table.spark
    file_path = col("_metadata.file_path")
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    source_files = listing.select(
        file_path,
        concat_ws(" ", "length", unix_millis("modificationTime")).alias("state"),
    )
    file_states = source_files.join(_read_merged_files(table), "file_path", "left")
    new_or_modified = sorted(
        file_states.filter(~col("state").eqNullSafe(col("merged_state"))).collect()
    )
    if modified := [file.file_path for file in new_or_modified if file.merged_state]:
        raise ValueError(
            f"{len(modified)} files have changed since they were merged, such as {modified[0]}"
        )
    new_files = {file.file_path: file.state for file in new_or_modified}
    if new_files or not table.loads():
        load_record = json.dumps(new_files)
        load_id = _LOAD_PREFIX + hashlib.sha256(load_record.encode()).hexdigest()[:16]
        if not files.exists(spark, _load_record_path(table, load_id)):
            files.publish_text(spark, _load_record_path(table, load_id), load_record)
        table.merge(
            read_files(file_path.isin(list(new_files))),
            load_id,
            one_per_key=one_per_key,
        )
    return len(new_files)


def _read_merged_files(table: MergeOnReadTable | BucketedTable) -> DataFrame:
    """Return the size and modification time recorded for each merged file."""
    record_paths = [
        _load_record_path(table, load_id)
        for load_id in table.loads()
        if load_id.startswith(_LOAD_PREFIX)
    ]
    state_by_file = from_json("value", "map<string, string>")
    return table.spark.read.text(record_paths).select(
        explode(state_by_file).alias("file_path", "merged_state")
    )


def _load_record_path(table: MergeOnReadTable | BucketedTable, load_id: str) -> str:
    return f"{table.path}/_loads/{load_id}.json"
