"""Readers for text files in nested directories that track each line's source file."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    url_decode,
    when,
)

from dialweave import files
from dialweave.operators.ordering import (
    BLOCK_COLUMN,
    SEQUENCE_COLUMN,
    with_row_number_across_blocks,
)
from dialweave.scratch import checkpoint
from dialweave.settings import Pace


def read_lines(
    spark: SparkSession,
    path: str,
    record_delimiter: str | None = None,
    only_files: Column | None = None,
) -> DataFrame:
    """Read a file, directory tree or glob into ``line_id``, ``file_path`` and ``line`` columns.

    ``file_path`` starts at the innermost directory named in ``path``. ``line_id`` is a struct that sorts by path
    and then position, and needs no extra pass over the data. Files are decompressed and byte order marks stripped.
    ``only_files`` is a predicate on ``file_path``; non-matching files are pruned without being opened.
    """
    df = spark.read.text(path, lineSep=record_delimiter, recursiveFileLookup=True)
    df = df.select(
        "_metadata", _relative_file_path(spark, path), col("value").alias("line")
    )
    if only_files is not None:
        df = df.filter(only_files)
    line_id = struct(
        struct("_metadata.file_path", "_metadata.file_block_start").alias(BLOCK_COLUMN),
        monotonically_increasing_id().alias(SEQUENCE_COLUMN),
    )
    return df.select(line_id.alias("line_id"), "file_path", "line")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_path`` of each file that ``read_lines`` would read, without reading file contents."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        _relative_file_path(spark, path)
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace the ``line_id`` struct from ``read_lines`` with a 1-based line number, for outputs that display it.

    The rows are checkpointed to the shared directory, so first drop any data that must not be stored there.
    """
    checkpointed_df = checkpoint(lines.select("line_id.*", "*").drop("line_id"))
    return with_row_number_across_blocks(checkpointed_df, [], "line_id").select(
        *lines.columns
    )


def stream_lines(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    """Stream ``file_path`` and ``line`` from files that arrive under ``path``.

    Each file is read once, so it must be complete when it appears. Source files are left in place.
    """
    # By default, Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=pace.files_per_batch
    )
    df = reader.text(path, pathGlobFilter=pace.file_glob, recursiveFileLookup=True)
    return df.select(_relative_file_path(spark, path), col("value").alias("line"))


def _relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return the file path relative to the input directory's parent.

    Partition directories such as ``folder=202401`` are normalized to ``202401``, so that jobs can be chained.
    """
    static_prefix = re.sub(r"/[^/]*[*?\[{].*", "", files.qualify_path(spark, path))
    input_dir = (
        posixpath.dirname(static_prefix)
        if files.is_file(spark, static_prefix)
        else static_prefix
    )
    base_dir = posixpath.dirname(input_dir).rstrip("/") + "/"
    uri = col("_metadata.file_path")
    decoded_uri = url_decode(
        replace(replace(uri, lit("+"), lit("%2B")), lit("%252F"), lit("/"))
    )
    relative_path = substr(
        when(uri.contains("%"), decoded_uri).otherwise(uri), lit(len(base_dir) + 1)
    )
    return replace(relative_path, lit("/folder="), lit("/")).alias("file_path")
