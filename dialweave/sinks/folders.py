"""Writers that overwrite an output directory on each run.

Nothing is deleted. The new output is fully staged before the previous output is moved to a sibling ``_replaced``
directory, which readers skip. A failed run or a mistyped path therefore causes no data loss.

Moves are recorded in a write-ahead journal. If one fails, all are rolled back. If the application is killed mid-commit,
the next write to the same output rolls them back, so no output is left with a mix of old and new partitions.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from dialweave import files
from dialweave.functions.lists import PAGE_COLUMN
from dialweave.functions.text import escape_text
from dialweave.sinks.paged_lines import PagedTextDataSource

FOLDER_COLUMN = "folder"


def write_text(
    rows: DataFrame,
    path: str,
    key_cols: Sequence[str] = (),
    file_count: int | None = None,
    only_folders: Collection[int | str] | None = None,
    verbatim: bool = False,
) -> None:
    """Overwrite ``path`` with one tab-separated line per row. Nulls are written as empty strings.

    With ``key_cols`` and ``file_count``, rows are hash-partitioned into that many files; otherwise row order is kept.
    A column named ``folder`` partitions the output and is not written as a field. With ``only_folders``, only those
    partitions and any that receive rows are overwritten. A listed partition that receives no rows is cleared.

    Strings go through ``escape_text`` because decoded values can contain tabs and newlines. Fields parsed from
    tab-separated lines cannot, and are written ``verbatim`` so that the next job reads them unchanged.

    Rows with a ``PAGE_COLUMN`` above 0 continue the last field of their key's line, allowing lines of any length.
    """
    partition_cols = [FOLDER_COLUMN] if FOLDER_COLUMN in rows.columns else []
    output_dtypes = [
        (name, dtype)
        for name, dtype in rows.dtypes
        if name not in (FOLDER_COLUMN, PAGE_COLUMN)
    ]
    fields = [
        _format_field(name, dtype == "string" and not verbatim)
        for name, dtype in output_dtypes
    ]
    line = concat_ws("\t", *fields)
    if key_cols and file_count:
        rows = rows.repartition(file_count, *key_cols)
    if PAGE_COLUMN not in rows.columns:
        _replace(
            rows.select(line.alias("line"), *partition_cols),
            path,
            "text",
            partition_cols,
            only_folders,
        )
        return
    pages = (rows if file_count else rows.repartition(*key_cols)).sortWithinPartitions(
        *partition_cols, *key_cols, PAGE_COLUMN
    )
    text = (
        when(col(PAGE_COLUMN) == 0, concat(lit("\n"), line))
        .otherwise(fields[-1])
        .alias("text")
    )
    folder = (
        _format_field(FOLDER_COLUMN, needs_escapes=False)
        if partition_cols
        else lit(None).cast("string")
    )
    paged_format = PagedTextDataSource.registered(rows.sparkSession)
    _replace(
        pages.select(text, folder.alias(FOLDER_COLUMN)),
        path,
        paged_format,
        only_folders=only_folders,
    )


def write_table(rows: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with a Parquet table."""
    _replace(rows, path, "parquet", partition_cols)


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON object per row."""
    _replace(rows, path, "json")


def _replace(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_cols: Sequence[str] = (),
    only_folders: Collection[int | str] | None = None,
) -> None:
    spark = rows.sparkSession
    save = partial(
        rows.write.save,
        format=file_format,
        mode="append",
        partitionBy=list(partition_cols) or None,
    )
    path = files.qualify_path(spark, path)
    parent, name = posixpath.split(path)
    journal_path = posixpath.join(parent, "_replaced", f"_{name}.moves")
    _rollback_moves(spark, journal_path)
    if not files.list_names(spark, path):
        save(path)
        return

    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir, subpaths = posixpath.join(parent, "_replaced", f"{name}.{version}"), {
        ""
    }
    save(f"{staging_dir}/new")
    if only_folders is not None:
        subpaths = {
            f"/{child}"
            for child in files.list_names(spark, f"{staging_dir}/new")
            if "=" in child
        }
        subpaths |= {
            f"/{files.partition_dir_name(FOLDER_COLUMN, str(folder))}"
            for folder in only_folders
        }
    swap_steps = [(path, f"{staging_dir}/old"), (f"{staging_dir}/new", path)]
    moves = [
        (source + subpath, target + subpath)
        for subpath in sorted(subpaths)
        for source, target in swap_steps
    ]
    _commit_moves(
        spark,
        [move for move in moves if files.exists(spark, move[0])],
        journal_path,
        staging_dir,
    )


def _commit_moves(
    spark: SparkSession,
    moves: Sequence[tuple[str, str]],
    journal_path: str,
    staging_dir: str,
) -> None:
    """Journal and apply ``moves``. They are committed once the journal is archived in ``staging_dir``."""
    files.publish_text(
        spark, journal_path, json.dumps({"work": staging_dir, "moves": moves})
    )
    try:
        for source, target in moves:
            files.move(spark, source, target)
        files.move(spark, journal_path, f"{staging_dir}/_moves.done")
    except Exception:
        _rollback_moves(spark, journal_path)
        raise


def _rollback_moves(spark: SparkSession, journal_path: str) -> None:
    """Roll back the applied moves of an uncommitted journal. Safe to retry if interrupted."""
    if not files.exists(spark, journal_path):
        return
    journal = json.loads(files.read_text(spark, journal_path))
    for source, target in reversed(journal["moves"]):
        if files.exists(spark, target) and not files.exists(spark, source):
            files.move(spark, target, source)
    files.move(spark, journal_path, f"{journal['work']}/_moves.undone")


def _format_field(name: str, needs_escapes: bool) -> Column:
    text = coalesce(col(name).cast("string"), lit(""))
    return escape_text(text) if needs_escapes else text
