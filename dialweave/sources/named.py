"""Parsers for tab-separated files whose schema is selected by file name."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, substr, when

from dialweave.functions.text import field_at, extract_file_name, split_fields
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.lookup import join_lookup
from dialweave.settings import NamedFiles

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def strip_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Strip the byte order mark from only the first line of each file.

    Intended for lines stored in a table. Spark's text reader already does this when it reads files.
    """
    first_ids_df = lines.groupBy("file_path").agg(F.min("line_id").alias("line_id"))
    flagged_df = join_lookup(
        lines,
        first_ids_df.select("line_id", lit(True).alias("is_first")),
        "line_id",
        "left",
    )
    line = col("line")
    stripped = when(
        col("is_first") & line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))
    ).otherwise(line)
    return flagged_df.withColumn("line", stripped).drop("is_first")


def parse_named_records(lines: DataFrame, settings: NamedFiles) -> DataFrame:
    """Parse each line into a ``record`` struct of all configured fields. Fields its file does not define are null.

    A line is ``complete`` if it has all of its file's fields; lines from files that match no pattern never are.
    ``too_long`` flags lines that exceed the length limit.
    """
    all_names = list(dict.fromkeys(chain(*settings.fields.values())))
    file_name = extract_file_name(col("file_path"))
    candidates = [
        when(_matches_glob(file_name, glob), _build_record(names, all_names))
        for glob, names in settings.fields.items()
    ]
    parsed = coalesce(*candidates)
    too_long = (
        lit(False)
        if settings.max_line_length is None
        else length("line") > settings.max_line_length
    )
    return with_columns_no_pushdown(lines, fields=split_fields(col("line"))).select(
        parsed["record"].alias("record"),
        coalesce(parsed["complete"], lit(False)).alias("complete"),
        too_long.alias("too_long"),
    )


def _build_record(names: Sequence[str], all_names: Sequence[str]) -> Column:
    """Build a struct of ``record`` and its ``complete`` flag for a file with the given field ``names``."""
    values = dict.fromkeys(all_names, lit(None).cast("string"))
    values |= {
        name: field_at(col("fields"), position)
        for position, name in enumerate(names, start=1)
    }
    record = struct(*(value.alias(name) for name, value in values.items()))
    return struct(
        record.alias("record"), (size("fields") >= len(names)).alias("complete")
    )


def _matches_glob(file_name: Column, glob: str) -> Column:
    return file_name.like(
        re.sub(r"[\\%_]", r"\\\g<0>", glob).replace("*", "%").replace("?", "_")
    )
