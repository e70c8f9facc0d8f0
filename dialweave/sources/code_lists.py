"""Parsers for area code and number segment files, each with its own format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    col,
    count,
    lit,
    max_by,
    regexp_substr,
    replace,
    split,
    struct,
    when,
)

from dialweave.functions.identity import AREA_CODE_LENGTH
from dialweave.functions.phones import SEGMENT_LENGTH
from dialweave.functions.text import field_at, extract_file_name
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.ordering import BLOCK_COLUMN
from dialweave.settings import AREA, SEGMENT, CodeFiles, CodeList

_CODE_LENGTHS = {AREA: AREA_CODE_LENGTH, SEGMENT: SEGMENT_LENGTH}


def extract_code(kind: str, text: Column, may_go_on: bool = False) -> Column:
    """Extract a code of the given ``kind``, or null. It must match all of ``text``, or a prefix if ``may_go_on``."""
    return regexp_substr(
        text, lit(rf"\A[0-9]{{{_CODE_LENGTHS[kind]}}}" + ("" if may_go_on else r"\z"))
    )


def order_by_file_precedence(lines: DataFrame, settings: CodeFiles) -> DataFrame:
    """Add ``file_name`` to the output of ``read_lines`` and make ``line_id`` sort in the configured file order."""
    df = lines.withColumn("file_name", extract_file_name(col("file_path")))
    precedence = array_position(lit(list(settings.lists)), col("file_name"))
    line_id = col("line_id")
    return df.withColumn(
        "line_id",
        line_id.withField(BLOCK_COLUMN, struct(precedence, line_id[BLOCK_COLUMN])),
    )


def parse_codes(lines: DataFrame, settings: CodeFiles = CodeFiles()) -> DataFrame:
    """Parse lines with a ``file_name`` into ``line_id``, ``kind``, ``code`` and ``city``. Invalid lines yield nulls."""
    listings = (
        when(col("file_name") == name, _parse_listing(layout))
        for name, layout in settings.lists.items()
    )
    return with_columns_no_pushdown(lines, listing=coalesce(*listings)).select(
        "line_id", "listing.*"
    )


def _parse_listing(layout: CodeList) -> Column:
    line = replace("line", lit('"')) if "unquote" in layout.cleaning else col("line")
    fields = split(line, layout.separator) if layout.separator else array(line)
    text = field_at(fields, layout.column)
    text = btrim(text, lit(" \t")) if "trim" in layout.cleaning else text
    code = extract_code(layout.kind, text, may_go_on="prefix" in layout.cleaning)
    city = (
        field_at(fields, layout.city_column)
        if layout.city_column
        else lit(None).cast("string")
    )
    return when(
        code.isNotNull(),
        struct(lit(layout.kind).alias("kind"), code.alias("code"), city.alias("city")),
    )


def build_code_table(listings: DataFrame) -> DataFrame:
    """Deduplicate by ``kind`` and ``code``, keeping the last line's ``city`` and the row count as ``listings``."""
    return (
        listings.filter(col("code").isNotNull())
        .groupBy("kind", "code")
        .agg(max_by("city", "line_id").alias("city"), count("*").alias("listings"))
    )


def get_area_codes(listings: DataFrame) -> DataFrame:
    return (
        listings.filter(col("kind") == AREA)
        .select(col("code").alias("area"))
        .distinct()
    )


def get_segment_cities(listings: DataFrame) -> DataFrame:
    return (
        build_code_table(listings)
        .filter(col("kind") == SEGMENT)
        .select(col("code").alias("segment"), "city")
    )
