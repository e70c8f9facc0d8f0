"""Parsers for delimited records whose field positions are defined by a ``Layout``.

Parsers keep every line and flag those with enough fields as ``complete``, so that callers can count or
quarantine the rest. Fields missing from the layout or the line are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, size, split

from dialweave.functions.text import field_at, split_fields
from dialweave.functions.times import compact_timestamp, log_timestamp
from dialweave.functions.web import base64_text
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.settings import BROADBAND_LAYOUT, CUSTOMER_LAYOUT, LAST_FIELD, Layout
from dialweave.sources.text import list_files

# Sentinel month for call files outside any yyyyMM directory.
UNDATED_MONTH = 0


def folder_month() -> Column:
    """Extract the month from the innermost yyyyMM directory in ``file_path``."""
    month = regexp_extract("file_path", r"(?s)\A(?:.*/)?([0-9]{6})/", 1).try_cast("int")
    return coalesce(month, lit(UNDATED_MONTH))


def list_months(spark: SparkSession, path: str) -> list[int]:
    """List the months that have files under ``path``, oldest first, without reading file contents."""
    return sorted(
        month
        for (month,) in list_files(spark, path)
        .select(folder_month())
        .distinct()
        .collect()
    )


def parse_calls(
    lines: DataFrame, layout: Layout, extra_required_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse call records and add the ``folder_month`` of each record's source file."""
    return with_columns_no_pushdown(
        lines, fields=split("line", layout.delimiter)
    ).select(
        _decoded_field(layout, "record_id").try_cast("bigint").alias("record_id"),
        folder_month().alias("folder_month"),
        *_fields(layout, "caller", "callee"),
        log_timestamp(_decoded_field(layout, "start_ts")).alias("start_ts"),
        _decoded_field(layout, "duration_s").try_cast("int").alias("duration_s"),
        _is_complete(layout, ["caller", "callee", *extra_required_fields]),
    )


def parse_visits(
    lines: DataFrame, layout: Layout, required_fields: Sequence[str]
) -> DataFrame:
    """Parse mobile web requests. A truncated record is still complete if it has all ``required_fields``."""
    return with_columns_no_pushdown(
        lines, fields=split("line", layout.delimiter)
    ).select(
        _decoded_field(layout, "visit_id").try_cast("bigint").alias("visit_id"),
        log_timestamp(_decoded_field(layout, "visit_ts")).alias("visit_ts"),
        *_fields(
            layout, "subscriber", "device_id", "host", "url", "referrer", "cookie"
        ),
        _is_complete(layout, required_fields),
    )


def parse_puts(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse writes to the keyed table. A write without a valid ID and timestamp cannot be ordered and is incomplete."""
    put_id = _decoded_field(layout, "put_id").try_cast("bigint")
    written_at = log_timestamp(_decoded_field(layout, "written_at"))
    has_required_fields = _is_complete(layout, ["put_id", "row_key", "written_at"])
    return with_columns_no_pushdown(
        lines, fields=split("line", layout.delimiter)
    ).select(
        put_id.alias("put_id"),
        *_fields(layout, "row_key", "cell_value"),
        written_at.alias("written_at"),
        (has_required_fields & put_id.isNotNull() & written_at.isNotNull()).alias(
            "complete"
        ),
    )


def parse_broadband(lines: DataFrame, layout: Layout = BROADBAND_LAYOUT) -> DataFrame:
    """Parse home broadband web requests, ignoring trailing empty fields."""
    return with_columns_no_pushdown(
        lines, fields=split_fields(col("line"), layout.delimiter)
    ).select(
        *lines.columns,
        size("fields").alias("field_count"),
        *_fields(layout, "login", "client_address", "referrer", "url"),
        compact_timestamp(_decoded_field(layout, "visit_ts")).alias("visit_ts"),
        _raw_field(layout, "referrer").alias("referrer_b64"),
        field_at(col("fields"), LAST_FIELD).alias("last_field"),
        _is_complete(layout, list(layout.fields)),
    )


def parse_customers(lines: DataFrame, layout: Layout = CUSTOMER_LAYOUT) -> DataFrame:
    """Parse customer records with every field in the layout, ignoring trailing empty fields."""
    return with_columns_no_pushdown(
        lines, fields=split_fields(col("line"), layout.delimiter)
    ).select(
        *lines.columns,
        *_fields(layout, *layout.fields),
        (_decoded_field(layout, "remove_flag") == "0").alias("active"),
        _is_complete(layout, ["number", "remove_flag", "identity"]),
    )


def _raw_field(layout: Layout, name: str) -> Column:
    if name not in layout.fields:
        return lit(None).cast("string")
    return field_at(col("fields"), layout.fields[name])


def _decoded_field(layout: Layout, name: str) -> Column:
    return (
        base64_text(_raw_field(layout, name))
        if name in layout.base64
        else _raw_field(layout, name)
    )


def _fields(layout: Layout, *names: str) -> list[Column]:
    return [_decoded_field(layout, name).alias(name) for name in names]


def _is_complete(layout: Layout, required_fields: Sequence[str]) -> Column:
    return (size("fields") >= layout.width(required_fields)).alias("complete")
