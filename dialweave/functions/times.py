"""Strict date and timestamp parsers. Invalid values return null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    lit,
    sequence,
    substring,
    try_make_timestamp_ntz,
    when,
)


def iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date."""
    return compact_timestamp(concat(text, lit("000000"))).cast("date")


def compact_timestamp(text: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` string as a timestamp without time zone."""
    year = substring(text, 1, 4).try_cast("int")
    month_to_second = [
        substring(text, start, 2).try_cast("int") for start in (5, 7, 9, 11, 13)
    ]
    is_well_formed = text.rlike(r"\A(?!0000)[0-9]{12}[0-5][0-9]\z")
    return when(is_well_formed, try_make_timestamp_ntz(year, *month_to_second))


def log_timestamp(text: Column) -> Column:
    """Parse a log timestamp in either ``yyyyMMddHHmmss`` or ISO format."""
    return when(text.contains("-"), text.try_cast("timestamp_ntz")).otherwise(
        compact_timestamp(text)
    )


def date_range(start: Column, end: Column) -> Column:
    """Return all dates from ``start`` to ``end`` inclusive, or only ``start`` if ``end`` is earlier."""
    return sequence(start, greatest(start, end))
