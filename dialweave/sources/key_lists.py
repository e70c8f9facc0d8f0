"""Parsers for lookup key files and watchlists. Each returns one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, size, substring_index

from dialweave.functions.text import field_at, split_fields, strip_padding
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.groups import latest_per_key


def parse_digest_requests(lines: DataFrame) -> DataFrame:
    """Parse one digest per line into a lowercase ``lookup_key``, keeping its last original casing as ``requested``."""
    trimmed_df = lines.select("line_id", strip_padding(col("line")).alias("requested"))
    keyed_df = trimmed_df.withColumn("lookup_key", lower("requested"))
    return latest_per_key(keyed_df, ["lookup_key"], ["line_id"]).select(
        "lookup_key", "requested"
    )


def parse_tagged_requests(lines: DataFrame) -> DataFrame:
    """Parse ``tag<TAB>key`` lines into the unmodified ``lookup_key`` and its last ``tag``."""
    fields = col("fields")
    valid_df = with_columns_no_pushdown(lines, fields=split_fields(col("line"))).filter(
        size(fields) >= 2
    )
    keyed_df = valid_df.select(
        "line_id",
        field_at(fields, 2).alias("lookup_key"),
        field_at(fields, 1).alias("tag"),
    )
    return latest_per_key(keyed_df, ["lookup_key"], ["line_id"]).drop("line_id")


def parse_scan_requests(lines: DataFrame) -> DataFrame:
    """Parse ``key[<TAB>note]`` lines into the unmodified ``lookup_key``."""
    return lines.select(substring_index("line", "\t", 1).alias("lookup_key")).distinct()


def parse_watched_macs(lines: DataFrame) -> DataFrame:
    """Parse one MAC address per line into ``mac``, without normalization."""
    return lines.select(col("line").alias("mac")).distinct()
