"""Parsers for gateway agent log files, stored in one directory per agent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from dialweave.functions.text import extract_file_name, parent_name_of
from dialweave.settings import GatewayLogs


def parse_log_lines(lines: DataFrame, logs: GatewayLogs) -> DataFrame:
    """Add ``agent``, ``file_name`` and ``file_charset``, and replace ``line`` with the raw binary ``body``."""
    parsed_df = lines.select(
        parent_name_of(col("file_path")).alias("agent"),
        extract_file_name(col("file_path")).alias("file_name"),
        col("line").cast("binary").alias("body"),
        *(name for name in lines.columns if name != "line"),
    )
    return with_charsets(parsed_df, logs)


def with_charsets(lines: DataFrame, logs: GatewayLogs) -> DataFrame:
    """Add the ``file_charset`` configured for each line's ``agent``, defaulting to UTF-8."""
    agent_charsets = (
        when(col("agent") == agent, charset) for agent, charset in logs.charsets.items()
    )
    return lines.withColumn("file_charset", coalesce(*agent_charsets, lit("UTF-8")))
