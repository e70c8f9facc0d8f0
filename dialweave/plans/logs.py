"""Completeness checks for gateway agent log folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    datediff,
    explode,
    lead,
    lit,
    regexp_substr,
    when,
)

from dialweave.functions.text import zero_pad
from dialweave.functions.times import date_range, iso_date
from dialweave.settings import GatewayLogs


def extract_file_date(pattern: str = GatewayLogs.date_pattern) -> Column:
    """Extract the first match of ``pattern`` from ``file_name``, or null if there is none."""
    return regexp_substr("file_name", lit(pattern))


def compute_daily_coverage(log: DataFrame) -> DataFrame:
    """Count files and lines per agent and day between its first and last dated file, zero-filling missing days."""
    file_counts = (
        log.groupBy("agent", "file_name")
        .count()
        .withColumn("logged_day", iso_date(extract_file_date()))
    )
    daily_counts = (
        file_counts.dropna(subset="logged_day")
        .groupBy("agent", "logged_day")
        .agg(count("*").alias("files"), F.sum("count").alias("log_lines"))
    )
    agent_window = Window.partitionBy("agent").orderBy("logged_day")
    date_spans = daily_counts.withColumns(
        {
            "first_day": F.min("logged_day").over(agent_window),
            "gap_end": lead("logged_day").over(agent_window) - 1,
        }
    )
    days = date_spans.withColumn(
        "day", explode(date_range(col("logged_day"), col("gap_end")))
    )
    has_logs = col("day") == col("logged_day")
    return days.select(
        "agent",
        date_format("day", "yyyyMMdd").alias("day_code"),
        zero_pad(datediff("day", "first_day") + 1, 3).alias("day_no"),
        *(
            when(has_logs, col(name)).otherwise(0).alias(name)
            for name in ("files", "log_lines")
        ),
    )
