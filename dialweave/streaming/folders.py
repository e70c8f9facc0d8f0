"""Streaming ingestion of complete log files from the gateway agents' directories: ``<root>/<agent>/<file>``."""

from __future__ import annotations

import fnmatch
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    raise_error,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dialweave.functions.charsets import decode_bytes
from dialweave.plans.logs import extract_file_date
from dialweave.settings import GatewayLogs, Pace
from dialweave.sinks.stored_table import MergeOnReadTable
from dialweave.sources.gateway import parse_log_lines
from dialweave.streaming.arrivals import Collector, QueryStarter
from dialweave.streaming.delivery import (
    filter_accepted,
    start_append_stream,
    observe_delivery_metrics,
    start_merge_stream,
)
from dialweave.streaming.ledger import LedgerChange, LedgerEntry, get_partition_day

DELIVERED_SCHEMA = "agent string, file_name string, line_no bigint, body binary"


def watch(
    spark: SparkSession,
    root: str,
    output: str,
    start_stream: QueryStarter,
    pace: Pace = Pace(),
    logs: GatewayLogs = GatewayLogs(),
    numbered: bool = False,
) -> Collector:
    """Stream the lines of every new file under ``root`` to ``start_stream``, which must write to ``output``.

    Each file is read once and left in place, so it must be complete when it appears. Hidden files are included and
    nothing is decompressed. Lines are split on LF only, so a CR stays in the body. ``numbered`` adds ``line_no``.
    """

    def start_query(lines: DataFrame, query_trigger: Pace) -> StreamingQuery:
        raw_lines = lines.select(
            "file_path", "line", *(["line_no"] if numbered else [])
        )
        return start_stream(parse_log_lines(raw_lines, logs), query_trigger)

    return Collector(
        spark,
        root,
        output,
        partial(_plan_new_files, glob=pace.file_glob, logs=logs),
        start_query,
        pace,
        numbered,
    )


def ingest(
    spark: SparkSession, root: str, output: str, pace: Pace = Pace()
) -> Collector:
    """Append every line of each new file to ``output`` exactly once, as raw bytes with its line number.

    Large files are split into byte ranges, and lines are never shuffled or cached.
    """

    def start_query(lines: DataFrame, query_trigger: Pace) -> StreamingQuery:
        return start_append_stream(
            observe_delivery_metrics(
                lines.select("agent", "file_name", "line_no", "body"), lit(True)
            ),
            output,
            query_trigger,
        )

    return watch(spark, root, output, start_query, pace, numbered=True)


def read_delivered_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines that ``ingest`` has written to ``output``."""
    return spark.read.schema(DELIVERED_SCHEMA).parquet(output)


def dated_file_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of ``events`` and ``body_bytes`` totals per dated file."""
    key_columns = ["agent", "file_date", "file_name"]

    def sum_file_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            F.sum("events").alias("events"), F.sum("body_bytes").alias("body_bytes")
        )

    return MergeOnReadTable(spark, path, sum_file_totals)


def count_dated_files(
    lines: DataFrame, path: str, pace: Pace = Pace(), logs: GatewayLogs = GatewayLogs()
) -> StreamingQuery:
    """Incrementally update ``dated_file_table`` from the lines of files whose name matches the date pattern."""
    dated_lines = filter_accepted(
        lines.withColumn("file_date", extract_file_date(logs.date_pattern)),
        col("file_date").isNotNull(),
    )
    changes = dated_lines.select(
        "agent",
        "file_date",
        "file_name",
        lit(1).cast("bigint").alias("events"),
        length("body").cast("bigint").alias("body_bytes"),
    )
    return start_merge_stream(changes, dated_file_table(lines.sparkSession, path), pace)


def read_daily_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate ``dated_file_table`` into ``files``, ``events`` and ``body_bytes`` per agent and day."""
    by_agent_day = dated_file_table(spark, path).read().groupBy("agent", "file_date")
    return by_agent_day.agg(
        count("*").alias("files"),
        *(F.sum(name).alias(name) for name in ("events", "body_bytes")),
    )


def decode(
    lines: DataFrame,
    output: str,
    pace: Pace = Pace(),
    logs: GatewayLogs = GatewayLogs(),
) -> StreamingQuery:
    """Decode each line from its ``file_charset`` into UTF-8 ``line_text`` and append it to ``output``.

    By default a line with invalid bytes is quarantined in the ``decoded=false`` partition with its ``body``. The other
    policies fail the stream (``fail``), replace the bytes with U+FFFD (``replace``) or drop them (``ignore``).
    """
    policy = logs.on_invalid_bytes
    text = decode_bytes(
        col("body"),
        col("file_charset"),
        policy if policy in ("replace", "ignore") else "strict",
    )
    if policy == "fail":
        text = coalesce(
            text,
            raise_error(format_string("invalid bytes in %s/%s", "agent", "file_name")),
        )
    is_decoded = col("line_text").isNotNull()
    result_df = (
        lines.drop("file_path")
        .withColumn("line_text", text)
        .withColumns({"decoded": is_decoded, "body": when(~is_decoded, col("body"))})
    )
    return start_append_stream(
        observe_delivery_metrics(result_df, col("decoded")),
        output,
        pace,
        divided_by=["decoded"],
    )


def _plan_new_files(
    root: str,
    listing: DataFrame,
    ledger: DataFrame,
    most_files: int,
    glob: str,
    logs: GatewayLogs,
) -> list[LedgerChange]:
    """Return changes for the oldest files not in any ledger partition. Empty files are skipped until they have content."""
    eligible_files = listing.filter(
        (col("size") > 0) & col("file_name").rlike(rf"\A{fnmatch.translate(glob)}")
    )
    new_files = eligible_files.join(
        ledger, ["folder", "file_name"], "left_anti"
    ).orderBy("changed_ns", "folder", "file_name")
    make_entry = partial(LedgerEntry, events=None, guard=None)
    return [
        LedgerChange(
            None,
            make_entry(
                **file.asDict(),
                day=get_partition_day(file.file_name, logs),
                delivered_bytes=file.size,
            ),
        )
        for file in new_files.limit(most_files).collect()
    ]
