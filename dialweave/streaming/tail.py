"""Tail each gateway agent's log at ``<root>/<agent>/<file>``, following it across rotations."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, when
from pyspark.sql.streaming import StreamingQuery

from dialweave.functions.charsets import decode_bytes
from dialweave.settings import GatewayLogs, Pace
from dialweave.sources.gateway import parse_log_lines
from dialweave.streaming.arrivals import Collector
from dialweave.streaming.delivery import start_append_stream, observe_delivery_metrics
from dialweave.streaming.rotation import RollingLogPolicy, grown_files

_TAILED_SCHEMA = (
    "agent string, event_no bigint, batch_start bigint, generation int, file_name string, line_no bigint, "
    "start_offset bigint, body binary"
)
_COLLECTED_SCHEMA = (
    f"{_TAILED_SCHEMA}, file_charset string, body_md5 string, line_text string"
)


def follow_logs(
    spark: SparkSession,
    root: str,
    output: str,
    deliver: Callable[[DataFrame, str, Pace], StreamingQuery],
    pace: Pace = Pace(),
    kind: RollingLogPolicy = RollingLogPolicy(),
) -> Collector:
    """Stream complete lines to ``deliver`` from each agent's rotated files, oldest first, and its growing live file.

    ``event_no`` numbers an agent's lines from 1, and ``batch_start`` is the first ``event_no`` in the same batch. Each
    line also has its ``line_no`` and ``start_offset`` within its file, and the file's ``generation``, which is stable
    when ``file_name`` changes. The stream waits for missing files. ``ledger.build_file_report`` reports on every file.
    """

    def start_query(lines: DataFrame, trigger_settings: Pace) -> StreamingQuery:
        batched_df = parse_log_lines(lines, kind.logs).withColumn(
            "batch_start", _batch_start(kind.logs)
        )
        return deliver(
            batched_df.drop("file_path", "taken_before"), output, trigger_settings
        )

    return Collector(
        spark,
        root,
        output,
        partial(grown_files, kind=kind),
        start_query,
        pace,
        numbered=True,
    )


def tail(lines: DataFrame, output: str, pace: Pace = Pace()) -> StreamingQuery:
    """Append each line from ``follow_logs`` to ``output`` exactly once, as raw bytes."""
    return start_append_stream(
        observe_delivery_metrics(
            lines.drop("file_charset"), lit(True), _is_batch_start()
        ),
        output,
        pace,
    )


def read_tailed_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines that ``tail`` has written to ``output``."""
    return spark.read.schema(_TAILED_SCHEMA).parquet(output)


def collect(lines: DataFrame, output: str, pace: Pace = Pace()) -> StreamingQuery:
    """Append lines like ``tail``, adding an MD5 digest and the ``line_text`` decoded using ``file_charset``.

    A line with invalid bytes or an unknown charset gets a null ``line_text`` and keeps its raw ``body``. It counts as
    received, but not as accepted.
    """
    text = decode_bytes(col("body"), col("file_charset"))
    is_decoded = col("line_text").isNotNull()
    decoded_df = lines.withColumns({"body_md5": md5("body"), "line_text": text})
    output_df = decoded_df.withColumn("body", when(~is_decoded, col("body")))
    return start_append_stream(
        observe_delivery_metrics(output_df, is_decoded, _is_batch_start()), output, pace
    )


def read_collected_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines that ``collect`` has written to ``output``."""
    return spark.read.schema(_COLLECTED_SCHEMA).parquet(output)


def _batch_start(logs: GatewayLogs) -> Column:
    preceding_lines = col("taken_before")
    return col("event_no") - (
        preceding_lines % logs.batch_lines if logs.batch_lines else preceding_lines
    )


def _is_batch_start() -> Column:
    return col("event_no") == col("batch_start")
