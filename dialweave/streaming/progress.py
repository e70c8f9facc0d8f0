"""A stream's progress table: received and accepted counts per micro-batch, stored alongside its output."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from threading import Event
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from dialweave import files
from dialweave.streaming.arrivals import Collector
from dialweave.streaming.delivery import COUNTERS, OBSERVATION_NAME

_PROGRESS_SCHEMA = (
    "batch_id bigint, started_at timestamp, duration_ms bigint, "
    + ", ".join(f"{name} bigint" for name in COUNTERS)
)
_LAST_EVENT_TIMEOUT_SECONDS = 60

_log = logging.getLogger(__name__)


def run_with_progress(
    spark: SparkSession,
    output: str,
    start_query: Callable[[], StreamingQuery | Collector],
) -> None:
    """Start the stream that writes to ``output`` and record its progress until it terminates."""
    listener = _ProgressListener(spark, output)
    spark.streams.addListener(listener)
    try:
        query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()
            listener.has_ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)
    finally:
        spark.streams.removeListener(listener)


def read_progress(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per committed micro-batch across all runs. Safe to call while the stream is running.

    A replayed batch keeps its original row. Spark reports progress just after committing, so a batch has no row if
    the application is killed between the commit and the report.
    """
    paths = [_folder(output)] if files.exists(spark, _folder(output)) else []
    return spark.read.json(paths, _PROGRESS_SCHEMA, pathGlobFilter="*.json")


def get_progress_totals(spark: SparkSession, output: str) -> dict[str, int]:
    """Return totals across all runs for received and accepted events and batches, and for skipped events."""
    totals = (
        read_progress(spark, output)
        .agg(*(F.sum(name).alias(name) for name in COUNTERS))
        .fillna(0)
    )
    return (
        totals.withColumn(
            "events_skipped", col("events_received") - col("events_accepted")
        )
        .first()
        .asDict()
    )


class _ProgressListener(StreamingQueryListener):
    """Records a query's progress. Listener events arrive in order, so all progress is written once ``has_ended`` is set."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._session = spark
        self._output = output
        self._run_id = None
        self.has_ended = Event()

    def onQueryStarted(self, event: Any) -> None:
        if event.name == self._output:
            self._run_id = event.runId

    def onQueryProgress(self, event: Any) -> None:
        progress = event.progress
        metrics = progress.observedMetrics.get(OBSERVATION_NAME)
        path = f"{_folder(self._output)}/{progress.batchId}.json"
        if (
            progress.runId == self._run_id
            and metrics
            and any(metrics)
            and not files.exists(self._session, path)
        ):
            row = {
                "batch_id": progress.batchId,
                "started_at": progress.timestamp,
                **metrics.asDict(),
            }
            files.publish_text(
                self._session,
                path,
                json.dumps(row | {"duration_ms": progress.batchDuration}),
            )
            _log.info("delivered to %s: %s", self._output, row)

    def onQueryTerminated(self, event: Any) -> None:
        if event.runId == self._run_id:
            self.has_ended.set()


def _folder(output: str) -> str:
    return f"{output}/_progress"
