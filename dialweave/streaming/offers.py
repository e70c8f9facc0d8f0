"""Deliver log files in small batches, with retries, to a destination that may temporarily reject any of them.

All batches from newly arrived files are sent together, and rejected batches are retried with increasing backoff.
Each attempt is committed atomically as one directory containing both the responses and the accepted events, so the
counters stay consistent with the delivered data wherever the job stops. The stream's offset advances only after
every batch has been accepted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    current_timestamp,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dialweave import files
from dialweave.settings import Offers, Pace
from dialweave.streaming.arrivals import Collector
from dialweave.streaming.delivery import start
from dialweave.streaming.folders import watch

# Takes batches (agent, file_name, batch_no, attempt, events, lines) and returns them with a boolean ``accepted`` column.
Destination = Callable[[DataFrame], DataFrame]

_BATCH_KEY = ["file_path", "batch_no"]
_ATTEMPT_SCHEMA = (
    "agent string, file_name string, file_path string, batch_no bigint, attempt int, offered_at timestamp, "
    "events bigint, accepted boolean, lines array<struct<line_no: bigint, body: binary>>"
)


class StillRefused(Exception):
    """Raised when a batch is still rejected after the maximum attempts per run. The next run retries it."""


def forward(
    spark: SparkSession,
    root: str,
    output: str,
    destination: Destination,
    pace: Pace = Pace(),
    settings: Offers = Offers(),
) -> Collector:
    """Send the lines of every new file under ``root`` to ``destination``, in order and in batches that never span files."""

    def start_query(lines: DataFrame, query_trigger: Pace) -> StreamingQuery:
        send_with_retries = _BatchSender(
            spark, output, destination, settings
        ).offer_until_accepted
        return start(
            spark,
            lines.writeStream.foreachBatch(send_with_retries),
            output,
            query_trigger,
        )

    return watch(spark, root, output, start_query, pace, numbered=True)


def pausable_destination(marker_dir: str) -> Destination:
    """Return a destination that rejects an agent's batches while ``marker_dir`` contains a file named after that agent."""

    def accept_unless_paused(batches: DataFrame) -> DataFrame:
        return batches.withColumn(
            "accepted",
            ~col("agent").isin(files.list_names(batches.sparkSession, marker_dir)),
        )

    return accept_unless_paused


def read_delivery_attempts(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per batch and attempt across all runs, with its result. Safe to call while the job is running."""
    return _read_attempts(spark, f"{output}/offers").drop("lines")


def read_delivery_counters(spark: SparkSession, output: str) -> DataFrame:
    """Return event and batch counts per agent, for all attempts (received) and for accepted attempts."""
    is_accepted = col("accepted")
    return (
        read_delivery_attempts(spark, output)
        .groupBy("agent")
        .agg(
            F.sum("events").alias("events_received"),
            F.sum(when(is_accepted, col("events")).otherwise(0)).alias(
                "events_accepted"
            ),
            F.count("*").alias("batches_received"),
            count_if(is_accepted).alias("batches_accepted"),
        )
    )


def read_accepted_events(spark: SparkSession, output: str) -> DataFrame:
    """Return exactly one row per delivered event, with its ``agent``, ``file_name``, ``line_no`` and ``body``."""
    return (
        _read_attempts(spark, f"{output}/offers")
        .filter("accepted")
        .select("agent", "file_name", inline("lines"))
    )


@dataclass(frozen=True)
class _BatchSender:
    spark: SparkSession
    output: str
    destination: Destination
    rules: Offers

    def offer_until_accepted(self, lines: DataFrame, micro_batch_id: int) -> None:
        """Send ``lines`` in batches, retrying until all are accepted.

        Attempts committed by an earlier run are skipped. Only the first attempt stores the lines of rejected batches.
        """

        def get_attempt_path(attempt: int) -> str:
            return f"{self.output}/offers/{micro_batch_id:010d}-{attempt:06d}"

        pending_batches = self._batches(lines)
        attempts_this_run = 0
        for attempt in count(1):
            if not files.exists(self.spark, get_attempt_path(attempt)):
                if attempts_this_run == self.rules.per_run > 0:
                    raise StillRefused(
                        f"batches for {self.output} were still refused at attempt {attempt - 1}"
                    )
                time.sleep(self.rules.wait_ms(attempt) / 1000)
                self._offer(
                    pending_batches.withColumn("attempt", lit(attempt)),
                    get_attempt_path(attempt),
                )
                attempts_this_run += 1
            rejected_keys = self._refused(get_attempt_path(attempt)).select(*_BATCH_KEY)
            if rejected_keys.isEmpty():
                return
            pending_batches = (
                self._refused(get_attempt_path(1))
                .join(rejected_keys, _BATCH_KEY, "left_semi")
                .drop("accepted")
            )

    def _batches(self, lines: DataFrame) -> DataFrame:
        batch_no = expr(f"(line_no - 1) div {self.rules.batch_events} + 1").alias(
            "batch_no"
        )
        return lines.groupBy("agent", "file_name", "file_path", batch_no).agg(
            F.count("*").alias("events"),
            sort_array(collect_list(struct("line_no", "body"))).alias("lines"),
        )

    def _offer(self, batches: DataFrame, attempt_path: str) -> None:
        responses = self.destination(batches).fillna({"accepted": False})
        lines = when(col("accepted") | (col("attempt") == 1), col("lines"))
        staging_path = f"{self.output}/_drafts/{uuid.uuid4().hex}"
        responses.withColumns(
            {"offered_at": current_timestamp(), "lines": lines}
        ).write.parquet(staging_path)
        files.move(self.spark, staging_path, attempt_path)

    def _refused(self, attempt_path: str) -> DataFrame:
        return _read_attempts(self.spark, attempt_path).filter(~col("accepted"))


def _read_attempts(spark: SparkSession, path: str) -> DataFrame:
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(_ATTEMPT_SCHEMA).parquet(*paths, recursiveFileLookup=True)
