"""Helpers for starting streaming queries and collecting their delivery metrics.

Each stream's checkpoint is stored inside its output directory, so that the offsets and the corresponding data are
retained, moved and deleted together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dialweave.session import session_defaults
from dialweave.settings import Pace
from dialweave.sinks.bucketed_table import BucketedTable
from dialweave.sinks.stored_table import MergeOnReadTable

OBSERVATION_NAME = "delivery"
COUNTERS = (
    "events_received",
    "events_accepted",
    "batches_received",
    "batches_accepted",
)

# Duplicates can arrive at any time, so deduplication state never expires. Use RocksDB to keep it on disk, off the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def observe_delivery_metrics(
    events: DataFrame, is_accepted: Column, is_batch_start: Column | None = None
) -> DataFrame:
    """Attach the progress table's observed metrics to ``events`` without changing its rows.

    By default, each micro-batch counts as one batch, which is accepted if any of its events is. If a micro-batch holds
    several logical batches, pass ``is_batch_start`` to flag the first event of each; these all count as accepted.
    """
    metrics = [count("*"), count_if(is_accepted)]
    if is_batch_start is None:
        metrics += [(metric > 0).cast("bigint") for metric in metrics]
    else:
        metrics += [count_if(is_batch_start)] * 2
    return events.observe(
        OBSERVATION_NAME,
        *(metric.alias(name) for metric, name in zip(metrics, COUNTERS)),
    )


def filter_accepted(events: DataFrame, is_accepted: Column) -> DataFrame:
    """Return the accepted events and count the rest as skipped."""
    return observe_delivery_metrics(events, is_accepted).filter(is_accepted)


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, pace: Pace
) -> StreamingQuery:
    """Start ``writer`` as a query named ``output``. Spark commits a micro-batch only after it has been written."""
    writer = writer.trigger(
        processingTime=f"{0 if pace.until_idle else pace.poll_ms} milliseconds"
    )
    with session_defaults(spark, _ROCKSDB_STATE_CONF):
        query = (
            writer.queryName(output)
            .option("checkpointLocation", f"{output}/_checkpoint")
            .start()
        )
    if pace.until_idle:
        Thread(target=_stop_when_idle, args=[query], daemon=True).start()
    return query


def _stop_when_idle(query: StreamingQuery) -> None:
    """Stop ``query`` once all available data is processed. Failures are raised to callers of ``awaitTermination``."""
    with suppress(StreamingQueryException):
        query.processAllAvailable()
    query.stop()


def start_append_stream(
    events: DataFrame, output: str, pace: Pace, divided_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append every event exactly once to the Parquet table ``output``, optionally partitioned by ``divided_by``."""
    writer = events.writeStream.format("parquet").option("path", output)
    return start(
        events.sparkSession,
        writer.partitionBy(*divided_by) if divided_by else writer,
        output,
        pace,
    )


def start_merge_stream(
    changes: DataFrame,
    table: MergeOnReadTable | BucketedTable,
    pace: Pace,
    prepare_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Merge every micro-batch of ``changes`` exactly once into ``table``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(prepare_batch(batch_df), "stream", batch_id):
            # A replayed batch is already in the table, but it must still be evaluated for Spark to rebuild its state.
            batch_df.write.format("noop").mode("append").save()

    table.create(like=changes)
    writer = changes.writeStream.outputMode("update").foreachBatch(merge_batch)
    return start(changes.sparkSession, writer, table.path, pace)
