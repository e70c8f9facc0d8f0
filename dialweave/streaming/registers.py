"""Tables that are updated incrementally from streams of calls, visits or writes.

Each micro-batch is aggregated into sums, minima and maxima and merged into the table, so late data is always counted
and no watermark is needed. Streaming state is used only where re-sent rows must be deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from dialweave.operators.pairs import symmetrize_pair_counts, canonicalize_pairs
from dialweave.plans import accounts, calls, devices, keyed
from dialweave.scratch import checkpoint
from dialweave.settings import AccountRule, KeySpread, Pace
from dialweave.sinks.stored_table import MergeOnReadTable
from dialweave.streaming.delivery import filter_accepted, start_merge_stream


def _pair_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the call pair table, which stores each pair once with the smaller number first."""

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        return df.groupBy("low", "high").agg(
            F.sum("calls").alias("calls"), F.max("last_call").alias("last_call")
        )

    return MergeOnReadTable(spark, path, aggregate_pairs)


def read_pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return the current ``calls`` and ``last_call`` per ``number`` and ``peer``."""
    return symmetrize_pair_counts(
        _pair_table(spark, path).read(), "number", "peer", "calls"
    )


def count_call_pairs(
    records: DataFrame, path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Update the table behind ``read_pair_counts``. Calls are deduplicated by id, caller and callee, so an id is required."""
    mobile_calls = calls.filter_mobile_calls(
        filter_accepted(records, col("record_id").isNotNull() & calls.is_mobile_call())
    )
    deduplicated_df = deduplicate_events(
        mobile_calls,
        ["record_id", "caller", "callee"],
        F.max("start_ts").alias("last_call"),
    )
    changes = canonicalize_pairs(deduplicated_df, "caller", "callee").select(
        "low", "high", _one_if_new("calls"), "last_call"
    )
    return start_merge_stream(changes, _pair_table(records.sparkSession, path), pace)


def daily_count_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of ``visits`` per ``visit_day`` and ``host``."""

    def sum_visits(df: DataFrame) -> DataFrame:
        return df.groupBy("visit_day", "host").agg(F.sum("visits").alias("visits"))

    return MergeOnReadTable(spark, path, sum_visits)


def count_daily_visits(
    visits: DataFrame, path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Incrementally update ``daily_count_table``. Visits with a null host or timestamp are counted as skipped."""
    valid_visits = filter_accepted(
        visits, col("host").isNotNull() & col("visit_ts").isNotNull()
    )
    changes = valid_visits.select(
        _visit_day(), "host", lit(1).cast("bigint").alias("visits")
    )
    return start_merge_stream(
        changes, daily_count_table(visits.sparkSession, path), pace
    )


def account_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of ``visits``, ``first_seen`` and ``last_seen`` per ``subscriber`` and ``account``."""

    def aggregate_accounts(df: DataFrame) -> DataFrame:
        return df.groupBy("subscriber", "account").agg(
            F.sum("visits").alias("visits"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    return MergeOnReadTable(spark, path, aggregate_accounts)


def register_accounts(
    visits: DataFrame, path: str, pace: Pace = Pace(), rule: AccountRule = AccountRule()
) -> StreamingQuery:
    """Incrementally update ``account_table``. Account visits are deduplicated by visit id, so an id is required."""
    account_visits = accounts.extract_mobile_accounts(
        filter_accepted(visits, col("visit_id").isNotNull()), rule
    )
    timestamp_aggregates = F.min("visit_ts").alias("first_seen"), F.max(
        "visit_ts"
    ).alias("last_seen")
    deduplicated_df = deduplicate_events(
        account_visits, ["subscriber", "account", "visit_id"], *timestamp_aggregates
    )
    changes = deduplicated_df.select(
        "subscriber", "account", _one_if_new("visits"), "first_seen", "last_seen"
    )
    return start_merge_stream(changes, account_table(visits.sparkSession, path), pace)


def upsert_puts(
    puts: DataFrame, path: str, pace: Pace = Pace(), spread: KeySpread = KeySpread()
) -> StreamingQuery:
    """Upsert ``puts`` into the keyed table, so that lookups return each key's latest value after every micro-batch."""
    valid_puts = filter_accepted(
        puts,
        col("put_id").isNotNull()
        & col("row_key").isNotNull()
        & col("written_at").isNotNull(),
    )
    table = keyed.open_keyed_table(puts.sparkSession, path, spread)

    def checkpoint_if_needed(batch_df: DataFrame) -> DataFrame:
        """Checkpoint until the table has split keys: computing them takes several passes, which would inflate the metrics."""
        return checkpoint(batch_df) if table.split_keys() is None else batch_df

    return start_merge_stream(
        keyed.to_versions(valid_puts), table, pace, checkpoint_if_needed
    )


def alert_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of alerts (``visit_day``, ``subscriber``, ``mac``). Rows are unique, so no aggregation is needed."""
    return MergeOnReadTable(spark, path, lambda alerts: alerts)


def raise_mac_alerts(
    visits: DataFrame, watch_list: DataFrame, path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append one row per subscriber, watched MAC address and day to ``alert_table``, in the batch where it first appears."""
    valid_visits = filter_accepted(
        visits, col("subscriber").isNotNull() & col("visit_ts").isNotNull()
    )
    watched_visits = devices.filter_watched_visits(
        valid_visits, watch_list, _visit_day()
    )
    alerts = (
        deduplicate_events(watched_visits, watched_visits.columns)
        .filter("is_new")
        .drop("is_new")
    )
    return start_merge_stream(alerts, alert_table(visits.sparkSession, path), pace)


def deduplicate_events(
    events: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit one row per key in each micro-batch, with ``aggregates`` over all its occurrences so far.

    ``is_new`` is true if all occurrences share one batch timestamp, which Spark preserves on replay. Unlike streaming
    ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so heavily repeated keys cause no skew.
    """
    grouped = events.withColumn("_batch_time", current_timestamp()).groupBy(
        *key_columns
    )
    return grouped.agg(
        *aggregates, (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    )


def _one_if_new(name: str) -> Column:
    return col("is_new").cast("bigint").alias(name)


def _visit_day() -> Column:
    return col("visit_ts").cast("date").alias("visit_day")
