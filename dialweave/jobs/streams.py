"""Streaming jobs that watch a directory.

They run until stopped or, if ``stream.until_idle`` is set, until all available input has been processed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dialweave.jobs.run import Run
from dialweave.settings import Pace
from dialweave.sources.key_lists import parse_watched_macs
from dialweave.sources.records import parse_calls, parse_puts, parse_visits
from dialweave.sources.text import stream_lines
from dialweave.streaming import folders, ledger, offers, registers, tail
from dialweave.streaming.arrivals import Collector
from dialweave.streaming.delivery import COUNTERS
from dialweave.streaming.progress import run_with_progress, get_progress_totals
from dialweave.streaming.rotation import DailyLogPolicy, RollingLogPolicy


def log_folder_ingest(run: Run, logs: str, output: str) -> None:
    """Ingest every line of the log files arriving in the agents' directories into a table."""
    _follow(run, output, partial(folders.ingest, run.spark, logs))


def live_log_tail(run: Run, logs: str, output: str) -> None:
    """Tail each agent's active log file and write new lines to a table without decoding them."""
    _follow_logs(run, logs, output, tail.tail, RollingLogPolicy(run.settings.logs))


def rolling_log_delivery(run: Run, logs: str, output: str) -> None:
    """Collect each agent's full log across rotations and restarts, decoding it with the agent's charset."""
    _follow_logs(run, logs, output, tail.collect, RollingLogPolicy(run.settings.logs))


def log_file_ledger(run: Run, logs: str, output: str) -> None:
    """Tail all daily and active log files, any of which may still be growing, and track every unread file."""
    _follow_logs(run, logs, output, tail.tail, DailyLogPolicy(run.settings.logs))


def delivery_retry_counters(run: Run, logs: str, output: str) -> None:
    """Deliver incoming log files in batches, retrying rejected batches and counting all delivery attempts.

    The destination rejects an agent's batches while the marker file ``<output>/paused/<agent>`` exists.
    """
    destination = offers.pausable_destination(f"{output}/paused")
    collector = offers.forward(
        run.spark, logs, output, destination, run.settings.stream, run.settings.offers
    )
    try:
        collector.awaitTermination()
    finally:
        collector.stop()
    totals_df = (
        offers.read_delivery_counters(run.spark, output)
        .groupBy()
        .sum(*COUNTERS)
        .fillna(0)
    )
    run.note(**dict(zip(COUNTERS, totals_df.first())))


def stream_dated_log_counters(run: Run, logs: str, output: str) -> None:
    """Maintain per-agent counters for log files with date-stamped names."""
    _watch_logs(run, logs, output, folders.count_dated_files)


def stream_log_decode(run: Run, logs: str, output: str) -> None:
    """Decode incoming log lines with each agent's charset, quarantining lines that contain invalid bytes."""
    _watch_logs(run, logs, output, folders.decode)


def stream_call_pair_counts(run: Run, calls: str, output: str) -> None:
    """Update pair counts from incoming call files, deduplicating redelivered records."""
    calls_df = parse_calls(
        stream_lines(run.spark, calls, run.settings.stream),
        run.settings.calls,
        ["record_id"],
    )
    _follow(run, output, partial(registers.count_call_pairs, calls_df))


def stream_host_daily_counts(run: Run, visits: str, output: str) -> None:
    """Maintain daily visit counts per host, updating earlier days when late data arrives."""
    _follow(
        run,
        output,
        partial(
            registers.count_daily_visits,
            _read_visit_stream(run, visits, "host", "visit_ts"),
        ),
    )


def stream_account_first_seen(run: Run, visits: str, output: str) -> None:
    """Track when each subscriber and chat account pair was first and last seen."""
    visits_df = _read_visit_stream(
        run, visits, "visit_id", "subscriber", "host", "referrer"
    )
    _follow(
        run,
        output,
        partial(registers.register_accounts, visits_df, rule=run.settings.accounts),
    )


def stream_mac_watch_alerts(
    run: Run, visits: str, watch_list: str, output: str
) -> None:
    """Emit one alert per subscriber, watchlisted MAC address and day."""
    visits_df = _read_visit_stream(run, visits, "visit_ts", "subscriber", "url")
    _follow(
        run,
        output,
        partial(
            registers.raise_mac_alerts,
            visits_df,
            parse_watched_macs(run.lines(watch_list)),
        ),
    )


def stream_keyed_upsert(run: Run, puts: str, output: str) -> None:
    """Upsert puts from incoming files into the keyed table."""
    puts_df = parse_puts(
        stream_lines(run.spark, puts, run.settings.stream), run.settings.puts
    )
    _follow(
        run, output, partial(registers.upsert_puts, puts_df, spread=run.settings.keys)
    )


def _read_visit_stream(run: Run, path: str, *required: str) -> DataFrame:
    return parse_visits(
        stream_lines(run.spark, path, run.settings.stream),
        run.settings.visits,
        required,
    )


def _watch_logs(
    run: Run, path: str, output: str, stream: Callable[..., StreamingQuery]
) -> None:
    def start_query(lines_df: DataFrame, pace: Pace) -> StreamingQuery:
        return stream(lines_df, output, pace, run.settings.logs)

    _follow(
        run,
        output,
        partial(
            folders.watch,
            run.spark,
            path,
            start_stream=start_query,
            logs=run.settings.logs,
        ),
    )


def _follow_logs(
    run: Run,
    path: str,
    output: str,
    deliver: Callable[..., StreamingQuery],
    kind: RollingLogPolicy,
) -> None:
    _follow(
        run,
        output,
        partial(tail.follow_logs, run.spark, path, deliver=deliver, kind=kind),
    )
    status_counts = dict(
        ledger.build_file_report(run.spark, output).groupBy("status").count().collect()
    )
    statuses = (ledger.DELIVERED, ledger.UNFINISHED, ledger.LOST, ledger.PASSED_OVER)
    run.note(**{f"files_{status}": status_counts.get(status, 0) for status in statuses})


def _follow(
    run: Run, output: str, stream: Callable[..., StreamingQuery | Collector]
) -> None:
    """Run ``stream`` with the output path and trigger settings, then report its counter totals across all runs."""
    run_with_progress(
        run.spark, output, partial(stream, output, pace=run.settings.stream)
    )
    run.note(**get_progress_totals(run.spark, output))
