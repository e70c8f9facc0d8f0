"""Streaming ingestion of new lines from a directory tree, read as raw bytes regardless of file name.

Spark's built-in file source skips some file names and never rereads a file, so it does not watch the tree directly.
Each batch has three steps, and a restart resumes after the last completed one:

1. Compare the file listing with the ledger and write the changes to the notification log.
2. The stream consumes the notifications and delivers those lines exactly once.
3. Commit the new offsets to the ledger.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from itertools import count
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialweave import files
from dialweave.settings import Pace
from dialweave.streaming.ledger import (
    LedgerChange,
    ledger_table,
    listed_files,
    record,
    count_recorded_batches,
)
from dialweave.streaming.notices import NotificationLog

# Plans one batch of changes from the root path, its file listing, the ledger and a maximum file count.
ChangePlanner = Callable[[str, DataFrame, DataFrame, int], list[LedgerChange]]
# Starts a streaming query over the lines with the given trigger settings.
QueryStarter = Callable[[DataFrame, Pace], StreamingQuery]

_log = logging.getLogger(__name__)


class Collector:
    """A streaming query that writes to ``output``, plus its polling thread. Both are awaited and stopped together."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        output: str,
        plan: ChangePlanner,
        start: QueryStarter,
        pace: Pace,
        numbered: bool,
    ) -> None:
        self._spark = spark
        self._root = files.qualify_path(spark, root)
        self._plan = plan
        self._pace = pace
        self._ledger = ledger_table(spark, output)
        self._entries = self._ledger.read()
        self._notices = NotificationLog(
            spark, self._root, f"{output}/_checkpoint/notices", numbered
        )
        self._stopping, self._error = Event(), None
        # Only the polling thread knows when all input is consumed, so the query must not stop on its own.
        query_trigger = (
            replace(pace, poll_ms=0, until_idle=False) if pace.until_idle else pace
        )
        self.query = start(self._notices.lines(pace.fail_on_loss), query_trigger)
        self._feeder = Thread(target=self._run, daemon=True)
        self._feeder.start()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for the collector to stop and return whether it did. Re-raise any query or polling thread error."""
        self._feeder.join(timeout)
        if not self._feeder.is_alive() and (
            error := self.query.exception() or self._error
        ):
            raise error
        return not self._feeder.is_alive()

    def stop(self) -> None:
        self._stopping.set()
        self.query.stop()
        self._feeder.join()

    def _run(self) -> None:
        try:
            self._feed()
        except Exception as error:
            self._error = error
        finally:
            self.query.stop()

    def _feed(self) -> None:
        batch_id = count_recorded_batches(self._ledger)
        if uncommitted_changes := self._notices.announced(batch_id):
            self._settle(uncommitted_changes, batch_id)
            batch_id += 1
        while self.query.isActive:
            if changes := self._announce_next(batch_id):
                self._settle(changes, batch_id)
                batch_id += 1
            has_backlog = len(changes) >= self._pace.files_per_batch or any(
                change.after.due for change in changes
            )
            if not has_backlog and (self._pace.until_idle or self._pause()):
                return

    def _announce_next(self, batch_id: int) -> list[LedgerChange]:
        """Return the batch's changes, polling with bounded retries to tolerate brief file share outages."""
        for attempt in count(1):
            try:
                return self._notices.announced(batch_id) or self._look(batch_id)
            except Exception:
                if attempt >= self._pace.failed_looks:
                    raise
                _log.exception("could not look for new lines in %s", self._root)
                if self._pause():
                    return []

    def _look(self, batch_id: int) -> list[LedgerChange]:
        listing_df = listed_files(self._spark, self._root)
        changes = self._plan(
            self._root, listing_df, self._entries, self._pace.files_per_batch
        )
        return changes and self._notices.announce(batch_id, changes)

    def _settle(self, changes: list[LedgerChange], batch_id: int) -> None:
        self.query.processAllAvailable()
        if self.query.isActive:
            record(
                self._ledger, self._notices.as_delivered(batch_id, changes), batch_id
            )
            self._entries = self._ledger.read()

    def _pause(self) -> bool:
        """Wait up to one poll interval and return whether a stop was requested."""
        return self._stopping.wait(self._pace.poll_ms / 1000)
