"""The context passed to every job: Spark session, settings, readers that count skipped records, and writers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from dialweave.plans.calls import PeriodSplit
from dialweave.settings import Settings
from dialweave.sinks.folders import write_text
from dialweave.sources.archives import parse_lists, parse_pairs
from dialweave.sources.code_lists import order_by_file_precedence, parse_codes
from dialweave.sources.records import (
    folder_month,
    list_months,
    parse_broadband,
    parse_calls,
    parse_customers,
    parse_puts,
    parse_visits,
)
from dialweave.sources.subjects import parse_subjects
from dialweave.sources.text import with_line_numbers, read_lines


class Run:
    """Execution context for a single job run.

    Each reader takes a file, directory tree or glob and parses it using the run's settings. Readers of delimited
    records skip lines with too few fields. Counts of read and skipped lines are available from ``report``.
    """

    def __init__(self, spark: SparkSession, settings: Settings = Settings()) -> None:
        self.spark = spark
        self.settings = settings
        self._figures: dict[str, Any] = {}
        self._tallies: list[tuple[Observation, DataFrame]] = []

    def note(self, **metrics: Any) -> None:
        """Add metrics to the run's report."""
        self._figures.update(metrics)

    def count(self, rows: DataFrame, **conditions: Column) -> DataFrame:
        """Return ``rows`` with an observation that counts the matches for each condition during the first action."""
        observation = Observation()
        count_exprs = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._tallies.append((observation, rows.agg(*count_exprs)))
        return rows.observe(observation, *count_exprs)

    def uncounted(self) -> Run:
        """Return a run whose counts are not reported.

        Use it for input that may never be read, since its observations would never complete.
        """
        return Run(self.spark, self.settings)

    def report(self) -> dict[str, Any]:
        """Return all observed counts and recorded metrics. Call this after the job finishes."""
        metrics = {}
        for observation, fallback_df in self._tallies:
            try:
                metrics.update(observation.get)
            except Py4JJavaError:
                # Spark prunes empty stages from the plan along with their observed metrics, so recompute them.
                metrics.update(fallback_df.first().asDict())
        return metrics | self._figures

    def lines(
        self, path: str, with_numbers: bool = False, only_files: Column | None = None
    ) -> DataFrame:
        lines_df = read_lines(self.spark, path, only_files=only_files)
        return with_line_numbers(lines_df) if with_numbers else lines_df

    def call_records(
        self, path: str, only_files: Column | None = None, kind: str = "call"
    ) -> DataFrame:
        lines_df = self.lines(path, only_files=only_files)
        return self.complete(parse_calls(lines_df, self.settings.calls), kind)

    def call_periods(self, path: str) -> PeriodSplit:
        """Split call records into history and the latest month by folder name, so each reads only its own files."""
        latest_month = max(list_months(self.spark, path), default=None)
        history_df = self.call_records(
            path, folder_month() < latest_month, "history_call"
        )
        return PeriodSplit(
            history_df,
            self.call_records(path, folder_month() == latest_month, "recent_call"),
        )

    def visits(
        self, path: str, *required: str, only_files: Column | None = None
    ) -> DataFrame:
        lines_df = self.lines(path, only_files=only_files)
        return self.complete(
            parse_visits(lines_df, self.settings.visits, required), "visit"
        )

    def broadband(self, path: str) -> DataFrame:
        return self.complete(
            parse_broadband(self.lines(path), self.settings.broadband), "broadband"
        )

    def customers(
        self, path: str, with_numbers: bool = False, only_files: Column | None = None
    ) -> DataFrame:
        lines_df = self.lines(path, with_numbers, only_files)
        return self.complete(
            parse_customers(lines_df, self.settings.customers), "customer"
        )

    def puts(self, path: str, only_files: Column | None = None) -> DataFrame:
        lines_df = self.lines(path, only_files=only_files)
        return self.complete(parse_puts(lines_df, self.settings.puts), "put")

    def pairs(
        self, path: str, required_count_col: str | None = None, summed: bool = False
    ) -> DataFrame:
        """Read pair lines, reporting those whose ``required_count_col`` (by default, any count) cannot be parsed."""
        is_invalid = (
            col(required_count_col).isNull() if required_count_col else ~col("valid")
        )
        pairs_df = parse_pairs(self.lines(path), summed)
        return self.count(
            pairs_df,
            pair_lines=lit(True),
            bad_pair_lines=is_invalid,
            oversized_pair_lines=col("oversized"),
        )

    def lists(self, path: str, with_numbers: bool = False) -> DataFrame:
        return self.count(
            parse_lists(self.lines(path, with_numbers)), list_lines=lit(True)
        )

    def requests(self, path: str, with_numbers: bool = False) -> DataFrame:
        requests_df = parse_subjects(
            self.lines(path, with_numbers), self.settings.subjects
        )
        return self.count(
            requests_df, subject_lines=lit(True), broken_subject_lines=col("broken")
        )

    def codes(self, path: str) -> DataFrame:
        codes_df = parse_codes(
            order_by_file_precedence(self.lines(path), self.settings.codes),
            self.settings.codes,
        )
        return self.count(
            codes_df, code_lines=lit(True), unusable_code_lines=col("code").isNull()
        )

    def write(
        self,
        rows: DataFrame,
        path: str,
        key: Sequence[str] = (),
        only_folders: Sequence[int | str] | None = None,
    ) -> None:
        """Overwrite ``path`` with tab-separated text, partitioned by ``key`` into the configured number of files."""
        write_text(rows, path, key, self.settings.output.files, only_folders)

    def pass_on(self, rows: DataFrame, path: str, key: Sequence[str] = ()) -> None:
        """Like ``write``, but for pair and list fields, which need no escaping and must be written verbatim."""
        write_text(rows, path, key, self.settings.output.files, verbatim=True)

    def complete(self, records_df: DataFrame, kind: str) -> DataFrame:
        """Filter out records with too few fields, tracking the total and incomplete counts."""
        conditions = {
            f"{kind}_lines": lit(True),
            f"short_{kind}_lines": ~col("complete"),
        }
        return self.count(records_df, **conditions).filter("complete")
