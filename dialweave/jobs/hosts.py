"""Web host reporting jobs and the broadband log loader."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, when

from dialweave.jobs.run import Run
from dialweave.operators.ordering import sort_balanced
from dialweave.plans import hosts as plan
from dialweave.sinks.folders import write_table
from dialweave.sinks.merged_files import merge_new_files
from dialweave.sources.records import parse_broadband


def host_visit_counts(run: Run, visits: str, output: str) -> None:
    """Count visits per host."""
    run.write(plan.count_host_visits(run.visits(visits, "host")), output, ["host"])


def top_hosts(run: Run, visits: str, output: str) -> None:
    """List the most visited hosts in rank order."""
    run.write(
        plan.top_hosts(
            run.visits(visits, "host"), run.settings.reports.top_hosts
        ).orderBy("place"),
        output,
    )


def mac_leak_host_report(run: Run, visits: str, output: str) -> None:
    """List requests that leak a MAC address, grouped by host in descending order of leak count."""
    leaks_df = plan.find_mac_leaks(run.visits(visits, "host")).select(
        "host", "host_total", "detail"
    )
    run.write(sort_balanced(leaks_df, [desc("host_total"), "host"]), output)


def phone_leak_host_report(run: Run, broadband: str, output: str) -> None:
    """List URLs that leak a phone number, grouped by host in descending order of leak count."""
    lines_df = run.count(
        parse_broadband(run.lines(broadband), run.settings.broadband),
        broadband_lines=lit(True),
    )
    leaks_df = plan.find_phone_leaks(lines_df).select("host", "host_total", "url")
    run.write(sort_balanced(leaks_df, [desc("host_total"), "host"]), output)


def host_exposure_report(run: Run, visits: str, broadband: str, output: str) -> None:
    """Rank mobile and broadband hosts by request count, and report how many requests leak a phone number."""
    run.write(
        plan.rank_host_exposure(
            run.visits(visits, "url"), run.broadband(broadband)
        ).orderBy("place"),
        output,
    )


def approx_host_audience(run: Run, visits: str, output: str) -> None:
    """Merge new visits into the monthly sketches (summaries/) and estimate each host's audience (audiences/).

    Previously merged files are skipped, so the job can run incrementally on the same directory every month.
    """

    def build_summaries(only_files: Column) -> DataFrame:
        return plan.build_audience_summaries(
            run.visits(visits, "subscriber", "host", only_files=only_files)
        )

    table = plan.open_summary_table(run.spark, f"{output}/summaries")
    run.note(
        new_files=merge_new_files(table, visits, build_summaries, one_per_key=True)
    )
    run.write(plan.estimate_audiences(table.read()), f"{output}/audiences", ["host"])


def broadband_line_load(run: Run, broadband: str, output: str) -> None:
    """Parse broadband logs into a typed table divided by folder (accepted=true/).

    The same pass quarantines short lines, with their text and file path, under accepted=false/.
    """
    lines_df = parse_broadband(run.lines(broadband), run.settings.broadband)
    is_incomplete = ~col("complete")
    observed_df = run.count(
        lines_df, accepted_lines=~is_incomplete, rejected_lines=is_incomplete
    )
    quarantine_cols = [
        when(is_incomplete, col(name)).alias(name) for name in ("file_path", "line")
    ]
    write_table(
        plan.to_typed_broadband(observed_df, *quarantine_cols).drop("line_id"),
        output,
        ["accepted", "folder"],
    )
