"""Jobs that process call records partitioned by month into ``yyyyMM`` folders."""

from __future__ import annotations

from pyspark.sql.functions import col, isnull, lit

from dialweave.jobs.run import Run
from dialweave.plans import archives
from dialweave.plans import calls as plan
from dialweave.plans.call_archive import call_archive, upsert_records
from dialweave.scratch import checkpoint
from dialweave.sinks.folders import FOLDER_COLUMN, write_table
from dialweave.sources.records import folder_month, list_months, parse_calls


def call_pair_counts(run: Run, calls: str, output: str) -> None:
    """Count calls per pair of phone numbers, and write them as pair records partitioned by month.

    Partitions for months absent from the input are left unchanged. The others are overwritten in one all-or-nothing
    operation, including months that no longer have any calls.
    """
    counts_df = plan.count_monthly_pair_calls(
        run.call_records(calls)
    ).withColumnRenamed("folder_month", FOLDER_COLUMN)
    run.write(
        counts_df,
        output,
        ["number", "peer"],
        only_folders=list_months(run.spark, calls),
    )


def contact_graph_build(run: Run, calls: str, output: str) -> None:
    """Build the merged pair table (pairs/) and each number's ranked contact lists (by_calls/ and by_months/)."""
    calls_df = run.count(
        run.call_records(calls), calls_without_mobile_numbers=~plan.is_mobile_call()
    )
    pairs_df = checkpoint(
        plan.count_total_pair_calls(calls_df, list_months(run.spark, calls))
    )
    run.write(pairs_df, f"{output}/pairs", ["number", "peer"])
    lists_df = checkpoint(plan.rank_contacts(pairs_df, run.settings.lists.size_limit))
    for ranking in ("by_calls", "by_months"):
        run.write(lists_df.select("number", ranking), f"{output}/{ranking}", ["number"])


def contact_graph_monthly_update(
    run: Run, archive: str, calls: str, output: str
) -> None:
    """Incrementally update the stored pair table: load the archived pairs first, then each new month once.

    Archive records with a count longer than nine digits are skipped and reported as oversized.
    """
    uncounted_run = run.uncounted()
    table = archives.open_pair_table(run.spark, output)
    calls_by_month = {
        month: uncounted_run.call_records(calls, folder_month() == month)
        for month in list_months(run.spark, calls)
    }
    archive_df = (
        uncounted_run if archives.ARCHIVE_LOAD_ID in table.loads() else run
    ).pairs(archive)
    merged_loads = archives.update_pair_table(table, archive_df, calls_by_month)
    run.note(merged_now=merged_loads, merged_in_all=list(table.loads()))


def call_archive_restatement(
    run: Run, calls: str, output: str, reapply: bool = False
) -> None:
    """Upsert each new monthly folder into the call archive, rewriting only the partitions with changed records."""
    archive = call_archive(run.spark, output)
    applied_loads = {} if reapply else archive.loads()
    rewritten_months = {}
    for month in list_months(run.spark, calls):
        if str(month) not in applied_loads:
            calls_df = parse_calls(
                run.lines(calls, only_files=folder_month() == month), run.settings.calls
            )
            count_conditions = {
                f"lines_{month}": lit(True),
                f"lines_without_id_{month}": isnull("record_id"),
            }
            rewritten_months[month] = upsert_records(
                archive, run.count(calls_df, **count_conditions), month
            )
    run.note(rewritten_months=rewritten_months, unused_folders=archive.unused_folders())


def call_reject_audit(run: Run, calls: str, output: str) -> None:
    """Report rejection reasons per month (audit/) and write the rejected records with their reason (quarantine/)."""
    calls_df = parse_calls(run.lines(calls), run.settings.calls)
    run.write(
        plan.audit_rejected_records(calls_df).orderBy("folder_month", "outcome"),
        f"{output}/audit",
    )
    is_rejected = col("outcome") != plan.KEPT
    outcomes_df = run.count(
        plan.with_outcome(calls_df), call_lines=lit(True), quarantined_lines=is_rejected
    )
    write_table(
        outcomes_df.filter(is_rejected).drop("complete"),
        f"{output}/quarantine",
        ["outcome"],
    )


def pseudonymized_graph_export(run: Run, calls: str, output: str) -> None:
    """Export the call graph as a table with phone numbers replaced by salted hashes."""
    salt = run.settings.pseudonyms.required_salt()
    write_table(
        plan.build_pseudonymized_graph(
            run.call_records(calls), list_months(run.spark, calls), salt
        ),
        output,
    )
