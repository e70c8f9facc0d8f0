"""Jobs that process a subject request list against the contact list archive and call records."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dialweave import files
from dialweave.functions.text import folder_of
from dialweave.jobs.run import Run
from dialweave.plans import erasure, export, labels, similarity
from dialweave.plans import subjects as plan
from dialweave.scratch import checkpoint, checkpoint_with_metrics
from dialweave.sinks.folders import FOLDER_COLUMN, write_table
from dialweave.sources.weights import read_weights


def subject_list_load(run: Run, subjects: str, output: str) -> None:
    """Validate a request list, writing accepted lines to subjects/ and malformed or incomplete ones to quarantine/."""
    status = col("status")
    status_conditions = {
        f"{name}_subject_lines": status == name
        for name in ("kept", "replaced", "incomplete")
    }
    requests_df = checkpoint(
        run.count(
            plan.classify_requests(run.requests(subjects, with_numbers=True)),
            **status_conditions,
        )
    )
    write_table(
        requests_df.filter(status == "kept").select(
            "line_id", "tel", "caseid", "guid", "sfz"
        ),
        f"{output}/subjects",
    )
    rejected_df = requests_df.filter(status.isin("broken", "incomplete"))
    write_table(
        rejected_df.select("line_id", "file_path", "line", "status"),
        f"{output}/quarantine",
    )


def subject_list_history(run: Run, lists: str, subjects: str, output: str) -> None:
    """Extract all archived contact lists for the requested subjects."""
    run.pass_on(
        plan.get_stored_lists(run.lists(lists), run.requests(subjects)).select(
            "subject", "peer_list"
        ),
        output,
    )


def subject_earliest_list(run: Run, lists: str, subjects: str, output: str) -> None:
    """Write each subject's contact list from the earliest period folder that has one, with the period number."""
    earliest_df = plan.get_earliest_lists(run.lists(lists), run.requests(subjects))
    run.pass_on(
        earliest_df.select("subject", "peer_list", "period_no"), output, ["subject"]
    )


def subject_contact_degrees(run: Run, lists: str, subjects: str, output: str) -> None:
    """List each subject's contacts with their degrees (the number of contacts each one has)."""
    degrees_df = plan.compute_contact_degrees(
        run.lists(lists), run.requests(subjects), run.settings.lists.size_limit
    )
    run.pass_on(degrees_df.select("subject", "contact_degrees"), output, ["subject"])


def subject_second_degree_lists(
    run: Run, lists: str, subjects: str, output: str
) -> None:
    """Combine the archived lists of each subject's contacts into one second-degree contact list."""
    second_degree_df = plan.build_second_degree_lists(
        run.lists(lists), run.requests(subjects), run.settings.lists.size_limit
    )
    run.pass_on(
        second_degree_df.select("subject", "second_degree"), output, ["subject"]
    )


def similar_numbers_from_lists(
    run: Run, lists: str, subjects: str, weights: str, output: str
) -> None:
    """Write one line per subject with its most similar second-degree contacts, scored from archived lists."""
    rankings_df = similarity.find_similar_from_lists(
        run.lists(lists),
        run.requests(subjects),
        read_weights(run.spark, weights),
        run.settings.lists.size_limit,
        run.settings.reports,
    )
    run.pass_on(rankings_df, output, ["subject"])


def similar_subjects(
    run: Run, calls: str, subjects: str, weights: str, output: str
) -> None:
    """Write one label for each of a subject's most similar second-degree contacts, scored from raw call records."""
    top_matches_df = similarity.find_similar_from_calls(
        run.call_periods(calls),
        run.requests(subjects),
        read_weights(run.spark, weights),
        run.settings.lists.size_limit,
        run.settings.reports,
    )
    run.write(
        labels.build_caller_labels(top_matches_df).select("label", "number"),
        output,
        ["label", "number"],
    )


def subject_archive_erasure(
    run: Run, pairs: str, lists: str, subjects: str, output: str
) -> None:
    """Copy both archives to pairs/ and lists/ without the listed numbers, preserving folder layout and line order."""
    numbers_df = erasure.get_numbers_to_erase(run.requests(subjects))
    archives = [
        ("pair", pairs, erasure.cleaned_pair_lines),
        ("list", lists, erasure.cleaned_list_lines),
    ]
    for kind, path, erase_numbers in archives:
        lines_df = run.lines(path, with_numbers=True)
        retained_df, metrics = checkpoint_with_metrics(
            erase_numbers(lines_df, numbers_df),
            lines=count("*"),
            cut=F.sum("entries_cut"),
        )
        sorted_df = retained_df.withColumn(
            FOLDER_COLUMN, folder_of(col("file_path"))
        ).orderBy(FOLDER_COLUMN, "line_id")
        run.pass_on(sorted_df.select(FOLDER_COLUMN, "line"), f"{output}/{kind}s")
        run.note(
            **{f"erased_{kind}_lines": lines_df.count() - metrics["lines"]},
            entries_cut=metrics["cut"] or 0,
        )


def case_label_export(
    run: Run,
    subjects: str,
    customers: str,
    visits: str,
    calls: str,
    weights: str,
    output: str,
) -> None:
    """Run all three label jobs for one request list and write the combined labels to labels/.

    Completed stages are cached in stages/ and reused as long as the input files and settings are unchanged.
    """
    spark = run.spark
    settings = run.settings
    uncounted_run = run.uncounted()
    inputs = export.CaseInputs(
        requests=checkpoint(run.requests(subjects)),
        customers=uncounted_run.customers(customers),
        visits=uncounted_run.visits(visits, "subscriber", "host", "referrer"),
        calls=uncounted_run.call_periods(calls),
        weights=read_weights(spark, weights),
    )
    fingerprints = [
        files.fingerprint(spark, path)
        for path in (subjects, customers, visits, calls, weights)
    ]
    staging_dir = f"{output}/stages/{hashlib.sha256(repr((fingerprints, settings)).encode()).hexdigest()[:16]}"
    run.note(
        reused_stages=[
            name
            for name in export.STAGES
            if files.is_write_complete(spark, f"{staging_dir}/{name}")
        ]
    )
    run.note(
        labels=export.export_labels(
            inputs, staging_dir, f"{output}/labels", settings
        ).count()
    )
