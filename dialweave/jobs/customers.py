"""Jobs that process customer records and code lists."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from dialweave.jobs.run import Run
from dialweave.plans import customers as plan
from dialweave.scratch import checkpoint
from dialweave.sinks.folders import write_table
from dialweave.sources.code_lists import get_area_codes, build_code_table
from dialweave.sources.named import parse_named_records
from dialweave.sources.records import parse_customers
from dialweave.sources.text import with_line_numbers, read_lines


def crm_subject_numbers(run: Run, customers: str, subjects: str, output: str) -> None:
    """List each subject's active phone numbers, matched by ID number."""
    run.write(
        plan.get_active_numbers(run.customers(customers), run.requests(subjects)),
        output,
        ["guid", "number"],
    )


def crm_first_five_numbers(
    run: Run, customers: str, subjects: str, output: str
) -> None:
    """Write matches partitioned by source (matches/) and combine them into numbered labels (labels/)."""
    matched_df = plan.match_requests(
        run.customers(customers), run.requests(subjects)
    ).distinct()
    write_table(matched_df, f"{output}/matches", ["source"])
    all_matches_df = run.spark.read.schema(matched_df.schema).parquet(
        f"{output}/matches"
    )
    first_numbers_df = plan.select_first_numbers(
        all_matches_df, run.settings.reports.customer_numbers
    )
    counted_df = run.count(
        first_numbers_df, subjects=col("label_no") == 1, numbers=lit(True)
    )
    run.write(counted_df.select("label", "number"), f"{output}/labels", ["label"])


def named_field_counts(run: Run, records: str, output: str) -> None:
    """Count TSV records grouped by one field, using the schema configured for each file name."""
    file_settings = run.settings.named_files
    parsed_df = parse_named_records(
        read_lines(run.spark, records, file_settings.record_delimiter), file_settings
    )
    counted_df = run.count(
        parsed_df,
        lines=lit(True),
        short_lines=~col("complete"),
        long_lines=col("too_long"),
    )
    run.write(
        plan.count_records_by_field(counted_df, file_settings.count_by),
        output,
        [file_settings.count_by],
    )


def crm_pseudonymize(run: Run, customers: str, output: str) -> None:
    """Write a table of salted hashes of the configured customer fields, with no plaintext values."""
    customers_df = parse_customers(run.lines(customers), run.settings.customers)
    # Hash first: line numbering materializes its rows in the shared scratch directory, which would expose plaintext.
    hashed_df = with_line_numbers(
        plan.pseudonymize_customers(customers_df, run.settings.pseudonyms)
    )
    write_table(run.complete(hashed_df, "customer").drop("complete"), output)


def identity_key_validation(run: Run, customers: str, codes: str, output: str) -> None:
    """Validate each record's ID number, writing all statuses (statuses/) and the invalid records (quarantine/)."""
    is_invalid = col("status") != plan.VALID
    validated_df = plan.validate_customers(
        run.customers(customers, with_numbers=True), get_area_codes(run.codes(codes))
    )
    statuses_df = checkpoint(
        run.count(
            validated_df.select(
                "line_id", "file_path", "line", "expected_check", "status"
            ),
            invalid_keys=is_invalid,
        )
    )
    write_table(statuses_df.drop("line"), f"{output}/statuses")
    write_table(statuses_df.filter(is_invalid), f"{output}/quarantine", ["status"])


def code_list_load(run: Run, codes: str, output: str) -> None:
    """Load area codes and number segments into one cleaned table, partitioned by kind."""
    write_table(build_code_table(run.codes(codes)), output, ["kind"])


def code_list_coverage(run: Run, codes: str, customers: str, output: str) -> None:
    """Reconcile the code lists with the customer records (coverage/) and report missing codes (unlisted/)."""
    is_unlisted = ~col("listed")
    is_unused = col("used_by") == 0
    coverage_df = checkpoint(
        plan.compute_code_coverage(run.codes(codes), run.customers(customers))
    )
    run.write(
        run.count(coverage_df, unlisted_codes=is_unlisted, unused_codes=is_unused),
        f"{output}/coverage",
        ["code"],
    )
    run.write(
        coverage_df.filter(is_unlisted).drop("listed"), f"{output}/unlisted", ["code"]
    )
