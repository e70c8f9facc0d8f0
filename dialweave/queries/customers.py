"""Queries over ``crm_lines`` and ``code_lines``.

The matching jobs in ``dialweave.jobs.customers`` run the same plans on configured input files and write to output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialweave.plans import customers as plan
from dialweave.queries.salt import get_session_salt
from dialweave.settings import NamedFiles, Pseudonyms
from dialweave.sources.code_lists import get_area_codes, build_code_table
from dialweave.sources.named import parse_named_records, strip_byte_order_marks
from dialweave.sources.tables import TableReader


def crm_subject_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subject's active numbers, matched by identity key."""
    tables = TableReader(spark, folder)
    return plan.get_active_numbers(tables.customers(), tables.requests())


def crm_first_five_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five numbered labels per subject from all customer sources, with totals."""
    tables = TableReader(spark, folder)
    return plan.with_totals(
        plan.select_first_numbers(
            plan.match_requests(tables.customers(), tables.requests())
        )
    )


def named_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer records by name."""
    settings = NamedFiles()
    lines = strip_byte_order_marks(TableReader(spark, folder).read("crm_lines"))
    return plan.count_records_by_field(
        parse_named_records(lines, settings), settings.count_by
    )


def crm_pseudonymize(spark: SparkSession, folder: str) -> DataFrame:
    """Replace phone numbers and identity keys in complete customer records with salted digests."""
    pseudonymized = plan.pseudonymize_customers(
        TableReader(spark, folder).customers(), Pseudonyms(get_session_salt(spark))
    )
    return pseudonymized.filter("complete").drop("complete")


def identity_key_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the format, check character, birth date and area code of each record's identity key."""
    tables = TableReader(spark, folder)
    return plan.validate_customers(
        tables.customers(), get_area_codes(tables.codes())
    ).select("line_id", "expected_check", "status")


def code_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load area codes and number segments into a single cleaned lookup table."""
    return build_code_table(TableReader(spark, folder).codes())


def code_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report area codes and number segments that are listed but unused, or used but unlisted."""
    tables = TableReader(spark, folder)
    return plan.compute_code_coverage(tables.codes(), tables.customers())
