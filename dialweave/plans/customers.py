"""Match, validate and pseudonymize customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    length,
    lit,
    max_by,
    stack,
    upper,
    when,
)

from dialweave.functions import identity
from dialweave.functions.digests import salted_digest
from dialweave.functions.text import folder_of
from dialweave.operators.groups import top_n_per_key
from dialweave.operators.lookup import join_lookup
from dialweave.plans.labels import format_customer_label
from dialweave.scratch import checkpoint_with_metrics
from dialweave.settings import AREA, SEGMENT, Pseudonyms, Reports
from dialweave.sources.code_lists import extract_code
from dialweave.sources.subjects import get_subject_identities

VALID = "valid"


def match_requests(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``guid``, ``number`` and ``source`` for each active record whose identity key is in ``requests``."""
    active = customers.filter(col("complete") & col("active"))
    records = active.select(
        "identity", "number", folder_of(col("file_path")).alias("source")
    )
    return join_lookup(records, get_subject_identities(requests), "identity").select(
        "guid", "number", "source"
    )


def get_active_numbers(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct ``guid`` and ``number`` pairs across all sources."""
    return match_requests(customers, requests).select("guid", "number").distinct()


def select_first_numbers(
    matched: DataFrame, count: int = Reports.customer_numbers
) -> DataFrame:
    """Select each subject's first ``count`` distinct numbers in source order, adding ``label_no`` and ``label``."""
    numbers = matched.groupBy("guid", "number").agg(
        F.min("source").alias("first_source")
    )
    top_numbers = top_n_per_key(
        numbers, ["guid"], ["first_source", "number"], count, "label_no"
    )
    return top_numbers.withColumn("label", format_customer_label())


def with_totals(labels: DataFrame) -> DataFrame:
    """Add the totals ``all_subjects`` and ``all_numbers`` to every row returned by ``select_first_numbers``."""
    checkpointed, totals = checkpoint_with_metrics(
        labels, all_subjects=count_if(col("label_no") == 1), all_numbers=F.count("*")
    )
    return checkpointed.withColumns(
        {name: lit(total).cast("bigint") for name, total in totals.items()}
    )


def count_records_by_field(parsed_records: DataFrame, field: str) -> DataFrame:
    """Count ``records`` per value of ``field``, excluding lines that are incomplete or too long."""
    field_values = parsed_records.filter(col("complete") & ~col("too_long")).select(
        col("record")[field].alias(field)
    )
    return field_values.dropna().groupBy(field).agg(F.count("*").alias("records"))


def pseudonymize_customers(customers: DataFrame, settings: Pseudonyms) -> DataFrame:
    """Return ``line_id``, ``complete``, ``active`` and ``<field>_<algorithm>`` digests, dropping plaintext fields."""
    salt = settings.required_salt()
    digests = [
        salted_digest(col(field), algorithm, salt).alias(f"{field}_{algorithm}")
        for field, algorithms in settings.columns.items()
        for algorithm in algorithms
    ]
    return customers.select("line_id", "complete", "active", *digests)


def validate_customers(customers: DataFrame, areas: DataFrame) -> DataFrame:
    """Validate the identity keys of complete records.

    Adds ``expected_check`` and ``status``, which is ``valid`` or the first validation error.
    """
    id_number = col("identity")
    expected_check = col("expected_check")
    records = customers.filter("complete").withColumns(
        {
            "expected_check": identity.expected_check(id_number),
            "area": identity.area_code(id_number),
        }
    )
    status = (
        when(
            expected_check.isNull() | (length(id_number) != identity.ID_NUMBER_LENGTH),
            "bad_form",
        )
        .when(
            identity.extract_check_character(id_number) != expected_check, "bad_check"
        )
        .when(identity.birth_date(id_number).isNull(), "bad_date")
        .when(col("listed").isNull(), "unknown_area")
        .otherwise(VALID)
    )
    with_areas = join_lookup(
        records, areas.withColumn("listed", lit(True)), "area", "left"
    )
    return with_areas.withColumn("status", status).drop("area", "listed")


def compute_code_coverage(listings: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each ``kind`` and ``code`` that is ``listed`` or used. ``used_by`` counts distinct keys or numbers."""
    fields = {AREA: col("identity"), SEGMENT: col("number")}
    stack_args = (
        expr
        for kind, text in fields.items()
        for expr in (lit(kind), extract_code(kind, text, may_go_on=True), text)
    )
    unpivoted = customers.filter("complete").select(
        stack(lit(len(fields)), *stack_args).alias("kind", "code", "text")
    )
    used_codes = (
        unpivoted.dropna()
        .groupBy("kind", "code")
        .agg(count_distinct("text").alias("used_by"))
    )
    listed_codes = (
        listings.select("kind", "code", lit(True).alias("listed")).dropna().distinct()
    )
    return listed_codes.join(used_codes, ["kind", "code"], "full").fillna(
        {"listed": False, "used_by": 0}
    )


def get_latest_owners(customers: DataFrame) -> DataFrame:
    """Return the latest full-length identity key for each ``number``, uppercased, as ``owner``."""
    owner_records = customers.dropna(subset="number").select(
        "number", "line_id", upper("identity").alias("owner")
    )
    full_length = owner_records.filter(length("owner") == identity.ID_NUMBER_LENGTH)
    return full_length.groupBy("number").agg(max_by("owner", "line_id").alias("owner"))
