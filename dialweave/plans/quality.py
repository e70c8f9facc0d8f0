"""Data quality checks for the input feeds: late-arriving records, duplicates and conflicts between sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    month,
    substring,
    try_divide,
    when,
    year,
)

from dialweave.functions.phones import NUMBER_LENGTH, strip_dial_prefix, is_mobile
from dialweave.functions.text import folder_of, is_non_empty
from dialweave.operators.lookup import LookupTable


def call_arrival_delays(records: DataFrame) -> DataFrame:
    """Count each folder's records by arrival delay in months. The delay is null for records without a timestamp."""
    folder_month = col("folder_month")
    start_ts = col("start_ts")
    months_late = (
        (floor(folder_month / 100) - year(start_ts)) * 12
        + folder_month % 100
        - month(start_ts)
    )
    counts = records.groupBy("folder_month", months_late.alias("months_late")).agg(
        count("*").alias("records")
    )
    return counts.withColumn(
        "month_share",
        col("records") / F.sum("records").over(Window.partitionBy(folder_month)),
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Find each duplicated ``record_id``, with its ``copies``, distinct ``versions`` and folder month range."""
    versions = records.groupBy(
        "record_id", "caller", "callee", "start_ts", "duration_s"
    ).agg(
        count("*").alias("copies"),
        F.min("folder_month").alias("first"),
        F.max("folder_month").alias("last"),
    )
    return (
        versions.groupBy("record_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first").alias("first_month"),
            F.max("last").alias("last_month"),
        )
        .filter(col("copies") > 1)
    )


def find_unlisted_prefixes(records: DataFrame) -> DataFrame:
    """Find prefixes of well-formed mobile numbers with no listed carrier, and count the traffic dropped for each."""
    endpoints = records.select(
        explode(
            array(strip_dial_prefix(col("caller")), strip_dial_prefix(col("callee")))
        ).alias("number")
    )
    number = col("number")
    unlisted = endpoints.filter(
        ~is_mobile(number) & number.rlike(rf"\A1[3-9][0-9]{{{NUMBER_LENGTH - 2}}}\z")
    )
    return unlisted.groupBy(substring(number, 1, 3).alias("prefix")).agg(
        count("*").alias("call_ends"), count_distinct(number).alias("numbers")
    )


def find_asymmetric_pairs(pair_lines: DataFrame) -> DataFrame:
    """Find call pairs whose totals differ by direction within a folder, indicating missing or restated lines."""
    owner, peer = col("owner"), col("peer")
    return (
        pair_lines.filter(col("valid") & (owner != peer))
        .groupBy(
            "folder",
            least(owner, peer).alias("number_a"),
            greatest(owner, peer).alias("number_b"),
        )
        .agg(
            F.sum(when(owner < peer, col("total")).otherwise(0)).alias("a_to_b"),
            F.sum(when(owner > peer, col("total")).otherwise(0)).alias("b_to_a"),
        )
        .filter(col("a_to_b") != col("b_to_a"))
    )


def find_ownership_conflicts(customers: DataFrame) -> DataFrame:
    """Find numbers that are active under multiple identity keys and could be attributed to the wrong subject."""
    active_customers = customers.filter(
        col("complete") & col("active") & is_non_empty(col("number"))
    )
    return (
        active_customers.groupBy("number")
        .agg(
            count_distinct("identity").alias("identities"),
            count_distinct(folder_of(col("file_path"))).alias("sources"),
            count("*").alias("records"),
        )
        .filter(col("identities") > 1)
    )


def compute_label_precision(candidates: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute the same-owner precision of similarity labels per ``label_no``, using customer records as ground truth.

    A label is ``checkable`` if the owners of both the subject and the candidate are known.
    """
    owner_lookup = LookupTable(owners, "number")
    pairs = owner_lookup.attach_each(
        owner_lookup.staged(candidates),
        {"subject": "", "candidate": "_of_candidate"},
        "left",
    )
    same_owner = col("owner") == col("owner_of_candidate")
    return (
        pairs.groupBy("label_no")
        .agg(
            count("*").alias("labels"),
            count(same_owner).alias("checkable"),
            count_if(same_owner).alias("confirmed"),
        )
        .withColumn("confirmed_share", try_divide("confirmed", "checkable"))
    )
