"""Format the labels returned to the requester: a request ID, a matching method code and a sequence number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

# Codes identifying the method that matched a number.
CUSTOMER_NUMBER_CODE = "10"
SHARED_ACCOUNT_CODE = "20"
SIMILAR_CALLER_CODE = "3"

LABEL_SCHEMA = (
    "request_id string, code string, label_no bigint, label string, number string"
)


def format_customer_label() -> Column:
    return concat("guid", lit(CUSTOMER_NUMBER_CODE), "label_no")


def build_customer_labels(customer_numbers: DataFrame) -> DataFrame:
    return _to_label_schema(
        customer_numbers,
        "guid",
        CUSTOMER_NUMBER_CODE,
        format_customer_label(),
        "number",
    )


def build_account_labels(co_users: DataFrame) -> DataFrame:
    label = concat("caseid", lit(SHARED_ACCOUNT_CODE), "label_no")
    return _to_label_schema(co_users, "caseid", SHARED_ACCOUNT_CODE, label, "co_user")


def build_caller_labels(candidates: DataFrame) -> DataFrame:
    """Build similar-caller labels, which include the shared contact count before the sequence number."""
    label = concat("caseid", lit(SIMILAR_CALLER_CODE), "overlap", "label_no")
    return _to_label_schema(
        candidates, "caseid", SIMILAR_CALLER_CODE, label, "candidate"
    )


def _to_label_schema(
    rows: DataFrame,
    request_id_column: str,
    code: str,
    label: Column,
    number_column: str,
) -> DataFrame:
    return rows.select(
        col(request_id_column).alias("request_id"),
        lit(code).alias("code"),
        col("label_no").cast("bigint").alias("label_no"),
        label.alias("label"),
        col(number_column).alias("number"),
    )
