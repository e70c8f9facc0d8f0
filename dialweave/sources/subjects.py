"""Parsers for request lists: JSON Lines files that specify the subjects a job reports on."""

from __future__ import annotations

import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, size, when
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.groups import latest_per_key
from dialweave.settings import SubjectAttributes

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_subjects(
    lines: DataFrame, attributes: SubjectAttributes = SubjectAttributes()
) -> DataFrame:
    """Add each line's top-level ``tel``, ``caseid``, ``guid`` and ``sfz`` attributes as string columns.

    A line that is not exactly one JSON object is flagged ``broken`` and has null attributes. Spark's parser stops
    after the first value and ignores trailing content, so each line is wrapped in an envelope that must close
    properly. The envelope uses a random key, so input lines cannot forge its terminator.
    """
    names = asdict(attributes)
    sentinel = uuid.uuid4().hex
    record_schema = StructType(
        [
            StructField(name, StringType())
            for name in dict.fromkeys([*names.values(), sentinel])
        ]
    )
    envelope_schema = (
        StructType().add(sentinel, ArrayType(record_schema)).add("corrupt", "string")
    )
    wrapped = concat(lit(f'{{"{sentinel}":['), "line", lit(f',{{"{sentinel}":""}}]}}'))
    parsed_df = with_columns_no_pushdown(
        lines, envelope=from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    )

    values = col("envelope")[sentinel]
    is_valid = (
        col("envelope")["corrupt"].isNull()
        & (size(values) == 2)
        & get(values, 1)[sentinel].isNotNull()
    )
    subject = when(is_valid, get(values, 0))
    return parsed_df.select(
        *lines.columns,
        subject.isNull().alias("broken"),
        *(subject[attribute].alias(column) for column, attribute in names.items()),
    )


def get_subject_numbers(requests: DataFrame) -> DataFrame:
    """Return the distinct requested phone numbers as ``subject``."""
    return requests.select(col("tel").alias("subject")).dropna().distinct()


def get_subject_cases(requests: DataFrame) -> DataFrame:
    """Return the latest non-null ``caseid`` for each ``subject`` phone number."""
    return _get_latest_mapping(requests, "tel", "caseid").withColumnRenamed(
        "tel", "subject"
    )


def get_subject_identities(requests: DataFrame) -> DataFrame:
    """Return the latest non-null ``guid`` for each ``identity`` key."""
    return _get_latest_mapping(requests, "sfz", "guid").withColumnRenamed(
        "sfz", "identity"
    )


def _get_latest_mapping(requests: DataFrame, key: str, value: str) -> DataFrame:
    return latest_per_key(
        requests.select(key, value, "line_id").dropna(), [key], ["line_id"]
    ).drop("line_id")
