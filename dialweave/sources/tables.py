"""Readers for logs stored as Parquet tables in a single directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialweave.functions.web import base64_text
from dialweave.sources.archives import parse_lists, parse_pairs
from dialweave.sources.code_lists import parse_codes
from dialweave.sources.records import parse_broadband, parse_customers
from dialweave.sources.subjects import parse_subjects

_FILE_LINES_SCHEMA = "line_id bigint, file_path string, line string"

SCHEMAS = {
    "call_records": (
        "record_id bigint, folder_month int, caller string, callee string, start_ts timestamp_ntz, "
        "duration_s int"
    ),
    "mobile_visits": (
        "visit_id bigint, visit_ts timestamp_ntz, subscriber string, device_id string, host string, "
        "url string, referrer_b64 string, cookie string"
    ),
    "gateway_log": "line_id bigint, agent string, file_name string, file_charset string, body binary",
    "keyed_puts": "put_id bigint, row_key string, cell_value string, written_at timestamp_ntz",
    "degree_weights": "idx bigint, weight double",
    "subject_lines": "line_id bigint, line string",
    "request_lines": "line_id bigint, list_name string, line string",
    "code_lines": "line_id bigint, file_name string, line string",
    "broadband_lines": _FILE_LINES_SCHEMA,
    "crm_lines": _FILE_LINES_SCHEMA,
    "pair_lines": _FILE_LINES_SCHEMA,
    "list_lines": _FILE_LINES_SCHEMA,
}


@dataclass(frozen=True)
class TableReader:
    """Reads ``<folder>/<table>.parquet`` into DataFrames compatible with those from the file readers."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def call_records(self) -> DataFrame:
        return self.read("call_records")

    def visits(self) -> DataFrame:
        return with_decoded_referrer(self.read("mobile_visits"))

    def broadband(self) -> DataFrame:
        return parse_broadband(self.read("broadband_lines"))

    def customers(self) -> DataFrame:
        return parse_customers(self.read("crm_lines"))

    def requests(self) -> DataFrame:
        return parse_subjects(self.read("subject_lines"))

    def pairs(self, path_prefix: str | None = None, summed: bool = False) -> DataFrame:
        """Read and parse pair lines, optionally filtered to file paths starting with ``path_prefix``."""
        lines = self.read("pair_lines")
        return parse_pairs(
            (
                lines.filter(col("file_path").startswith(path_prefix))
                if path_prefix
                else lines
            ),
            summed,
        )

    def lists(self) -> DataFrame:
        return parse_lists(self.read("list_lines"))

    def puts(self) -> DataFrame:
        return self.read("keyed_puts")

    def key_list(self, name: str) -> DataFrame:
        return self.read("request_lines").filter(col("list_name") == name)

    def weights(self) -> DataFrame:
        return self.read("degree_weights")

    def codes(self) -> DataFrame:
        return parse_codes(self.read("code_lines"))


def with_decoded_referrer(visits: DataFrame) -> DataFrame:
    """Replace ``referrer_b64`` with the decoded ``referrer``."""
    return visits.withColumn("referrer", base64_text(col("referrer_b64"))).drop(
        "referrer_b64"
    )
