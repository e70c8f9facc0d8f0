"""Load raw files into the Parquet tables that the queries read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from dialweave.functions.text import extract_file_name
from dialweave.functions.web import encode_base64
from dialweave.jobs.run import Run
from dialweave.sinks.folders import write_table
from dialweave.sources.code_lists import order_by_file_precedence
from dialweave.sources.gateway import parse_log_lines
from dialweave.sources.records import parse_calls
from dialweave.sources.tables import SCHEMAS
from dialweave.sources.text import with_line_numbers, read_lines
from dialweave.sources.weights import read_weights

# Many plans read only a subset of months, so partition call records by month to enable partition pruning.
_PARTITION_COLUMNS = {"call_records": ["folder_month"]}


def table_import(run: Run, source: str, output: str) -> None:
    """Load raw files into a table, inferring its name from the output path, e.g. tables/call_records.parquet."""
    table = output.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
    if table not in SCHEMAS:
        raise ValueError(
            f"the output must be named after one of the tables: {', '.join(SCHEMAS)}"
        )
    df = _load_table_rows(run, table, source).select(
        *StructType.fromDDL(SCHEMAS[table]).names
    )
    write_table(
        run.count(df, imported_rows=lit(True)),
        output,
        _PARTITION_COLUMNS.get(table, ()),
    )


def _load_table_rows(run: Run, table: str, source: str) -> DataFrame:
    match table:
        case "call_records":
            return parse_calls(run.lines(source), run.settings.calls)
        case "mobile_visits":
            return run.visits(source).withColumn(
                "referrer_b64", encode_base64(col("referrer"))
            )
        case "keyed_puts":
            return run.puts(source)
        case "degree_weights":
            return read_weights(run.spark, source)
        case "gateway_log":
            return parse_log_lines(
                with_line_numbers(read_lines(run.spark, source, "\n")),
                run.settings.logs,
            )
        case "code_lines":
            return with_line_numbers(
                order_by_file_precedence(run.lines(source), run.settings.codes)
            )
        case "request_lines":
            list_name = substring_index(extract_file_name(col("file_path")), ".", 1)
            return run.lines(source, with_numbers=True).withColumn(
                "list_name", list_name
            )
        case _:
            return run.lines(source, with_numbers=True)
