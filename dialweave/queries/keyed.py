"""Queries over the keyed table built from ``keyed_puts`` and the key lists in ``request_lines``.

The matching jobs in ``dialweave.jobs.keyed`` run the same plans on configured input files and write to output folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dialweave.operators.key_ranges import compute_exact_split_keys, sample_split_keys
from dialweave.plans import cells
from dialweave.plans import keyed as plan
from dialweave.scratch import new_scratch_path, materialize_table
from dialweave.settings import KeySpread
from dialweave.sinks.bucketed_table import BucketedTable
from dialweave.sources.key_lists import (
    parse_digest_requests,
    parse_scan_requests,
    parse_tagged_requests,
)
from dialweave.sources.tables import TableReader


def keyed_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all puts into a new keyed table in three sequential batches and return its rows."""
    table = plan.open_keyed_table(spark, new_scratch_path(spark, "keyed-table"))
    plan.load_in_batches(table, TableReader(spark, folder).puts(), KeySpread.loads)
    return table.read().drop("puts")


def presplit_table_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the requested digests after each of three batch loads. The first batch sets the table's split keys."""
    tables = TableReader(spark, folder)
    table = plan.open_keyed_table(spark, new_scratch_path(spark, "keyed-table"))
    batches = plan.split_into_equal_loads(tables.puts(), KeySpread.loads)
    requests = parse_digest_requests(tables.key_list("digests"))
    results = [
        materialize_table(batch_result, "answers")[0]
        for batch_result in plan.load_and_look_up(table, batches, requests)
    ]
    return reduce(DataFrame.union, results)


def keyed_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the keyed table for rows matching a large key list."""
    tables = TableReader(spark, folder)
    return plan.scan_requested_keys(
        parse_scan_requests(tables.key_list("scan")), _build_keyed_table(tables)
    )


def digest_lookup_all(spark: SparkSession, folder: str) -> DataFrame:
    """Look up every requested digest, returning an empty value for misses."""
    tables = TableReader(spark, folder)
    return plan.look_up(
        parse_digest_requests(tables.key_list("digests")), _build_keyed_table(tables)
    )


def digest_lookup_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested digests found in the table, preserving their formatting from the request."""
    tables = TableReader(spark, folder)
    return plan.look_up_hits(
        parse_digest_requests(tables.key_list("digests")), _build_keyed_table(tables)
    )


def digest_lookup_split(spark: SparkSession, folder: str) -> DataFrame:
    """Look up tagged digests, returning the stored value for hits and the tag for misses."""
    tables = TableReader(spark, folder)
    return plan.look_up_hits_and_misses(
        parse_tagged_requests(tables.key_list("tagged")), _build_keyed_table(tables)
    )


def keyed_column_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each requested identity's age and opening date in a new table of the latest customer cells."""
    tables = TableReader(spark, folder)
    table = cells.open_cell_table(spark, new_scratch_path(spark, "cell-table"))
    table.merge(cells.to_cells(tables.customers()), "customers")
    return cells.look_up_cells(
        tables.requests().select("sfz"), table, ["age", "opened"]
    )


def key_range_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the nine split keys that partition the table into ten ranges with equal key counts."""
    return compute_exact_split_keys(
        TableReader(spark, folder).puts(), "row_key", KeySpread.ranges
    )


def approx_key_range_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate nine split keys for ten roughly equal ranges, sampling to avoid a global sort."""
    return sample_split_keys(
        TableReader(spark, folder).puts(), "row_key", KeySpread.ranges
    )


def key_range_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure write skew across the ten key ranges."""
    return plan.compute_range_balance(TableReader(spark, folder).puts())


def salted_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Add a salted key to each put to distribute consecutive IDs across twenty buckets."""
    return plan.with_salted_key(TableReader(spark, folder).puts())


def _build_keyed_table(tables: TableReader) -> BucketedTable:
    """Build a new keyed table from all puts. A deployment loads it once and runs the lookup jobs against it."""
    table = plan.open_keyed_table(
        tables.spark, new_scratch_path(tables.spark, "keyed-table")
    )
    table.merge(plan.to_versions(tables.puts()), "all puts")
    return table
