"""Upserts, lookups and key partitioning for the keyed table, which stores the latest version of each key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from dialweave.operators.key_ranges import compute_exact_split_keys, find_range_index
from dialweave.operators.ordering import with_row_number
from dialweave.scratch import checkpoint
from dialweave.settings import KeySpread
from dialweave.sinks.bucketed_table import RANGE, BucketedTable

HIT, MISS = "hit", "miss"


def to_versions(puts: DataFrame) -> DataFrame:
    """Convert writes to the table schema, with a ``puts`` count of 1 per row."""
    return puts.select(
        "row_key",
        "cell_value",
        "written_at",
        "put_id",
        lit(1).cast("bigint").alias("puts"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each key's latest version by ``written_at``, then ``put_id``, regardless of arrival order."""
    latest = F.max(struct("written_at", "put_id", "cell_value"))
    return versions.groupBy("row_key").agg(
        *(latest[name].alias(name) for name in ("cell_value", "written_at", "put_id")),
        F.sum("puts").alias("puts"),
    )


def open_keyed_table(
    spark: SparkSession, path: str, spread: KeySpread = KeySpread()
) -> BucketedTable:
    """Open the keyed table. Unless it was pre-split, the first load range-partitions it according to ``spread``."""
    return BucketedTable(spark, path, newest_versions, spread)


def load_in_batches(table: BucketedTable, puts: DataFrame, num_batches: int) -> None:
    """Upsert a backlog in batches of equal-width ``put_id`` ranges, so an interruption loses at most one batch."""
    min_id, max_id = (
        bound or 0 for bound in puts.agg(F.min("put_id"), F.max("put_id")).first()
    )
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for start, end in pairwise(dict.fromkeys(boundaries)):
        batch = puts.filter(col("put_id").between(start, end - 1))
        table.merge(to_versions(batch), f"puts {start} to {end - 1}")


def split_into_equal_loads(puts: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split writes into equal-sized batches in ``put_id`` order. The last batch includes the remainder."""
    batch_size = puts.count() // num_batches
    put_id = col("put_id")
    start_rows = [1 + batch_size * i for i in range(num_batches)]
    numbered = with_row_number(puts.select(put_id), ["put_id"], "place")
    id_by_row_number = dict(
        numbered.filter(col("place").isin(start_rows)).select("place", put_id).collect()
    )
    start_ids = [id_by_row_number.get(row_number) for row_number in start_rows]
    bounded_batches = [
        puts.filter((put_id >= start) & (put_id < end))
        for start, end in pairwise(start_ids)
    ]
    return [*bounded_batches, puts.filter(put_id >= start_ids[-1])]


def load_and_look_up(
    table: BucketedTable, batches: Sequence[DataFrame], requests: DataFrame
) -> Iterator[DataFrame]:
    """Recreate ``table``, pre-split evenly on the first batch's keys, and look up ``requests`` after each upsert.

    Each result contains ``load_no`` (1-based), ``lookup_key``, ``range_no``, ``found`` and ``cell_value``.
    """
    splits = sorted(
        compute_exact_split_keys(batches[0], "row_key", table.spread.ranges).collect()
    )
    table.presplit(to_versions(batches[0]), [split.split_key for split in splits])
    keys = checkpoint(requests.select("lookup_key"))
    for batch_no, batch in enumerate(batches, 1):
        table.merge(to_versions(batch), "served", batch_no)
        results = _join_requests(keys, table, "cell_value", "left")
        yield results.select(
            lit(batch_no).alias("load_no"), "lookup_key", RANGE, "found", "cell_value"
        )


def look_up(
    requests: DataFrame, table: BucketedTable, value_column: str = "cell_value"
) -> DataFrame:
    """Return each request, one per ``lookup_key``, with ``found`` and ``cell_value`` (empty for a null or a miss)."""
    return _join_requests(requests, table, value_column, "left").select(
        *requests.columns, "found", "cell_value"
    )


def look_up_hits(
    requests: DataFrame, table: BucketedTable, value_column: str = "cell_value"
) -> DataFrame:
    """Return the requests whose key exists in ``table``, with their ``cell_value``."""
    return _join_requests(requests, table, value_column, "inner").select(
        *requests.columns, "cell_value"
    )


def look_up_hits_and_misses(requests: DataFrame, table: BucketedTable) -> DataFrame:
    """Return each tagged request's ``outcome`` and ``payload`` (the value for a hit, the tag for a miss)."""
    found = col("found")
    return look_up(requests, table).select(
        "lookup_key",
        when(found, HIT).otherwise(MISS).alias("outcome"),
        when(found, col("cell_value")).otherwise(col("tag")).alias("payload"),
    )


def scan_requested_keys(requests: DataFrame, table: BucketedTable) -> DataFrame:
    """Return ``row_key`` and ``cell_value`` for the stored rows that match a requested key."""
    return _join_requests(requests, table, "cell_value", "inner").select(
        "row_key", "cell_value"
    )


def compute_range_balance(
    puts: DataFrame, num_ranges: int = KeySpread.ranges
) -> DataFrame:
    """Measure write skew across ranges with equal key counts, relative to the range with the fewest writes."""
    key_counts = checkpoint(puts.groupBy("row_key").count())
    splits = [
        row.split_key
        for row in sorted(
            compute_exact_split_keys(key_counts, "row_key", num_ranges).collect()
        )
    ]
    range_counts = key_counts.groupBy(
        find_range_index(col("row_key"), splits).alias("range_no")
    ).agg(count("*").alias("row_keys"), F.sum("count").alias("puts"))
    global_window = Window.partitionBy()
    return range_counts.select(
        "range_no",
        lit(["", *splits])[col("range_no")].alias("start_key"),
        "row_keys",
        "puts",
        (col("puts") / F.min("puts").over(global_window)).alias("load_ratio"),
        F.sum("puts").over(global_window).alias("all_puts"),
    )


def with_salted_key(puts: DataFrame, num_buckets: int = KeySpread.buckets) -> DataFrame:
    """Add a ``salted_key`` (hex-encoded bucket and ID) to distribute consecutive IDs across the key space."""
    bucket = pmod("put_id", lit(num_buckets))
    return puts.select(
        "put_id",
        bucket.cast("int").alias("bucket_no"),
        format_string("%016x%016x", bucket, "put_id").alias("salted_key"),
        "row_key",
        "cell_value",
    )


def _join_requests(
    requests: DataFrame, table: BucketedTable, value_column: str, how: str
) -> DataFrame:
    value = coalesce(col(value_column).cast("string"), lit(""))
    return table.answer(requests, "lookup_key", how).withColumns(
        {"found": isnotnull("row_key"), "cell_value": value}
    )
