"""A keyed catalog table with a stable layout, partitioned by key range and bucketed by key.

Every load is appended to the same ranges and buckets, so all versions of a key are colocated in one bucket. Spark can
therefore merge them and join lookups against them without shuffling the table. The ranges never change. The table is
rebucketed only after growing severalfold, so each row is redistributed only a logarithmic number of times.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, lit

from dialweave import files
from dialweave.operators.key_ranges import find_range_index, sample_split_keys
from dialweave.operators.lookup import estimate_source_bytes
from dialweave.scratch import checkpoint_with_metrics
from dialweave.session import session_settings, get_shuffle_partitions
from dialweave.settings import KeySpread
from dialweave.sinks.versions import Manifest, VersionedTable

KEY, RANGE = "row_key", "range_no"

_WRITE_ID_COLUMN = "_write"
# Each row group has a Bloom filter sized to its key count. Small row groups keep the false positive rate low.
_PARQUET_OPTIONS = {
    f"parquet.bloom.filter.enabled#{KEY}": "true",
    f"parquet.bloom.filter.candidates.number#{KEY}": "8",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(256 * 1024),
    "parquet.block.row.count.limit": "150000",
}
_MAX_FILTER_KEYS = 100
# Spark pushes longer IN lists down to Parquet only as a min/max range.
_KEYS_PER_PREDICATE = 10
# Use a shuffled hash join for up to this many lookup keys per bucket, which avoids sorting the bucket.
_MAX_HASHED_KEYS = 1_000_000
# Minimum bucket size, to avoid writing small files in every range partition.
_MIN_BUCKET_BYTES = 4 * 1024 * 1024
# Spark does not treat a single partition as hash-partitioned by key.
_MIN_BUCKETS = 2
# Rebucket once the target bucket count reaches this multiple of the current count.
_REBUCKET_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class _TableLayout(Manifest):
    """Manifest of the data ``folder``: its number of committed ``writes``, and ``unfinished`` writes that readers skip.

    ``split_keys`` is None until the table has enough keys to be split into ranges.
    """

    folder: str = ""
    columns: str = ""
    buckets: int = 0
    split_keys: list[str] | None = None
    writes: int = 0
    unfinished: list[int] = field(default_factory=list)


@dataclass(frozen=True)
class BucketedTable(VersionedTable[_TableLayout]):
    """A table with one row per ``row_key``. ``combine`` reduces rows by key and must be associative and commutative.

    ``spread`` sets the layout at creation, and the layout is persisted with the table. Unless ``table_buckets`` is set,
    the bucket count grows with the table. Any session can open the table by path, which registers it in its catalog.
    """

    combine: Callable[[DataFrame], DataFrame]
    spread: KeySpread = KeySpread()

    MANIFEST = _TableLayout

    def create(self, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if none exists. A later load chooses the split keys."""
        if not (current := self._manifest()).version:
            self._publish(self._new_layout(self._sized(current, like), like, None))

    def presplit(self, like: DataFrame, split_keys: Sequence[str]) -> None:
        """Replace the table with an empty one, using the ascending ``split_keys`` as permanent range lower bounds."""
        empty_layout = self._sized(_TableLayout(self._manifest().version), like)
        self._publish(self._new_layout(empty_layout, like, list(split_keys)))

    def split_keys(self) -> list[str] | None:
        return self._manifest().split_keys

    def buckets(self) -> int:
        return self._manifest().buckets

    def merge(
        self,
        rows: DataFrame,
        load_id: str,
        sequence: int = 0,
        one_per_key: bool = False,
    ) -> bool:
        """Merge ``rows`` idempotently. Return False if this ``load_id`` and ``sequence`` were already committed.

        A normal load does not read the table and only appends files to the ranges containing its keys. If the table is
        not split yet, the keys are sampled first to choose the ranges. If it needs more buckets, it is
        rebucketed together with the new rows in a single commit.
        """
        current = self._manifest()
        if self._holds(current, load_id, sequence):
            return False
        loads = current.loads | {load_id: sequence}
        resized = self._sized(current, rows)
        if current.split_keys is None or resized.buckets != current.buckets:
            all_rows = rows.unionByName(self.read()) if current.writes else rows
            split_keys = (
                self._even_split(all_rows)
                if current.split_keys is None
                else current.split_keys
            )
            self._rewrite(
                replace(resized, loads=loads), self.combine(all_rows), split_keys
            )
            return True
        pending = self._publish(
            current, unfinished=[*current.unfinished, current.version]
        )
        self._append(current, rows if one_per_key else self.combine(rows))
        committed = self._publish(
            pending,
            loads=loads,
            writes=current.writes + 1,
            unfinished=current.unfinished,
        )
        if committed.writes > self.spread.compact_after > 0:
            self.compact()
        return True

    def compact(self) -> None:
        """Rewrite the table without superseded row versions, bucket by bucket and with no shuffle."""
        if (current := self._manifest()).writes > 1:
            self._rewrite(current, self.read(), current.split_keys)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later loads."""
        layout = self._existing_manifest()
        return self._combined(layout, self._scan(layout))

    def answer(self, requests: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Join ``requests``, which must be unique on the join key ``on``, to the table and add each key's ``range_no``.

        Ranges with no requested key are pruned. Small lookups also prune buckets and skip row groups using Bloom
        filters. Larger lookups are repartitioned to match the table's buckets, so only the requests are shuffled.
        """
        layout = self._existing_manifest()
        requests_with_range = requests.withColumn(
            RANGE, find_range_index(col(on), layout.split_keys or [])
        )
        requests, metrics = checkpoint_with_metrics(
            requests_with_range, keys=count("*"), ranges=collect_set(RANGE)
        )
        rows = self._scan(layout).filter(col(RANGE).isin(metrics["ranges"]))
        bucketed_requests = requests.repartition(layout.buckets, on)
        if metrics["keys"] <= _MAX_FILTER_KEYS:
            rows = rows.filter(
                _build_key_filter([key for (key,) in requests.select(on).collect()])
            )
        else:
            strategy = (
                "shuffle_hash"
                if metrics["keys"] <= _MAX_HASHED_KEYS * layout.buckets
                else "merge"
            )
            rows = rows.join(
                bucketed_requests.select(col(on).alias(KEY)).hint(strategy),
                KEY,
                "left_semi",
            )
        return bucketed_requests.join(
            self._combined(layout, rows).hint("merge"), col(on) == col(KEY), how
        )

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the current version. Readers of older versions may still use them."""
        names = files.list_names(self.spark, self.path)
        active_dir = self._manifest().folder
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("rows-") and name != active_dir
        ]

    def _even_split(self, rows: DataFrame) -> list[str] | None:
        keys = [
            key
            for _, key in sorted(
                sample_split_keys(rows, KEY, self.spread.ranges).collect()
            )
        ]
        return keys if len(keys) == self.spread.ranges - 1 else None

    def _sized(self, layout: _TableLayout, new_rows: DataFrame) -> _TableLayout:
        """Return ``layout`` with a bucket count sized for the stored data plus ``new_rows``.

        Source file sizes only give an upper bound for ``new_rows``, so the count derived from them is capped at the
        session's shuffle partitions. Above that cap, only the stored size is used.
        """
        if self.spread.table_buckets:
            return replace(layout, buckets=layout.buckets or self.spread.table_buckets)
        stored_bytes = (
            files.total_bytes(self.spark, f"{self.path}/{layout.folder}")
            if layout.writes
            else 0
        )
        parallelism = min(
            math.ceil(
                (stored_bytes + estimate_source_bytes(new_rows)) / _MIN_BUCKET_BYTES
            ),
            get_shuffle_partitions(self.spark),
        )
        required = max(
            _MIN_BUCKETS,
            parallelism,
            math.ceil(stored_bytes / self.spread.bucket_bytes),
        )
        target = min(
            required, int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        return (
            replace(layout, buckets=target)
            if target >= _REBUCKET_GROWTH_FACTOR * layout.buckets
            else layout
        )

    def _new_layout(
        self, base: _TableLayout, like: DataFrame, split_keys: list[str] | None
    ) -> _TableLayout:
        columns = ", ".join(f"`{name}` {dtype}" for name, dtype in like.dtypes)
        return _TableLayout(
            base.version,
            base.loads,
            f"rows-{base.new_name()}",
            columns,
            base.buckets,
            split_keys,
        )

    def _rewrite(
        self, base: _TableLayout, rows: DataFrame, split_keys: list[str] | None
    ) -> None:
        layout = self._new_layout(base, rows, split_keys)
        self._append(layout, rows)
        self._publish(layout, writes=1)

    def _append(self, layout: _TableLayout, rows: DataFrame) -> None:
        """Append ``rows`` using one shuffle partition per bucket, so a single shuffle combines and buckets them."""
        name = self._in_catalog(layout)
        metadata_cols = {
            _WRITE_ID_COLUMN: lit(layout.version),
            RANGE: find_range_index(col(KEY), layout.split_keys or []),
        }
        bucketed_rows = rows.repartition(layout.buckets, KEY).withColumns(metadata_cols)
        with session_settings(
            rows.sparkSession, {"spark.sql.shuffle.partitions": str(layout.buckets)}
        ):
            bucketed_rows.select(*self.spark.table(name).columns).write.insertInto(name)

    def _scan(self, layout: _TableLayout) -> DataFrame:
        name = self._in_catalog(layout)
        write_id = col(_WRITE_ID_COLUMN)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name).filter(
            (write_id < layout.version) & ~write_id.isin(layout.unfinished)
        )

    def _combined(self, layout: _TableLayout, rows: DataFrame) -> DataFrame:
        row_versions = rows.drop(_WRITE_ID_COLUMN, RANGE)
        return self.combine(row_versions) if layout.writes > 1 else row_versions

    def _in_catalog(self, layout: _TableLayout) -> str:
        """Register the data directory as an external table if needed, and return the table name."""
        location = files.qualify_path(self.spark, f"{self.path}/{layout.folder}")
        name = f"dialweave_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        if not self.spark.catalog.tableExists(name):
            options = ", ".join(
                f"{_quote_sql_string(option)} {_quote_sql_string(value)}"
                for option, value in _PARQUET_OPTIONS.items()
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({layout.columns}, {_WRITE_ID_COLUMN} int, {RANGE} int) "
                f"USING parquet OPTIONS ({options}) PARTITIONED BY ({RANGE}) "
                f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {layout.buckets} BUCKETS LOCATION {_quote_sql_string(location)}"
            )
            partitions = " ".join(
                f"PARTITION ({RANGE} = {index})"
                for index in range(len(layout.split_keys or []) + 1)
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        return name


def _build_key_filter(keys: Sequence[str]) -> Column:
    predicates = (
        col(KEY).isin(keys[i : i + _KEYS_PER_PREDICATE])
        for i in range(0, len(keys), _KEYS_PER_PREDICATE)
    )
    return reduce(or_, predicates, lit(False))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
