"""A Parquet table partitioned by one column, such as month or day, with atomic partition overwrites.

Spark's dynamic partition overwrite deletes and renames directories one at a time, so a failure can lose a partition or
duplicate a row that moved between two. Here, new versions are written alongside the old ones and committed atomically.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dialweave import files
from dialweave.session import session_settings
from dialweave.sinks.versions import Manifest, VersionedTable

_VERSION = "version"
# Only Spark's V2 Parquet source can compute aggregates from file footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    # AQE has nothing to optimize with one value per file, and disabling it saves a job.
    "spark.sql.adaptive.enabled": "false",
}


@dataclass(frozen=True)
class _PartitionManifest(Manifest):
    """The current version of each non-empty partition, keyed by directory name."""

    current: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class PartitionedTable(VersionedTable[_PartitionManifest]):
    """A table of ``schema`` stored as ``<divided_by>=<value>/version=<name>``. Partition values can't be null or empty."""

    schema: str
    divided_by: str

    MANIFEST = _PartitionManifest

    def read(self, partitions: Collection[int | str] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (all by default). A table that was never written is empty."""
        current = self._manifest().current
        selected_dirs = (
            current
            if partitions is None
            else current.keys() & self._folders(partitions)
        )
        paths = (
            f"{self.path}/{folder}/{_VERSION}={current[folder]}"
            for folder in selected_dirs
        )
        reader = self.spark.read.schema(f"{self.schema}, {_VERSION} string").option(
            "basePath", self.path
        )
        rows = (
            reader.parquet(*paths)
            if selected_dirs
            else self.spark.createDataFrame([], self.schema).limit(0)
        )
        return rows.select(*StructType.fromDDL(self.schema).names)

    def greatest(self, column: str) -> Any:
        """Return the maximum of ``column``, or None if the table is empty. Integers need only footer statistics."""
        if not self._manifest().current:
            return None
        with session_settings(self.spark, _AGGREGATE_PUSHDOWN_CONF):
            return self.read().agg(F.max(column)).first()[0]

    def replace(
        self,
        partitions: Collection[int | str],
        rows: DataFrame,
        load_id: str,
        sequence: int = 0,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which must all belong to them, and record ``load_id``.

        ``rows`` may be read from this table. Listed partitions with no new rows are emptied; unlisted ones are unchanged.
        """
        manifest = self._manifest()
        target_dirs = self._folders(partitions)
        name = manifest.new_name()
        if target_dirs:
            versioned = rows.withColumn(_VERSION, lit(name))
            versioned.write.partitionBy(self.divided_by, _VERSION).parquet(
                self.path, mode="append"
            )
        written = [
            folder
            for folder in target_dirs
            if files.exists(self.spark, f"{self.path}/{folder}/{_VERSION}={name}")
        ]
        unchanged = {
            folder: version
            for folder, version in manifest.current.items()
            if folder not in target_dirs
        }
        self._publish(
            manifest,
            current=unchanged | dict.fromkeys(written, name),
            loads=manifest.loads | {load_id: sequence},
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted version directories. In-flight readers may still need them."""
        current = self._manifest().current
        return [
            f"{self.path}/{folder}/{version}"
            for folder in files.list_names(self.spark, self.path)
            if folder.startswith(f"{self.divided_by}=")
            for version in files.list_names(self.spark, f"{self.path}/{folder}")
            if version != f"{_VERSION}={current.get(folder)}"
        ]

    def _folders(self, partitions: Collection[int | str]) -> set[str]:
        return {
            files.partition_dir_name(self.divided_by, str(value))
            for value in partitions
        }
