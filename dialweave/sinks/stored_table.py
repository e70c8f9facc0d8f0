"""A Parquet table of aggregates that merges each load exactly once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dialweave import files
from dialweave.sinks.versions import Manifest, VersionedTable

# Number of parts with the same load count that triggers compaction into one part.
_COMPACTION_THRESHOLD = 8


@dataclass(frozen=True)
class _PartsManifest(Manifest):
    """``parts`` maps each part directory, oldest first, to the number of loads it contains."""

    schema: dict | None = None
    parts: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class MergeOnReadTable(VersionedTable[_PartsManifest]):
    """A table that appends each load as a new part and merges the parts on read.

    ``combine`` must reduce rows to one per key, preserve their columns, and be associative and commutative. A load
    therefore needs no table rewrite. Tiered compaction rewrites each row only a logarithmic number of times.
    """

    combine: Callable[[DataFrame], DataFrame]

    MANIFEST = _PartsManifest

    def create(self, like: DataFrame) -> None:
        """Create an empty table with the columns of ``like`` if the table does not exist."""
        if not (manifest := self._manifest()).version:
            self._publish(manifest, schema=self.combine(like).schema.jsonValue())

    def merge(
        self, rows: DataFrame, load: str, sequence: int = 0, one_per_key: bool = False
    ) -> bool:
        """Merge ``rows`` and return True, or return False if this ``load`` and ``sequence`` are already committed.

        Set ``one_per_key`` to avoid a shuffle when the rows are already unique by key.
        """
        current = self._manifest()
        if self._holds(current, load, sequence):
            return False
        pending = replace(current, loads=current.loads | {load: sequence})
        updated = self._add_part(
            pending, rows if one_per_key else self.combine(rows), []
        )
        while parts_to_compact := _select_parts_to_compact(updated.parts):
            updated = self._add_part(
                updated,
                self.combine(self._scan(updated, parts_to_compact)),
                parts_to_compact,
            )
        return True

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        manifest = self._existing_manifest()
        df = self._scan(manifest, list(manifest.parts))
        return self.combine(df) if len(manifest.parts) > 1 else df

    def unused_parts(self) -> list[str]:
        """List part directories the current version does not reference. Readers of older versions may need them."""
        active_parts = self._manifest().parts
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("part-") and name not in active_parts
        ]

    def _add_part(
        self, manifest: _PartsManifest, rows: DataFrame, superseded: Sequence[str]
    ) -> _PartsManifest:
        """Write and commit ``rows`` as a part that replaces the ``superseded`` parts, or as one new load if none."""
        part_name = f"part-{manifest.new_name()}"
        rows.write.parquet(f"{self.path}/{part_name}")
        parts = {
            name: load_count
            for name, load_count in manifest.parts.items()
            if name not in superseded
        }
        parts[part_name] = sum(manifest.parts[name] for name in superseded) or 1
        return self._publish(manifest, schema=rows.schema.jsonValue(), parts=parts)

    def _scan(self, manifest: _PartsManifest, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))


def _select_parts_to_compact(parts: dict[str, int]) -> list[str]:
    """Return the parts in the lowest tier (by load count) that has reached the compaction threshold."""
    full_tiers = [
        load_count
        for load_count, count in Counter(parts.values()).items()
        if count >= _COMPACTION_THRESHOLD
    ]
    return [
        name
        for name, load_count in parts.items()
        if load_count == min(full_tiers, default=0)
    ]
