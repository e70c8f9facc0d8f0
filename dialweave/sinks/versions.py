"""Versioned tables with atomic commits.

Data is written first and becomes visible when a small numbered manifest referencing it is published, so an interrupted
run leaves the table unchanged. The manifest also records committed loads, which makes retries idempotent.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, fields, replace
from typing import Any, ClassVar, Generic, TypeVar

from pyspark.sql import SparkSession

from dialweave import files


@dataclass(frozen=True)
class Manifest:
    version: int = 0
    loads: dict[str, int] = field(default_factory=dict)

    def new_name(self) -> str:
        """Generate a name for the next version's data that is unique across attempts."""
        return f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"


M = TypeVar("M", bound=Manifest)


@dataclass(frozen=True)
class VersionedTable(Generic[M]):
    """A table that supports a single writer and concurrent readers. Nothing is ever deleted."""

    spark: SparkSession
    path: str

    MANIFEST: ClassVar[type[Manifest]]

    def loads(self) -> dict[str, int]:
        """Return the latest committed sequence number for each load name."""
        return self._manifest().loads

    def _holds(self, manifest: M, load: str, sequence: int) -> bool:
        latest = manifest.loads.get(load, -1)
        if sequence < latest:
            raise ValueError(
                f"{self.path} already holds batch {latest} of {load!r} and cannot take {sequence}"
            )
        return sequence == latest

    def _publish(self, manifest: M, **changes: Any) -> M:
        updated = replace(manifest, version=manifest.version + 1, **changes)
        files.publish_text(
            self.spark,
            self._manifest_path(updated.version),
            json.dumps(asdict(updated)),
        )
        return updated

    def _existing_manifest(self) -> M:
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"no stored table at {self.path}")
        return manifest

    def _manifest(self) -> M:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        version, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if not version:
            return self.MANIFEST()
        payload = json.loads(files.read_text(self.spark, self._manifest_path(version)))
        field_names = [f.name for f in fields(self.MANIFEST)]
        if not payload.keys() >= set(field_names):
            raise ValueError(f"{self.path} holds another kind of table")
        return self.MANIFEST(**{name: payload[name] for name in field_names})

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"
