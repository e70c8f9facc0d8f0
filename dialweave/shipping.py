"""Make this package importable in the executors' Python workers, wherever the application was started."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from dialweave.files import write_bytes_atomically
from dialweave.scratch import new_scratch_path

_ARCHIVE_NAME = "dialweave-tasks.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute the package's sources to all current and future executors, once per application."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive, which ``--py-files`` has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
    write_bytes_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
