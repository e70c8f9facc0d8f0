"""Utilities for small control files and directory listings on any file system Spark is configured to access."""

from __future__ import annotations

import hashlib
import re
import uuid
from contextlib import closing
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` URI to an Arrow file system and path for executors, which have no SparkSession."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def partition_dir_name(column: str, value: str) -> str:
    """Return the Hive-style partition directory name that Spark uses for ``column`` and ``value``."""
    escaped = re.sub(
        r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""",
        lambda match: f"%{ord(match[0]):02X}",
        value,
    )
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    file_system, target = _resolve(spark, path)
    return file_system.makeQualified(target).toString()


def overlap(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Check whether ``folder`` equals, contains or is nested under the path ``pattern`` or any of its glob matches."""
    file_system, target = _resolve(spark, pattern)
    matches = [
        status.getPath().toString() for status in file_system.globStatus(target) or []
    ]
    folder_prefix = qualify_path(spark, folder).rstrip("/") + "/"
    pattern_prefixes = (
        path.rstrip("/") + "/" for path in [qualify_path(spark, pattern), *matches]
    )
    return any(
        folder_prefix.startswith(prefix) or prefix.startswith(folder_prefix)
        for prefix in pattern_prefixes
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve(spark, path)
    return file_system.isFile(target)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``, or 0 if it does not exist."""
    file_system, target = _resolve(spark, folder)
    return (
        file_system.getContentSummary(target).getLength()
        if file_system.exists(target)
        else 0
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, target = _resolve(spark, folder)
    if not file_system.exists(target):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(target)
    )


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename ``path``. Raise ``FileExistsError`` if the destination already exists."""
    (file_system, source), (_, target) = _resolve(spark, path), _resolve(spark, to)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target):
        raise FileExistsError(to)
    if not file_system.rename(source, target):
        raise OSError(f"could not move {path} to {to}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, target = _resolve(spark, path)
    with closing(file_system.open(target)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing and renaming a temporary file. Fail if ``path`` already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, target = _resolve(spark, temp_path)
    with closing(file_system.create(target, False)) as stream:
        stream.write(content)
    move(spark, temp_path, path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under ``path`` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    summary = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(repr(tuple(summary)).encode()).hexdigest()[:16]
