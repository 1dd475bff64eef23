"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

# Codec for full-table Parquet files. Snappy, Spark's default, does not compress random IDs.
COMPRESSION = "zstd"


def child(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


@lru_cache(maxsize=32)
def _get_java_class(jvm: Any, name: str) -> Any:
    return getattr(jvm, name)


def _get_hadoop_class(spark: SparkSession, name: str) -> Any:
    return _get_java_class(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob matches any file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Spark's catalog would resolve a relative one against its warehouse directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains anything other than hidden and marker files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return any(
        not status.getPath().getName().startswith(("_", "."))
        for status in fs.listStatus(hadoop_path)
    )


def move_data_files(spark: SparkSession, origin: str, destination: str) -> None:
    """Move data files from ``origin`` to the same relative paths under ``destination``, without overwriting.

    A directory missing from the destination is moved as a whole. Files that were already moved are skipped.
    """
    fs, origin_path = _get_filesystem_and_path(spark, origin)

    def move_recursively(source: Any, target: Any) -> None:
        if not fs.exists(target):
            if not fs.rename(source, target):
                raise OSError(f"Could not move {source.toString()} into {destination}")
            return
        for child_path in _get_hadoop_class(
            spark, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(fs.listStatus(source)):
            if not (name := child_path.getName()).startswith(("_", ".")):
                move_recursively(child_path, target.suffix(f"/{name}"))

    if fs.exists(origin_path):
        move_recursively(origin_path, _get_filesystem_and_path(spark, destination)[1])


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read a single-line UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Atomically replace a single-line file, so an interruption leaves either the old or the new content."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    is_local = fs.getScheme() == "file"
    if is_local:
        # Bypass the checksum sidecar file, which cannot be updated in the same atomic rename.
        fs = fs.getRawFileSystem()
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(line.encode())
    finally:
        stream.close()
    if is_local and fs.rename(temp_path, hadoop_path):
        return
    rename_enum = _get_hadoop_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(
        spark, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_path, options)


class ManagedFolder:
    """A newly created directory with a random name. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._system, hadoop_path = _get_filesystem_and_path(
            spark, child(parent, f"{label}-{uuid.uuid4().hex}")
        )
        self._located = self._system.makeQualified(hadoop_path)
        self._system.mkdirs(self._located)
        self.path: str = self._located.toString()

    def remove(self) -> None:
        self._system.delete(self._located, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._located)
