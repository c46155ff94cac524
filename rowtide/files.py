"""Helpers for small text files and directory listings on any file system Spark supports.

Table data is always read and written by Spark itself. These helpers manage the associated
metadata files through the session's Hadoop FileSystem API.
"""

from __future__ import annotations

import threading
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but other file systems allow it. This lock
# serializes the existence check and rename across writers in the same process.
_RENAME_LOCK = threading.Lock()


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and host Spark would resolve, for use outside the JVM."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_file_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last file name matching a glob, or None if nothing matches."""
    fs, hadoop_path = _locate(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, so readers never see a partial write.

    Raises:
        FileExistsError: if ``path`` already exists; the existing file is left unchanged.
    """
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _RENAME_LOCK:
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return
    fs.delete(temp_path, False)
    raise (
        FileExistsError(path)
        if fs.exists(hadoop_path)
        else OSError(f"could not create {path}")
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, src_path = _locate(spark, path)
    _, dst_path = _locate(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {path} to {new_path}")


class OwnedPaths:
    """Tracks the paths an object created during this run and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []
        self._lock = threading.RLock()

    def add(self, path: str) -> None:
        with self._lock:
            self._made.append(path)

    def remove_if_own(self, path: str) -> None:
        with self._lock:
            if path in self._made:
                self._made.remove(path)
                fs, hadoop_path = _locate(self._spark, path)
                fs.delete(hadoop_path, True)

    def remove_all(self, but_newest: int = 0) -> None:
        with self._lock:
            while len(self._made) > but_newest:
                self.remove_if_own(self._made[0])
