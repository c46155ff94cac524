"""Binary file I/O on shared storage from Spark tasks, using Arrow filesystems."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Self

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame


class AtomicFileWriter:
    """Writes a content-addressed file, committing it only if the ``with`` block succeeds.

    A retried task either rewrites an identical file or writes one with a different name. In both
    cases, the name reported by a task attempt refers to the bytes that attempt wrote.
    """

    def __init__(self, folder: str, stem: str, suffix: str) -> None:
        self._fs, self._folder = FileSystem.from_uri(folder)
        self._stem, self._suffix = stem, suffix
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._digest = xxhash.xxh3_64()
        self.size = 0

    @property
    def name(self) -> str:
        return f"{self._stem}-{self._digest.hexdigest()}{self._suffix}"

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def __enter__(self) -> Self:
        self._fs.create_dir(self._folder)
        self._stream = self._fs.open_output_stream(self._draft, compression=None)
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._stream.close()
        if exc_type:
            self._fs.delete_file(self._draft)
        else:
            self._fs.move(self._draft, f"{self._folder}/{self.name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{name}")


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Use as many partitions as files, since Spark underestimates the work behind each row."""
    return files.repartition(max(files.count(), 1))


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[Iterator[T]]:
    """Split a stream into unbuffered batches, ending each once its total size reaches ``limit``."""
    batch_index = batch_size = 0

    def assign_batch(item: T) -> int:
        nonlocal batch_index, batch_size
        if batch_size >= limit:
            batch_index, batch_size = batch_index + 1, 0
        batch_size += size_fn(item)
        return batch_index

    return (batch for _, batch in groupby(items, assign_batch))
