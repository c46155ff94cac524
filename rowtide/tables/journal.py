"""A small JSON document that is updated atomically by writing numbered versions."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import SparkSession

from rowtide import files

RETAINED_VERSIONS = 20


class Journal:
    """Stores a document as immutable version files in a directory. The latest one is current.

    Each instance deletes the old versions it wrote, so files don't accumulate during a long run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._own = files.OwnedPaths(spark)
        self._read_text = lru_cache(maxsize=1)(partial(files.read_text, spark))

    def read(self) -> dict | None:
        """Return the current document, or None if it has never been written."""
        return self._read(self._newest())

    def update(self, update_fn: Callable[[dict | None], dict]) -> dict:
        """Replace the document with ``update_fn(document)``, using optimistic concurrency.

        If another writer commits first, ``update_fn`` is retried with that writer's version.
        """
        while True:
            version = self._newest()
            document = update_fn(self._read(version))
            if self._newest() != version:
                continue
            try:
                files.create_text_file_atomically(
                    self._spark, self._path(version + 1), json.dumps(document)
                )
            except FileExistsError:
                continue
            self._own.add(self._path(version + 1))
            self._own.remove_all(but_newest=RETAINED_VERSIONS)
            return document

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def _newest(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        file_name = files.get_last_file_name(self._spark, f"{self._folder}/*.json")
        return int(file_name.removesuffix(".json")) if file_name else 0

    def _read(self, version: int) -> dict | None:
        return json.loads(self._read_text(self._path(version))) if version else None
