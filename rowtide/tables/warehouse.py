"""The root directory for a deployment's tables, offsets and checkpoints."""

from __future__ import annotations

from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import SparkSession

from rowtide.scratch import new_folder
from rowtide.tables.journal import Journal
from rowtide.tables.keyed import KeyedTable, TotalsTable
from rowtide.tables.offsets import OffsetTable
from rowtide.tables.stored import StoredTable


class Warehouse:
    """Resolves tables by case-insensitive name under one ``root``.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``, which is suitable for a
    one-off run. Streams that need to resume must use the same ``root`` on every run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else new_folder(spark, "warehouse")
        self.offsets = OffsetTable(spark, f"{self.root}/offsets")

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self._path("tables", name.lower()))

    def keyed_table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, self._path("tables", name.lower()))

    def totals_table(self, name: str) -> TotalsTable:
        return TotalsTable(self.spark, self._path("tables", name.lower()))

    def quarantine(self, target_name: str) -> StoredTable:
        """Return the quarantine table for changes that couldn't be applied to a target."""
        return StoredTable(self.spark, self._path("quarantine", target_name.lower()))

    def report(self, name: str) -> Journal:
        """Return the journal that stores the metrics of a job's latest run."""
        return Journal(self.spark, self._path("reports", name))

    def checkpoint_folder(self, app_name: str, source_name: str) -> str:
        return self._path("checkpoints", app_name, source_name)

    def output_folder(self, name: str) -> str:
        """Return the path for plain Parquet output, such as exports. Jobs won't overwrite it."""
        return self._path("output", name)

    def run_folder(self, name: str) -> str:
        """Return a new timestamped output path for a periodic job. Paths sort chronologically."""
        return self._path("output", name, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")

    def _path(self, *segments: str) -> str:
        return "/".join([self.root, *[quote(segment, safe="") for segment in segments]])
