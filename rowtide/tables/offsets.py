"""Track the last committed offset for each application and source table."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.apply import delete_keys, upsert
from rowtide.tables.journal import Journal

KEY = ("app_name", "table_name")
SCHEMA = "app_name string, table_name string, last_offset string"

_EMPTY_STATE = {"part": None, "recent": []}


class OffsetTable:
    """Stores the last consumed offset as a string, keyed by application and table name.

    Names are matched exactly. Streams commit after every batch, so their rows are stored in the
    manifest, where updates need no Spark job; bulk writes go to Parquet. A failed commit raises
    and leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/manifest")

    @property
    def exists(self) -> bool:
        return self._journal.read() is not None

    def create_if_missing(self) -> None:
        if not self.exists:
            self._journal.update(lambda manifest: manifest or _EMPTY_STATE)

    def read(self) -> DataFrame:
        return self._rows(self._journal.read() or _EMPTY_STATE)

    def get(self, app_name: str, table_name: str) -> str | None:
        """Return the stored offset for the application and table, or None."""
        manifest = self._journal.read() or _EMPTY_STATE
        for entry in manifest["recent"]:
            if _pair(entry) == (app_name, table_name):
                return entry["last_offset"]
        if manifest["part"] is None:
            return None
        matches_key = (F.col("app_name") == app_name) & (
            F.col("table_name") == table_name
        )
        row = self._read_part(manifest["part"]).filter(matches_key).first()
        return row.last_offset if row else None

    def commit(self, app_name: str, table_name: str, offset: str) -> None:
        """Upsert the offset for the application and table."""
        self._record(app_name, table_name, offset)

    def clear(self, app_name: str, table_name: str) -> None:
        """Delete the offset for the application and table."""
        self._record(app_name, table_name, None)

    def commit_all(self, offsets_df: DataFrame) -> None:
        """Atomically upsert the rows of ``offsets_df`` (one per key)."""
        self._rewrite(lambda existing_df: upsert(existing_df, offsets_df, KEY))

    def insert_missing(self, offsets_df: DataFrame) -> None:
        """Like :meth:`commit_all`, but leave existing rows unchanged."""
        self._rewrite(lambda existing_df: upsert(offsets_df, existing_df, KEY))

    def _rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        def write_merged_part(manifest: dict | None) -> dict:
            part_name = uuid.uuid4().hex
            transform(self._rows(manifest or _EMPTY_STATE)).write.parquet(
                self._folder(part_name)
            )
            return {**_EMPTY_STATE, "part": part_name}

        self._journal.update(write_merged_part)

    def _record(self, app_name: str, table_name: str, offset: str | None) -> None:
        entry = {"app_name": app_name, "table_name": table_name, "last_offset": offset}

        def upsert_entry(manifest: dict | None) -> dict:
            manifest = manifest or _EMPTY_STATE
            other_entries = [
                other for other in manifest["recent"] if _pair(other) != _pair(entry)
            ]
            return {**manifest, "recent": [*other_entries, entry]}

        self._journal.update(upsert_entry)

    def _folder(self, part_name: str) -> str:
        return f"{self.path}/parts/{part_name}"

    def _read_part(self, part_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self._folder(part_name))

    def _rows(self, manifest: dict) -> DataFrame:
        entries = F.from_json(
            F.lit(json.dumps(manifest["recent"])), f"array<struct<{SCHEMA}>>"
        )
        recent_df = self.spark.range(1, numPartitions=1).select(F.inline(entries))
        committed_df = recent_df.filter(F.isnotnull("last_offset"))
        if manifest["part"] is None:
            return committed_df
        return delete_keys(self._read_part(manifest["part"]), recent_df, KEY).union(
            committed_df
        )


def _pair(entry: dict) -> tuple[str, str]:
    return entry["app_name"], entry["table_name"]
