"""A Parquet-backed table that commits each batch atomically with its offset.

Plain Parquet has no transactions, so each write goes to a new directory, a *part*, and becomes
visible only once the table's manifest lists it. The manifest also stores the table's current
offset, so rows and offset are committed together, and readers never see a partial write. Every
part of a bucketed table has one subdirectory per bucket.
"""

from __future__ import annotations

import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowtide import files
from rowtide.operators.frames import union_by_name
from rowtide.tables.journal import Journal
from rowtide.tables.manifest import BUCKET, Manifest, Part

PARTS_PER_MERGE = 16
# How long a replaced part is retained so that in-flight queries can still read it.
GRACE_SECONDS = 3600

PART_NO = "_part_no"


class StoredTable:
    """An append-only table. Subclasses define how rows with the same key are merged."""

    # A part is compacted only once this many times its size has been appended after it. This keeps
    # both the number of rewrites per row and the number of parts logarithmic.
    _GROWTH_PER_MERGE = 4

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._journal = Journal(spark, f"{self.path}/manifest")
        self._own = files.OwnedPaths(spark)
        self._retired: deque[tuple[float, Part]] = deque()

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    @property
    def exists(self) -> bool:
        return self._journal.read() is not None

    @property
    def manifest(self) -> Manifest:
        """The table's current definition and list of parts."""
        manifest_json = self._journal.read()
        if manifest_json is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return Manifest.from_json(manifest_json)

    @property
    def offset(self) -> str | None:
        """The last source offset committed to the table, if any."""
        return (self._journal.read() or {}).get("offset")

    def create(
        self, rows: DataFrame | StructType, *, offset: str | None = None
    ) -> Self:
        """Create the table from ``rows``, or create an empty table if given a schema.

        An existing table at this path is replaced, but its files are not deleted.
        """
        return self._define(rows, offset=offset)

    def read(self, *, with_bucket: bool = False) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``with_bucket`` adds each row's ``bucket_no``. Filtering on it enables partition pruning.
        """
        manifest = self.manifest
        df = self._visible(manifest, self._combined(manifest))
        return df if with_bucket or not manifest.buckets else df.drop(BUCKET)

    def append(self, rows: DataFrame, offset: str | None = None) -> None:
        """Append ``rows`` and advance the offset. Cost scales with batch size, not table size."""
        part = self._write_part(self.manifest, rows)
        self._merge_if_due(self._add_part(part, offset))

    @contextmanager
    def draft(self, rows: DataFrame, by: str) -> Iterator[DraftParts]:
        """Stage one part per value of the integer column ``by``, in a single Spark job.

        The table is unchanged until a part is appended. Uncommitted parts are deleted on exit.
        """
        manifest = self.manifest
        staging_id = uuid.uuid4().hex
        parts = {}
        staging_dir = self._folder(staging_id)
        staged = DraftParts(self, manifest, parts)
        self._own.add(staging_dir)
        try:
            self._write(manifest, rows, staging_dir, by)
            for entry in files.list_file_names(self.spark, staging_dir):
                if entry.startswith(f"{by}="):
                    part_number = int(entry.removeprefix(f"{by}="))
                    part_name = uuid.uuid4().hex
                    files.rename(
                        self.spark, f"{staging_dir}/{entry}", self._folder(part_name)
                    )
                    parts[part_number] = self._own_part(part_name)
            yield staged
        finally:
            self._own.remove_if_own(staging_dir)
            for part_number in parts.keys() - staged.appended:
                self._own.remove_if_own(self._folder(parts[part_number].name))

    def tidy(self) -> None:
        """Compact parts if enough have accumulated, as :meth:`append` does automatically."""
        self._merge_if_due(self.manifest)

    def advance(self, offset: str) -> None:
        """Advance the offset past a range with no rows for this table, without adding a part."""
        self._commit(lambda old: replace(old, offset=offset))

    def rewrite(self, rows: DataFrame, offset: str | None = None) -> None:
        """Overwrite all rows in one commit. Use this for changes about as large as the table."""
        manifest = self.manifest
        part = self._write_part(manifest, rows)
        self._commit(
            lambda old: replace(old, parts=(part,), offset=offset or old.offset)
        )
        self._retire(manifest.parts)

    def compact(self) -> None:
        """Compact the table into a single part."""
        manifest = self.manifest
        if len(manifest.parts) > 1:
            self._merge_parts(manifest, first=0)

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add any ``fields`` missing from the schema. New columns are null in existing rows."""

        def evolve_schema(old: Manifest) -> Manifest:
            existing_names = {name.lower() for name in old.schema.names}
            new_fields = [
                field for field in fields if field.name.lower() not in existing_names
            ]
            return replace(
                old, schema=StructType([*old.schema, *new_fields]).toNullable()
            )

        self._commit(evolve_schema)

    def forget_offset(self) -> None:
        """Reset the offset so that the whole change log is replayed into the table."""
        self._commit(lambda old: replace(old, offset=None))

    def remove_retired(self, grace_seconds: float = 0) -> None:
        """Delete parts this instance wrote and then replaced at least ``grace_seconds`` ago."""
        while self._retired and time.monotonic() - self._retired[0][0] >= grace_seconds:
            self._own.remove_if_own(self._folder(self._retired.popleft()[1].name))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by earlier runs, safe to delete while no run is active."""
        active_names = {part.name for part in self.manifest.parts}
        dir_names = files.list_file_names(self.spark, f"{self.path}/parts")
        return [
            self._folder(name) for name in sorted(dir_names) if name not in active_names
        ]

    def _file_schema(self, manifest: Manifest) -> StructType:
        return StructType(list(manifest.schema))

    def _combine(self, manifest: Manifest, parts: list[DataFrame]) -> DataFrame:
        """Merge consecutive parts into one DataFrame."""
        return union_by_name(parts)

    def _collapse(self, manifest: Manifest, rows: DataFrame) -> DataFrame:
        """Like :meth:`_combine`, but for one DataFrame of all parts, tagged with ``PART_NO``."""
        return self._combine(manifest, [rows.drop(PART_NO)])

    def _visible(self, manifest: Manifest, rows: DataFrame) -> DataFrame:
        """Filter out rows that exist only to cancel rows in earlier parts, such as tombstones."""
        return rows

    def _folder(self, part_name: str) -> str:
        return f"{self.path}/parts/{part_name}"

    def _commit(self, update_fn: Callable[[Manifest], Manifest]) -> Manifest:
        committed = self._journal.update(
            lambda old: update_fn(Manifest.from_json(old)).to_json()
        )
        return Manifest.from_json(committed)

    def _define(self, rows: DataFrame | StructType, **manifest_fields: Any) -> Self:
        schema = rows if isinstance(rows, StructType) else rows.schema
        manifest = Manifest(schema.toNullable(), **manifest_fields)
        if isinstance(rows, DataFrame):
            manifest = replace(manifest, parts=(self._write_part(manifest, rows),))
        self._journal.update(lambda _: manifest.to_json())
        return self

    def _add_part(self, part: Part, offset: str | None) -> Manifest:
        return self._commit(
            lambda old: replace(
                old, parts=(*old.parts, part), offset=offset or old.offset
            )
        )

    def _write_part(self, manifest: Manifest, rows: DataFrame) -> Part:
        part_name = uuid.uuid4().hex
        self._write(manifest, rows, self._folder(part_name))
        return self._own_part(part_name)

    def _write(
        self, manifest: Manifest, rows: DataFrame, path: str, *partition_by: str
    ) -> None:
        input_cols = {name.lower() for name in rows.columns}
        if missing := [
            name for name in manifest.schema.names if name.lower() not in input_cols
        ]:
            raise ValueError(
                f"the rows for {self} lack these columns: {', '.join(missing)}"
            )
        partition_fields = [rows.schema[name] for name in partition_by]
        rows = rows.to(StructType([*self._file_schema(manifest), *partition_fields]))
        if buckets := manifest.buckets:
            partition_by = (*partition_by, BUCKET)
            # Rebalancing splits skewed buckets across tasks and coalesces small ones.
            rows = rows.withColumn(BUCKET, buckets.of(buckets.column)).hint(
                "rebalance", *partition_by
            )
        rows.write.parquet(path, partitionBy=list(partition_by) or None)

    def _own_part(self, name: str) -> Part:
        self._own.add(self._folder(name))
        return Part(name, files.size_in_bytes(self.spark, self._folder(name)))

    def _read_part(self, manifest: Manifest, part: Part | None) -> DataFrame:
        """Read a part, with its bucket column if bucketed. ``None`` gives an empty DataFrame."""
        paths = [self._folder(part.name)] if part else []
        schema = self._file_schema(manifest)
        if manifest.buckets:
            schema = schema.add(BUCKET, "integer")
        return self.spark.read.schema(schema).parquet(*paths)

    def _combined(self, manifest: Manifest) -> DataFrame:
        part_dfs = [
            self._read_part(manifest, part) for part in manifest.parts or [None]
        ]
        return part_dfs[0] if len(part_dfs) == 1 else self._combine(manifest, part_dfs)

    def _scan_parts(self, manifest: Manifest, parts: Sequence[Part]) -> DataFrame:
        """Read ``parts`` in a single scan, with a ``PART_NO`` column but no bucket column."""
        part_names = [part.name for part in parts]
        reader = self.spark.read.schema(self._file_schema(manifest))
        df = reader.parquet(*map(self._folder, part_names), recursiveFileLookup=True)
        rel_path = F.substring_index(
            df.metadataColumn("_metadata")["file_path"], "/parts/", -1
        )
        part_name = F.substring_index(rel_path, "/", 1)
        return df.withColumn(PART_NO, F.array_position(F.lit(part_names), part_name))

    def _merge_if_due(self, manifest: Manifest) -> None:
        sizes = [part.n_bytes for part in manifest.parts]
        for first in range(len(sizes) - PARTS_PER_MERGE + 1):
            if sizes[first] * self._GROWTH_PER_MERGE <= sum(sizes[first + 1 :]):
                self._merge_parts(manifest, first)
                break

    def _merge_parts(self, manifest: Manifest, first: int) -> None:
        """Compact the parts from index ``first`` onward into a single part."""
        older_parts = manifest.parts[:first]
        parts_to_merge = manifest.parts[first:]
        merged_df = self._collapse(manifest, self._scan_parts(manifest, parts_to_merge))
        keep_tombstones = older_parts or manifest.version_by
        if not keep_tombstones:
            merged_df = self._visible(manifest, merged_df)
        merged_part = self._write_part(manifest, merged_df)

        def replace_parts(current: Manifest) -> Manifest:
            n_parts = len(manifest.parts)
            if current.parts[:n_parts] != manifest.parts:
                raise RuntimeError(f"another writer has rewritten {self}")
            return replace(
                current, parts=(*older_parts, merged_part, *current.parts[n_parts:])
            )

        self._commit(replace_parts)
        self._retire(parts_to_merge)

    def _retire(self, parts: Sequence[Part]) -> None:
        self._retired.extend((time.monotonic(), part) for part in parts)
        self.remove_retired(GRACE_SECONDS)


class DraftParts:
    """The numbered parts that :meth:`StoredTable.draft` has staged for a table."""

    def __init__(
        self, table: StoredTable, manifest: Manifest, parts: Mapping[int, Part]
    ) -> None:
        self.table = table
        self.appended: set[int] = set()
        self._manifest = manifest
        self._parts = parts

    def fit(self, manifest: Manifest) -> bool:
        """Return whether the table definition is unchanged since the parts were staged."""
        return (
            replace(self._manifest, parts=manifest.parts, offset=manifest.offset)
            == manifest
        )

    def append(self, part_number: int, offset: str) -> None:
        """Commit the given staged part, if it exists, and advance the offset. Runs no Spark job."""
        self.appended.add(part_number)
        if part := self._parts.get(part_number):
            self.table._add_part(part, offset)
        else:
            self.table.advance(offset)
