"""Merge-on-read tables with one row per key.

Rewriting a large table for every small batch would make a stream's cost grow with the table.
Instead, each batch is written as a separate part, and parts are merged by key on read or during
compaction. Each part has at most one row per key, so the merge has no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.values import typed_literal
from rowtide.operators.frames import union_by_name
from rowtide.operators.skew import top_row_per_key
from rowtide.tables.manifest import BUCKET, Buckets, Manifest
from rowtide.tables.stored import PART_NO, DraftParts, StoredTable

_DELETED = "_deleted"


class KeyedTable(StoredTable):
    """A table that supports upserts and deletes by key."""

    _GROWTH_PER_MERGE = 1

    def create(
        self,
        rows: DataFrame | StructType,
        keys: Sequence[str],
        *,
        version_by: Sequence[str] = (),
        buckets: Buckets | None = None,
        offset: str | None = None,
    ) -> Self:
        """Create the table from ``rows`` (one per key), or an empty table if given a schema.

        Any existing table at this path is replaced. With ``version_by``, a row never replaces a row
        or tombstone with a higher version in those columns, so rows may arrive out of order.
        """
        if not keys or (buckets and buckets.column not in keys):
            raise ValueError(
                "a keyed table needs a key, which must include the bucket column"
            )
        return self._define(
            rows,
            keys=tuple(keys),
            version_by=tuple(version_by),
            buckets=buckets,
            offset=offset,
        )

    @property
    def keys(self) -> tuple[str, ...]:
        return self.manifest.keys

    def put(self, rows: DataFrame, offset: str | None = None) -> None:
        """Upsert ``rows`` (one per key), replacing matching rows in full."""
        self.append(rows, offset)

    def merge(
        self, rows: DataFrame, is_delete: Column, offset: str | None = None
    ) -> None:
        """Merge ``rows`` (one per key) in one commit: delete where ``is_delete``, else upsert."""
        self.append(rows.withColumn(_DELETED, is_delete), offset)

    def draft_merges(
        self, rows: DataFrame, is_delete: Column, batch_column: str
    ) -> AbstractContextManager[DraftParts]:
        """Like :meth:`draft`, but prepare one :meth:`merge` per value of ``batch_column``."""
        return self.draft(rows.withColumn(_DELETED, is_delete), batch_column)

    def delete(self, rows: DataFrame, offset: str | None = None) -> None:
        """Delete the rows whose key is in ``rows``. Non-key columns are ignored."""
        keys = list(self.keys)
        matched_df = self.read().join(rows.select(keys).distinct(), keys, "left_semi")
        self.merge(matched_df, F.lit(True), offset)

    def lookup(self, **filters: object) -> DataFrame:
        """The rows with the given column values. Naming the bucket column reads one bucket."""
        schema = self.manifest.schema
        buckets = self.manifest.buckets
        df = self.read(with_bucket=True)
        for name, value in filters.items():
            literal = typed_literal(value, schema[name].dataType)
            df = df.filter(F.col(name) == literal)
            if buckets and name == buckets.column:
                df = df.filter(F.col(BUCKET) == buckets.of(literal))
        return df.select(schema.names)

    def rows_with_keys(
        self, keys_df: DataFrame, *, with_deleted: bool = False
    ) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, filtering each part before merging.

        ``with_deleted`` includes the tombstones that a versioned table keeps for deleted rows.
        """
        manifest = self.manifest
        keys = list(manifest.keys)
        parts = manifest.parts or [None]
        part_dfs = [
            self._read_part(manifest, part).join(keys_df, keys, "left_semi")
            for part in parts
        ]
        merged_df = (
            part_dfs[0] if len(part_dfs) == 1 else self._combine(manifest, part_dfs)
        )
        result_df = merged_df if with_deleted else self._visible(manifest, merged_df)
        return result_df.select(manifest.schema.names)

    def _file_schema(self, manifest: Manifest) -> StructType:
        return super()._file_schema(manifest).add(_DELETED, "boolean")

    def _combine(self, manifest: Manifest, part_dfs: list[DataFrame]) -> DataFrame:
        keys = [*manifest.keys, BUCKET] if manifest.buckets else list(manifest.keys)

        def merge_parts(dfs: list[DataFrame]) -> DataFrame:
            union_df = union_by_name(
                df.withColumn(PART_NO, F.lit(i)) for i, df in enumerate(dfs)
            )
            return _newest(manifest, union_df, keys)

        if manifest.version_by:
            return merge_parts(part_dfs)
        # The base part is not shuffled as long as the delta keys are small enough to broadcast.
        base_df, *delta_dfs = part_dfs
        unchanged_df = base_df.join(union_by_name(delta_dfs), keys, "left_anti").select(
            base_df.columns
        )
        return unchanged_df.unionByName(merge_parts(delta_dfs))

    def _collapse(self, manifest: Manifest, rows: DataFrame) -> DataFrame:
        # Spark sorts fastest on a high-cardinality column, which the last key column usually is.
        return _newest(manifest, rows, manifest.keys[::-1])

    def _visible(self, manifest: Manifest, rows: DataFrame) -> DataFrame:
        return rows.filter(f"{_DELETED} IS NOT TRUE").drop(_DELETED)


class TotalsTable(StoredTable):
    """A table that aggregates appended rows by key, summing each measure column.

    Negative amounts retract earlier ones, and keys whose totals are all zero are omitted. Null is
    a valid key value.
    """

    _GROWTH_PER_MERGE = 1

    def create(
        self,
        rows: DataFrame | StructType,
        keys: Sequence[str],
        *,
        offset: str | None = None,
    ) -> Self:
        """Create the table from the totals of ``rows``, or an empty table if given a schema."""
        if isinstance(rows, DataFrame):
            rows = self._combine(Manifest(rows.schema, tuple(keys)), [rows])
        return self._define(rows, keys=tuple(keys), offset=offset)

    def append(self, rows: DataFrame, offset: str | None = None) -> None:
        """Add the amounts in ``rows`` to the totals of their keys."""
        super().append(self._combine(self.manifest, [rows]), offset)

    def negated(self, rows: DataFrame) -> DataFrame:
        """Return retractions for ``rows`` by negating their measure columns."""
        return rows.withColumns(
            {name: F.negative(name) for name in _measure_columns(self.manifest)}
        )

    def _combine(self, manifest: Manifest, part_dfs: list[DataFrame]) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in _measure_columns(manifest)]
        return union_by_name(part_dfs).groupBy(*manifest.keys).agg(*sum_exprs)

    def _visible(self, manifest: Manifest, rows: DataFrame) -> DataFrame:
        return rows.filter(
            reduce(or_, [F.col(name) != 0 for name in _measure_columns(manifest)])
        )


def _newest(manifest: Manifest, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    order_by = [F.desc(name) for name in (*manifest.version_by, PART_NO)]
    return top_row_per_key(rows, keys, order_by).drop(PART_NO)


def _measure_columns(manifest: Manifest) -> list[str]:
    return [name for name in manifest.schema.names if name not in manifest.keys]
