"""Metadata for a stored table: its definition, data directories and source offset."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "bucket_no"


class Buckets(NamedTuple):
    """Hash-partitions a table on one column into ``n_buckets`` directories."""

    column: str
    n_buckets: int = 32

    def of(self, value: Column | str) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(self.n_buckets)).cast("int")


class Part(NamedTuple):
    """An immutable Parquet directory within a table, written by a single Spark job."""

    name: str
    n_bytes: int


@dataclass(frozen=True)
class Manifest:
    """Table metadata. ``parts`` are oldest first; ``offset`` is the last source offset written."""

    schema: StructType
    keys: tuple[str, ...] = ()
    version_by: tuple[str, ...] = ()
    buckets: Buckets | None = None
    offset: str | None = None
    parts: tuple[Part, ...] = ()

    def to_json(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: dict) -> Manifest:
        return cls(
            schema=StructType.fromJson(data["schema"]),
            keys=tuple(data["keys"]),
            version_by=tuple(data["version_by"]),
            buckets=Buckets(*data["buckets"]) if data["buckets"] else None,
            offset=data["offset"],
            parts=tuple(Part(*part) for part in data["parts"]),
        )
