"""Sinks that maintain plain Parquet tables in the Spark catalog, queryable by name from SQL.

A table's key columns and offset are stored as table properties. Plain Parquet doesn't support
merges, so the replica is fully rewritten on every batch and works best with large batches. For
small batches, see :class:`~rowtide.streaming.sinks.ReplicaSink`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide import files
from rowtide.layout import ChangeLayout
from rowtide.operators.apply import apply_changes
from rowtide.streaming.batch import Batch, Sink, get_sink_targets
from rowtide.tables import Buckets

KEYS_PROPERTY = "rowtide.key_columns"
OFFSET_PROPERTY = "rowtide.offset"


class CatalogTable:
    """The catalog table ``database.name`` (case-insensitive), stored under ``base_path``."""

    def __init__(self, spark: SparkSession, name: str, base_path: str) -> None:
        self.spark = spark
        self.name = name.lower()
        self.targets = [self]
        self._folder = base_path

    @property
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    @property
    def offset(self) -> str | None:
        return self._property(OFFSET_PROPERTY)

    def forget_offset(self) -> None:
        self._set_property(OFFSET_PROPERTY, "")

    def _create_database(self) -> None:
        if database := self.name.rpartition(".")[0]:
            location = _quote_sql_string(self._folder)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )

    def _new_location(self) -> str:
        return f"{self._folder}/{self.name}-{uuid.uuid4().hex}"

    def _property(self, name: str) -> str | None:
        return (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(name)
            or None
        )

    def _set_property(self, name: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{name}' = {_quote_sql_string(value)})"
        )

    def _unseen(self, batch: Batch) -> DataFrame | None:
        offset = self.offset
        if batch.leaves_gap_after(offset):
            raise RuntimeError(f"{self.name} would miss the changes after {offset}")
        return batch.beyond(offset)


class CatalogReplica(CatalogTable):
    """A sink that keeps a bucketed table in sync with the source's current rows.

    Each version is written to a new directory, and the table location is then switched to it.
    Readers see the table either before or after a batch, and a failed write leaves it unchanged.
    """

    def __init__(self, spark: SparkSession, name: str, base_path: str) -> None:
        super().__init__(spark, name, base_path)
        self._versions = files.OwnedPaths(spark)

    @property
    def keys(self) -> list[str]:
        if not (keys := self._property(KEYS_PROPERTY)):
            raise ValueError(
                f"{self.name} doesn't name its key in the property {KEYS_PROPERTY}"
            )
        return keys.split(",")

    def create(self, rows: DataFrame, keys: Sequence[str], buckets: Buckets) -> None:
        self._create_database()
        self._write_version(rows, self.name, buckets)
        self._set_property(KEYS_PROPERTY, ",".join(keys))

    def __call__(self, batch: Batch) -> None:
        if (new_changes := self._unseen(batch)) is None:
            return
        layout = ChangeLayout.detect(new_changes.columns, self.keys)
        merged = apply_changes(self.spark.table(self.name), new_changes, layout)
        # Spark only writes bucketed data to tables. Dropping an external table keeps its files.
        staging_table = f"{self.name}_draft_{uuid.uuid4().hex}"
        location = self._write_version(merged, staging_table, self._buckets())
        self.spark.sql(f"DROP TABLE {staging_table}")
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(location)}"
        )
        self._set_property(OFFSET_PROPERTY, batch.offset)
        # Retain the previous version for in-flight queries.
        self._versions.remove_all(but_newest=2)

    def _buckets(self) -> Buckets:
        info = dict(
            row[:2]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        )
        return Buckets(info["Bucket Columns"].strip("[`]"), int(info["Num Buckets"]))

    def _write_version(self, rows: DataFrame, table_name: str, buckets: Buckets) -> str:
        location = self._new_location()
        bucket = F.pmod(F.hash(buckets.column), buckets.n_buckets)
        # Rebalancing splits large buckets across tasks and coalesces small ones.
        rebalanced = (
            rows.withColumn("_bucket", bucket)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        writer = rebalanced.write.bucketBy(buckets.n_buckets, buckets.column)
        writer.saveAsTable(table_name, "parquet", path=location)
        self._versions.add(location)
        return location


class CatalogHistory(CatalogTable):
    """A sink that stores every change, partitioned by the batch's end offset, ``batch_end``.

    A retried batch overwrites its own partition, so it never creates duplicates.
    """

    def create(self, schema: StructType) -> None:
        self._create_database()
        self.spark.sql(f"""
            CREATE TABLE {self.name} ({schema.toNullable().toDDL()}, batch_end string)
            USING parquet PARTITIONED BY (batch_end) LOCATION {_quote_sql_string(self._new_location())}
        """)

    def forget_offset(self) -> None:
        """Keep the offset, since replaying the log would otherwise duplicate the history."""

    def __call__(self, batch: Batch) -> None:
        if (new_changes := self._unseen(batch)) is None:
            return
        partition = (
            f"{self.name} PARTITION (batch_end = {_quote_sql_string(batch.offset)})"
        )
        self.spark.sql(
            f"INSERT OVERWRITE {partition} BY NAME SELECT * FROM {{rows}}",
            rows=new_changes,
        )
        self._set_property(OFFSET_PROPERTY, batch.offset)

    def partition(self, batch_end: str) -> DataFrame:
        """Return the changes from the batch whose end offset is ``batch_end``."""
        return self.spark.table(self.name).filter(F.col("batch_end") == batch_end)


class HistoryFirstSink:
    """Appends each batch to ``history``, then reads it back and passes it to ``sink``.

    Every read from the source may scan the whole log, whereas the history partition holds only the
    batch's rows. If the history already had some of them, or stores them with different data types,
    ``sink`` reads from the source instead.
    """

    def __init__(self, history: CatalogHistory, sink: Sink) -> None:
        self.targets = [history, *get_sink_targets(sink)]
        self._history = history
        self._sink = sink

    def __call__(self, batch: Batch) -> None:
        is_new = batch.beyond(self._history.offset) is batch.rows
        self._history(batch)
        if is_new:
            history_rows = self._history.partition(batch.offset).select(
                batch.rows.columns
            )
            if history_rows.dtypes == batch.rows.dtypes:
                batch = replace(batch, rows=history_rows)
        self._sink(batch)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
