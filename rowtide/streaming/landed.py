"""Streams over change files that a CDC tool writes to a landing directory.

Unlike a polled table, files may contain late, out-of-order or duplicate changes. They are read
with Spark's file source, so the result is a streaming DataFrame that works with any Spark sink.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.layout import ChangeLayout
from rowtide.operators.changes import latest_change_per_key, keyless
from rowtide.operators.skew import top_row_per_key
from rowtide.session import run_concurrently
from rowtide.sources import Source
from rowtide.streaming.batch import Batch
from rowtide.tables import KeyedTable, StoredTable, Warehouse


def read_landed_changes(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or match a glob, oldest first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


@dataclass(frozen=True)
class LandingSink:
    """Writes a polled source's batches to a directory that can be read as a streaming DataFrame.

    This makes the source usable with all of Spark's stateful operators and sinks. Delivery is
    at-least-once: a batch that fails before it is committed may be written twice.
    """

    source: Source
    folder: str

    def __call__(self, batch: Batch) -> None:
        batch.rows.write.parquet(self.folder, mode="append")

    def changes(self) -> DataFrame:
        """Return the landed rows as a stream, which can start before the first batch arrives."""
        self.source.no_rows().write.parquet(self.folder, mode="ignore")
        return read_landed_changes(self.source.spark, self.folder, self.source.schema)


def process_available_files(
    changes: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> None:
    """Run ``write_batch`` on the new files of a :func:`read_landed_changes` stream, then stop."""
    writer = changes.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=checkpoint_path).awaitTermination()


@contextmanager
def independent_copies(
    changes: DataFrame, warehouse: Warehouse, names: Sequence[str]
) -> Iterator[list[StreamingQuery]]:
    """Start one query per name, each copying the stream to that name's output directory.

    Each query has its own checkpoint, so it receives every row and progresses independently. All
    queries are stopped on exit.
    """
    with ExitStack() as stack:
        queries = []
        for name in names:
            query = changes.writeStream.format("parquet").start(
                warehouse.output_folder(name),
                checkpointLocation=warehouse.checkpoint_folder("copy", name),
            )
            stack.callback(query.stop)
            queries.append(query)
        yield queries


@dataclass(frozen=True)
class DeduplicatedHistory:
    """A ``foreachBatch`` function that appends each change once, even if late or redelivered.

    Changes are deduplicated against the table itself, so there is no streaming state to grow
    unbounded or expire, and retries are idempotent. Only the table's position columns within the
    batch's offset range are read, and they aren't shuffled when the batch is small.
    """

    table: StoredTable
    layout: ChangeLayout

    def __call__(self, changes: DataFrame, _batch_id: int) -> None:
        lsn = self.layout.lsn
        position = self.layout.position
        deduplicated = top_row_per_key(changes, position, [F.col(lsn)])
        if not self.table.exists:
            self.table.create(deduplicated)
            return
        min_lsn, max_lsn = changes.agg(F.min(lsn), F.max(lsn)).first()
        if min_lsn is not None:
            in_range = self.table.read().filter(
                F.col(lsn).between(F.lit(min_lsn), F.lit(max_lsn))
            )
            existing = in_range.join(
                changes.select(position).distinct(), position, "left_semi"
            )
            self.table.append(deduplicated.join(existing, position, "left_anti"))


@dataclass(frozen=True)
class UnorderedReplica:
    """A ``foreachBatch`` function that merges possibly out-of-order changes into a keyed table.

    The table must be versioned by log position. It then tracks the last change applied to each key,
    including deleted keys, so a stale change can't overwrite a row or restore a deleted one.
    """

    table: KeyedTable
    layout: ChangeLayout
    quarantine: StoredTable

    def __post_init__(self) -> None:
        if list(self.table.manifest.version_by) != self.layout.position:
            raise ValueError(f"{self.table} isn't versioned by {self.layout.position}")

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        layout = self.layout
        quarantine_sink = DeduplicatedHistory(self.quarantine, self.layout)
        actions = [
            partial(
                self.table.merge,
                latest_change_per_key(changes, layout),
                layout.is_delete,
            ),
            partial(quarantine_sink, keyless(changes, layout), batch_id),
        ]
        run_concurrently(changes.sparkSession, actions)
