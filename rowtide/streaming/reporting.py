"""Expose a change stream's row counts and offsets in Spark's progress reports, and persist them.

The query behind a :class:`~rowtide.streaming.ChangeStream` only reads timer ticks, so its progress
has no change metrics. :class:`ReportingSink` routes the rows through a named query, at the cost of
one extra write per batch. This makes them visible to any listener or metrics system on the session.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import StructType

from rowtide import files
from rowtide.scratch import new_folder
from rowtide.streaming.batch import (
    UPCOMING_BATCH_NO,
    Batch,
    Sink,
    UpcomingBatches,
    reads_once,
    get_sink_targets,
)
from rowtide.streaming.landed import read_landed_changes
from rowtide.tables import StoredTable

CHANGE_RANGE = "change_range"
RANGE_FIELDS = {"batch_no": "bigint", "start_offset": "string", "end_offset": "string"}
REPORT_SCHEMA = (
    "stream_name string, batch_no bigint, start_offset string, end_offset string, "
    "n_input_rows bigint, started_at string, duration_ms bigint"
)
REPORTS_PER_WRITE = 100
LAST_EVENT_TIMEOUT_SECONDS = 60
# Splitting a batch across files lets several tasks relay it in parallel.
ROWS_PER_RELAYED_FILE = 13_000

_RANGE = "_range"


class ReportingSink:
    """Forwards each batch to ``sink`` as one micro-batch of a streaming query called ``name``.

    In that query's progress, ``numInputRows`` is the batch's row count, and the observed metric
    ``change_range`` holds its ``batch_no``, ``start_offset`` and ``end_offset``. Each call blocks
    until ``sink`` returns, so the change stream's commit semantics are unchanged. ``template``
    provides the batch schema. When used as a context manager, it stops the query on exit.
    """

    def __init__(self, name: str, sink: Sink, template: DataFrame) -> None:
        self.targets = get_sink_targets(sink)
        self._sink = sink
        self._spark = template.sparkSession
        self._folder = new_folder(self._spark, "relay")
        self._landed = files.OwnedPaths(self._spark)
        self._waiting: Batch | None = None

        schema = _with_range(template, None, None, None).schema
        metrics = [F.max(F.col(_RANGE)[field]).alias(field) for field in RANGE_FIELDS]
        self.query = (
            read_landed_changes(self._spark, f"{self._folder}/batch-*", schema)
            .observe(CHANGE_RANGE, *metrics)
            .drop(_RANGE)
            .writeStream.queryName(name)
            .foreachBatch(self._hand_on)
            .trigger(processingTime="20 milliseconds")
            .start(checkpointLocation=f"{self._folder}/query")
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.query.stop()
        self._landed.remove_all()

    def __call__(self, batch: Batch) -> None:
        start_offset = (
            None if batch.after is None else batch.offset_format.to_text(batch.after)
        )
        staging_path = f"{self._folder}/draft-{batch.number}"
        _with_range(batch.rows, batch.number, start_offset, batch.offset).write.parquet(
            staging_path
        )
        self._relay(batch, staging_path)

    @contextmanager
    def write_ahead(self, upcoming: UpcomingBatches) -> Iterator[Sink]:
        """Stage multiple batches in one job. The query still processes them one at a time."""
        to_text = upcoming.offset_format.to_text
        batch_no = F.col(UPCOMING_BATCH_NO)
        formatted_bounds = [
            [None if offset is None else to_text(offset) for offset in bounds]
            for bounds in upcoming.ranges.values()
        ]
        all_bounds = F.from_json(
            F.lit(json.dumps(formatted_bounds)), "array<array<string>>"
        )
        bounds = F.get(all_bounds, batch_no - min(upcoming.ranges))
        # The partitioned write needs this order. Sort first to keep offset strings out of the sort.
        sorted_rows = upcoming.rows.sortWithinPartitions(UPCOMING_BATCH_NO)
        writer = _with_range(sorted_rows, batch_no, bounds[0], bounds[1]).write
        staging_path = new_folder(self._spark, "drafts")
        temp_paths = files.OwnedPaths(self._spark)
        temp_paths.add(staging_path)

        def relay_batch(batch: Batch) -> None:
            if (
                partition := f"{UPCOMING_BATCH_NO}={batch.number}"
            ) in staged_partitions:
                self._relay(batch, f"{staging_path}/{partition}")
            else:
                self(batch)

        try:
            writer.option("maxRecordsPerFile", ROWS_PER_RELAYED_FILE)
            writer.parquet(staging_path, partitionBy=UPCOMING_BATCH_NO)
            staged_partitions = files.list_file_names(self._spark, staging_path)
            yield relay_batch
        finally:
            temp_paths.remove_all()

    def _relay(self, batch: Batch, staging_path: str) -> None:
        landing_path = f"{self._folder}/batch-{batch.number}"
        self._waiting = batch
        # The rename exposes all files at once, so the query can't split the batch.
        files.rename(self._spark, staging_path, landing_path)
        self._landed.add(landing_path)
        self.query.processAllAvailable()
        # The wait ends early if a trigger listed the directory just before the files arrived.
        while self._waiting and self.query.isActive:
            self.query.processAllAvailable()
        if self._waiting:
            raise RuntimeError(
                f"the query {self.query.name} didn't take batch {batch.number}"
            )
        self._landed.remove_all()

    def _hand_on(self, df: DataFrame, _batch_id: int) -> None:
        batch = replace(self._waiting, rows=df)
        try:
            # Spark counts a row each time it is read, and a sink may read it twice or not at all.
            if not reads_once(self._sink, batch):
                df.persist().count()
            self._sink(batch)
        finally:
            df.unpersist()
        self._waiting = None


class ProgressLog(StreamingQueryListener):
    """A listener that appends the per-batch progress reports of watched queries to ``table``.

    It is registered for the duration of its ``with`` block, and the watched queries must stop
    inside that block. Empty triggers are skipped. Reports are buffered, so the most recent ones are
    lost if the process is killed.
    """

    def __init__(self, table: StoredTable) -> None:
        self._table = table
        self._reports: list[tuple] = []
        self._has_ended: dict[str, threading.Event] = {}

    def __enter__(self) -> Self:
        if not self._table.exists:
            self._table.create(StructType.fromDDL(REPORT_SCHEMA))
        self._table.spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        # Events are asynchronous but ordered, so a query's termination follows all of its reports.
        all_ended = all(
            ended.wait(LAST_EVENT_TIMEOUT_SECONDS) for ended in self._has_ended.values()
        )
        self._table.spark.streams.removeListener(self)
        self._write()
        if not all_ended:
            raise TimeoutError(
                f"{self._table} may lack reports, as not all queries have ended"
            )

    def watch(self, query: StreamingQuery) -> None:
        """Record the progress reports of a :class:`ReportingSink`'s query."""
        self._has_ended[query.runId] = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore start events, which carry no metrics."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if str(progress.runId) in self._has_ended and progress.numInputRows:
            metrics = progress.numInputRows, progress.timestamp, progress.batchDuration
            self._reports.append(
                (progress.name, *progress.observedMetrics[CHANGE_RANGE], *metrics)
            )
            if len(self._reports) >= REPORTS_PER_WRITE:
                self._write()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if ended := self._has_ended.get(str(event.runId)):
            ended.set()

    def _write(self) -> None:
        if self._reports:
            reports = self._table.spark.createDataFrame(self._reports, REPORT_SCHEMA)
            self._table.append(reports.repartition(1))
            self._reports = []


def _with_range(df: DataFrame, *values: object) -> DataFrame:
    field_values = zip(RANGE_FIELDS.items(), values, strict=True)
    fields = [
        F.lit(value).cast(data_type).alias(name)
        for (name, data_type), value in field_values
    ]
    return df.withColumn(_RANGE, F.struct(*fields))
