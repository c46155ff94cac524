"""Poll a source and deliver its new rows to a sink, in batches of complete transactions.

A Python streaming source can neither use JDBC nor run a Spark job to find its next offset. The
streaming query therefore uses Spark's ``rate-micro-batch`` source as a timer, and each trigger
reads the pending offset ranges as batch DataFrames. Rows stay in the JVM, and filters and column
pruning are pushed down to the source.
"""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import KW_ONLY, dataclass, field, replace
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from rowtide.options import Options
from rowtide.sources.rules import Offset
from rowtide.sources.source import Source
from rowtide.streaming.batch import (
    Batch,
    Sink,
    Transform,
    UpcomingBatches,
    get_sink_targets,
)
from rowtide.streaming.consumer import Consumer
from rowtide.tables import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_POLL_SECONDS = 10
CHECK_INTERVAL_SECONDS = 0.05
BATCHES_AHEAD = 128


@dataclass(frozen=True)
class Patience:
    """Time out after ``tries`` consecutive checks, ``pause_seconds`` apart, find no progress.

    Committing a batch or completing one of its tasks counts as progress, regardless of batch size.
    A timeout cancels the stream's jobs, stops it, and leaves the in-flight batch uncommitted.
    """

    tries: int = 7
    pause_seconds: float = 15


@dataclass(frozen=True)
class ChangeStream:
    """A stream definition. It can be started repeatedly, but only one run can be active at a time.

    It resumes from its checkpoint, falling back to the offset stored for ``app_name`` and the
    source. The offset is committed after the sink has processed each batch. A sink may write the
    batches of a staged backlog ahead (see :class:`~rowtide.streaming.batch.UpcomingBatches`),
    unless the stream is paced, has a transform or selects a subset of columns.

    Attributes:
        poll_seconds: the trigger interval at which the source is polled.
        paced: deliver only one batch per trigger, to limit load on the source. By default,
            backlog batches run back to back.
        transform: applied to the rows before they reach the sink.
        sink_options: passed to the sink with every batch.
        start_after: the offset string to start after if the stream has no saved progress.
        stop_at: the offset string after which no rows are read.
    """

    source: Source
    sink: Sink
    warehouse: Warehouse
    _: KW_ONLY
    app_name: str
    poll_seconds: float = DEFAULT_POLL_SECONDS
    paced: bool = False
    transform: Transform | None = None
    sink_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    start_after: str | None = None
    stop_at: str | None = None

    def start(self, *, full_mode: bool = False, once: bool = False) -> RunningStream:
        """Start polling.

        Args:
            full_mode: clear the checkpoint, the stored offset and the offsets of the sink's
                targets, then read from the beginning.
            once: process only the current backlog, without pauses. Each batch runs as its own
                micro-batch, except that batches written ahead together share one.
        """
        targets = get_sink_targets(self.sink)
        if full_mode:
            for target in targets:
                target.forget_offset()
        consumer = Consumer(
            self.source,
            self.warehouse,
            self.app_name,
            start_after=self.start_after,
            full_mode=full_mode,
            target_offsets=[target.offset for target in targets],
        )
        return RunningStream(self, consumer, once)

    def catch_up(self, *, full_mode: bool = False) -> RunningStream:
        """Deliver the current backlog, then stop."""
        with self.start(full_mode=full_mode, once=True) as running_stream:
            running_stream.await_backlog()
        return running_stream

    def follow(self, *, full_mode: bool = False) -> None:
        """Deliver the backlog and keep polling until the query is stopped or fails."""
        with self.start(full_mode=full_mode) as running_stream:
            running_stream.query.awaitTermination()

    def deliver(
        self, batch_number: int, start_offset: Offset | None, end_offset: Offset
    ) -> None:
        """Deliver the range ``(start_offset, end_offset]`` to the sink without saving progress."""

        def read_after(offset: Offset | None) -> DataFrame:
            df = self.source.read(offset, end_offset)
            return self.transform(df) if self.transform else df

        df = read_after(start_offset)
        options = Options(self.sink_options)
        offset_format = self.source.spec.offset_format
        if self.source.is_costly_to_reread:
            df.persist()
        try:
            self.sink(
                Batch(
                    batch_number,
                    df,
                    start_offset,
                    end_offset,
                    options,
                    offset_format,
                    read_after,
                )
            )
        finally:
            df.unpersist()


class RunningStream:
    """A handle to a started :class:`ChangeStream`. As a context manager, it stops on exit.

    Attributes:
        query: the Structured Streaming query.
        resumed_from: the offset the stream resumed after, or None if it read from the beginning.
        n_batches: the number of batches delivered and committed in this run.
    """

    def __init__(self, stream: ChangeStream, consumer: Consumer, once: bool) -> None:
        self.name = consumer.name
        self.resumed_from = consumer.offset
        self.n_batches = 0
        self._stream = stream
        self._consumer = consumer
        self._once = once
        self._stop_at = consumer.parse(stream.stop_at)
        self._polled_at = self._caught_up_as_of = -math.inf
        self._is_stopping = self._is_abandoned = False
        self._busy = threading.Lock()
        self._failure: Exception | None = None
        self._written_ahead = ExitStack()
        self._sinks_ahead: dict[int, Sink] = {}

        logger.info(
            "%s reads %r from %s",
            self.name,
            stream.source,
            self.offset or "the beginning",
        )
        self.query = (
            stream.source.spark.readStream.format("rate-micro-batch")
            .load(rowsPerBatch=1, numPartitions=1)
            .writeStream.foreachBatch(self._on_trigger)
            .trigger(processingTime=f"{0 if once else stream.poll_seconds} seconds")
            .start(checkpointLocation=f"{consumer.checkpoint_folder}/query")
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    @property
    def offset(self) -> str | None:
        """The last delivered source offset, as a string."""
        return self._consumer.offset

    @property
    def has_caught_up(self) -> bool:
        """Whether the initial backlog has been delivered."""
        return self._caught_up_as_of > -math.inf

    def is_running(self) -> bool:
        """Return whether the stream is active. If it has failed, raise the underlying error."""
        if self.query.isActive:
            return True
        if not self._is_stopping and (query_error := self.query.exception()):
            raise self._failure or query_error
        return False

    def await_backlog(self, timeout_policy: Patience | None = None) -> None:
        """Wait until the initial backlog has been delivered."""
        self._await(lambda: self.has_caught_up, timeout_policy)

    def await_offset(self, offset: str, timeout_policy: Patience | None = None) -> None:
        """Wait until a batch that ends at or after ``offset`` has been committed."""
        consumer = self._consumer
        target = self._consumer.parse(offset)
        self._await(
            lambda: consumer.position is not None and consumer.position >= target,
            timeout_policy,
        )

    def process_available(self, timeout_policy: Patience | None = None) -> None:
        """Wait until all data available at the next poll has been delivered."""
        if self._once:
            raise RuntimeError(f"the stream {self.name} polls only once")
        now = time.monotonic()
        self._await(lambda: self._caught_up_as_of >= now, timeout_policy)

    def stop(self) -> None:
        """Stop the stream after the in-flight batch has been committed."""
        self._is_stopping = True
        try:
            if not self._is_abandoned:
                with self._busy:
                    self._release()
        finally:
            self.query.stop()

    def _release(self) -> None:
        self._sinks_ahead = {}
        self._written_ahead.close()
        self._stream.source.release()

    def _await(
        self, is_done: Callable[[], bool], timeout_policy: Patience | None
    ) -> None:
        last_progress = None
        checked_at = -math.inf
        n_tries = 0
        while not is_done():
            if not self.is_running():
                raise RuntimeError(f"the stream {self.name} was stopped")
            if (
                timeout_policy
                and time.monotonic() - checked_at >= timeout_policy.pause_seconds
            ):
                progress = self.n_batches, self._finished_tasks()
                n_tries = n_tries + 1 if progress == last_progress else 0
                last_progress = progress
                checked_at = time.monotonic()
                if n_tries >= timeout_policy.tries:
                    self._is_abandoned = True
                    self.stop()
                    raise TimeoutError(
                        f"{self.name} stood at {self.offset} for {n_tries} tries"
                    )
            time.sleep(CHECK_INTERVAL_SECONDS)

    def _finished_tasks(self) -> tuple[int, int] | None:
        """Return the stream's latest job ID and the number of completed tasks in its active jobs.

        Return None while it is only polling an idle source, which does not count as progress.
        """
        if self.has_caught_up and not self._consumer.is_behind:
            return None
        tracker = self._stream.source.spark.sparkContext.statusTracker()
        job_ids = set(tracker.getJobIdsForGroup(self.query.runId))
        jobs = filter(
            None,
            map(tracker.getJobInfo, job_ids.intersection(tracker.getActiveJobsIds())),
        )
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(job_ids, default=-1), sum(
            stage.numCompletedTasks for stage in stages if stage
        )

    def _on_trigger(self, _rate_df: DataFrame, _batch_id: int) -> None:
        # Use a separate thread so that the query can terminate while a sink is blocked.
        thread_target = inheritable_thread_target(self._stream.source.spark)(self._work)
        worker = threading.Thread(target=thread_target, daemon=True)
        worker.start()
        while worker.is_alive() and not self._is_abandoned:
            worker.join(CHECK_INTERVAL_SECONDS)
        if self._failure:
            raise self._failure

    def _work(self) -> None:
        with self._busy:
            try:
                if not (self._is_stopping or (self._once and self.has_caught_up)):
                    self._deliver_due()
            except Exception as error:
                self._failure = error
                self._release()

    def _deliver_due(self) -> None:
        consumer = self._consumer
        if not consumer.is_behind:
            self._polled_at = time.monotonic()
            consumer.poll(self._stop_at)
        while consumer.is_behind and not self._is_stopping:
            with consumer.next_batch() as (batch_number, offset_range):
                if not self._sinks_ahead and self._can_write_ahead(*offset_range):
                    self._write_ahead()
                sink = self._sinks_ahead.pop(batch_number, self._stream.sink)
                replace(self._stream, sink=sink).deliver(batch_number, *offset_range)
                if self._is_abandoned:
                    raise TimeoutError(
                        f"{self.name} was given up during batch {batch_number}"
                    )
            self.n_batches += 1
            if not self._sinks_ahead:
                self._written_ahead.close()
                if self._once or self._stream.paced:
                    break
        if not consumer.is_behind:
            self._caught_up_as_of = self._polled_at

    def _can_write_ahead(self, start_offset: Offset | None, end_offset: Offset) -> bool:
        stream, source = self._stream, self._stream.source
        if stream.paced or stream.transform or source.spec.columns:
            return False
        return hasattr(stream.sink, "write_ahead") and source.is_staged(
            start_offset, end_offset
        )

    def _write_ahead(self) -> None:
        sink = self._stream.sink
        ranges = self._consumer.upcoming(BATCHES_AHEAD)
        if len(ranges) == 1:
            return
        try:
            upcoming = UpcomingBatches.read(self._stream.source, ranges)
            sink = self._written_ahead.enter_context(sink.write_ahead(upcoming))
        except Exception:
            if self._is_abandoned or not self.query.isActive:
                raise
            # Fall back to per-batch writes so that a bad row does not block earlier batches.
            logger.warning(
                "%s writes its next batches one by one", self.name, exc_info=True
            )
        self._sinks_ahead = dict.fromkeys(ranges, sink)
