"""Micro-batch types and the sink interface."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.options import Options
from rowtide.sources.rules import Offset
from rowtide.sources.source import OffsetRange, Source
from rowtide.sources.spec import OffsetFormat

UPCOMING_BATCH_NO = "_upcoming_no"


@dataclass(frozen=True)
class Batch:
    """The rows with ``after < offset <= through``, as a static DataFrame.

    Batches are numbered consecutively from 0. An uncommitted batch is redelivered after a restart,
    so a sink must either be idempotent or use :meth:`beyond` to skip rows it has already processed.
    """

    number: int
    rows: DataFrame
    after: Offset | None
    through: Offset
    options: Options
    offset_format: OffsetFormat = field(repr=False)
    read_after: Callable[[Offset], DataFrame] = field(repr=False)

    @property
    def offset(self) -> str:
        """The batch's end offset as a string, for a sink to store with its rows."""
        return self.offset_format.to_text(self.through)

    def leaves_gap_after(self, stored_offset: str | None) -> bool:
        """Return whether there is a gap between ``stored_offset`` and the start of this batch."""
        if stored_offset is None or self.after is None:
            return False
        return self.offset_format.from_text(stored_offset) < self.after

    def beyond(self, stored_offset: str | None) -> DataFrame | None:
        """Return the rows after ``stored_offset``, or None if the batch was fully processed."""
        if stored_offset is None:
            return self.rows
        sink_offset = self.offset_format.from_text(stored_offset)
        if sink_offset >= self.through:
            return None
        overlaps = self.after is None or sink_offset > self.after
        return self.read_after(sink_offset) if overlaps else self.rows


@dataclass(frozen=True)
class UpcomingBatches:
    """The next batches as one DataFrame, with each row's batch number in ``UPCOMING_BATCH_NO``.

    Small batches underutilize the cluster, so a sink may implement ``write_ahead(upcoming)`` to
    stage the files for all of these batches in one job, without making them visible to readers. It
    returns a context manager that yields the sink for these batches and deletes unused files on
    exit.
    """

    rows: DataFrame
    ranges: Mapping[int, OffsetRange]
    offset_format: OffsetFormat = field(repr=False)

    @classmethod
    def read(cls, source: Source, ranges: Mapping[int, OffsetRange]) -> Self:
        """Read contiguous ranges in one scan. The source's rows must include the offset column."""
        batch_nos = sorted(ranges)
        offset = F.col(source.spec.offset_column)

        def find_batch_no(batch_nos: list[int]) -> Column:
            if len(batch_nos) == 1:
                return F.lit(batch_nos[0])
            left = batch_nos[: len(batch_nos) // 2]
            right = batch_nos[len(batch_nos) // 2 :]
            in_left_half = offset <= source.literal(ranges[left[-1]][1])
            return F.when(in_left_half, find_batch_no(left)).otherwise(
                find_batch_no(right)
            )

        df = source.read(ranges[batch_nos[0]][0], ranges[batch_nos[-1]][1])
        with_batch_no = df.withColumn(UPCOMING_BATCH_NO, find_batch_no(batch_nos))
        return cls(with_batch_no, ranges, source.spec.offset_format)


Sink = Callable[[Batch], None]
Transform = Callable[[DataFrame], DataFrame]


class Target(Protocol):
    """A table that tracks its last written offset and must not miss any changes."""

    @property
    def offset(self) -> str | None: ...

    def forget_offset(self) -> None: ...


def get_sink_targets(sink: Sink) -> Sequence[Target]:
    """Return the sink's ``targets``, if any. Its stream starts early enough for all of them."""
    return getattr(sink, "targets", ())


def reads_once(sink: Sink, batch: Batch) -> bool:
    """Return whether the sink declares, via ``reads_once``, that it reads each row exactly once."""
    return hasattr(sink, "reads_once") and sink.reads_once(batch)
