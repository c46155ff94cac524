"""Offset tracking and batch planning for one application reading one source."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from rowtide.sources.rules import Offset
from rowtide.sources.source import OffsetRange, Source
from rowtide.tables import Warehouse
from rowtide.tables.journal import Journal

logger = logging.getLogger(__name__)


class Consumer:
    """Delivers a source's offset ranges in order, redelivering each until it is committed.

    Each range is checkpointed before delivery, and its end is committed to the offset table
    afterwards. If the two disagree on startup, the checkpoint takes precedence and its range is
    reprocessed. Without a checkpoint, reading starts after the stored offset, falling back to
    ``start_after`` and then to the source's first row.

    Target offsets override all of these: if one of ``target_offsets`` is behind that position, for
    example after a reload from an older extract, the consumer rewinds to it.

    Attributes:
        position: the last consumed offset, or None.
    """

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        app_name: str,
        *,
        start_after: str | None = None,
        full_mode: bool = False,
        target_offsets: Sequence[str | None] = (),
    ) -> None:
        self.name = f"{app_name}/{source.name}"
        self.checkpoint_folder = warehouse.checkpoint_folder(app_name, source.name)
        self._source = source
        self._format = source.spec.offset_format
        self._offsets = warehouse.offsets
        self._pair = (app_name, source.name)
        self._checkpoint = Journal(source.spark, f"{self.checkpoint_folder}/ranges")
        self._latest = self._checkpoint.read() or {}
        self._next_end: Offset | None = None
        self._previewed_ends: deque[Offset] = deque()
        self._later_ends: Iterator[Offset] = iter(())

        self._offsets.create_if_missing()
        if full_mode:
            self._offsets.clear(*self._pair)
            self._record({})
            start_after = None
        stored_offset = self._offsets.get(*self._pair)
        self.position, self._batch_no = self._resume(stored_offset, start_after)
        self._rewind_to_targets(target_offsets, start_after)
        self._last_seen = self.position

    @property
    def offset(self) -> str | None:
        """The current position as a string."""
        return None if self.position is None else self._format.to_text(self.position)

    @property
    def is_behind(self) -> bool:
        """Whether the latest poll found rows that are still uncommitted."""
        return self.position != self._last_seen

    def parse(self, offset: str | None) -> Offset | None:
        return None if offset is None else self._format.from_text(offset)

    def poll(self, max_offset: Offset | None = None) -> None:
        """Poll the source up to and including ``max_offset``, and split new rows into batches."""
        start_offset = self.position if self._next_end is None else self._next_end
        backlog = self._source.poll(start_offset, max_offset)
        self._last_seen = backlog.last if backlog else start_offset
        if backlog:
            end_offsets = self._source.spec.batch_rule(backlog)
            self._previewed_ends.clear()
            self._later_ends = (min(end, backlog.last) for end in end_offsets)
            if self._next_end is None and not self._take_next_end():
                raise RuntimeError(f"the batch rule of {self.name} doesn't advance")

    def upcoming(self, n_batches: int) -> dict[int, OffsetRange]:
        """Return up to ``n_batches`` ranges planned by the latest poll, keyed by batch number."""
        end_offsets = [self._next_end, *self._previewed_ends]
        while (
            len(end_offsets) < n_batches
            and (end := self._end_after(end_offsets[-1])) is not None
        ):
            end_offsets.append(end)
            self._previewed_ends.append(end)
        return dict(
            enumerate(
                pairwise([self.position, *end_offsets[:n_batches]]), self._batch_no
            )
        )

    @contextmanager
    def next_batch(self) -> Iterator[tuple[int, OffsetRange]]:
        """Yield the next batch's number and range, and commit it if the block exits normally."""
        end = self._format.to_text(self._next_end)
        self._record({"batch_no": self._batch_no, "after": self.offset, "through": end})
        yield self._batch_no, (self.position, self._next_end)

        self._offsets.commit(*self._pair, end)
        logger.info("%s committed batch %d through %s", self.name, self._batch_no, end)
        self.position, self._batch_no, self._next_end = (
            self._next_end,
            self._batch_no + 1,
            None,
        )
        if not self.is_behind:
            self._source.release()
        elif not self._take_next_end():
            self.poll(self._last_seen)

    def _take_next_end(self) -> bool:
        previewed = self._previewed_ends
        self._next_end = (
            previewed.popleft() if previewed else self._end_after(self.position)
        )
        return self._next_end is not None

    def _end_after(self, offset: Offset | None) -> Offset | None:
        return next(
            (end for end in self._later_ends if offset is None or end > offset), None
        )

    def _rewind_to_targets(
        self, offsets: Sequence[str | None], start_after: str | None
    ) -> None:
        # Every batch records its offset in the targets, so a target with no offset after batches
        # have been committed must have been reloaded.
        resume_offsets = [
            offset or start_after for offset in offsets if offset or self._batch_no
        ]
        for target_offset in map(self.parse, resume_offsets):
            if self.position is not None and (
                target_offset is None or target_offset < self.position
            ):
                self.position, self._next_end = target_offset, None
                logger.warning(
                    "%s goes back to %s for a target", self.name, self.offset
                )

    def _resume(
        self, stored_offset: str | None, start_after: str | None
    ) -> tuple[Offset | None, int]:
        """Return the position to resume from and the next batch number."""
        if checkpoint := self._latest:
            start = self.parse(checkpoint["after"])
            end = self.parse(checkpoint["through"])
            if stored_offset == checkpoint["through"]:
                return end, checkpoint["batch_no"] + 1
            self._next_end = end
            return start, checkpoint["batch_no"]
        try:
            return (
                self.parse(start_after if stored_offset is None else stored_offset),
                0,
            )
        except ValueError:
            logger.warning(
                "%s ignores its malformed stored offset %r", self.name, stored_offset
            )
            return self.parse(start_after), 0

    def _record(self, entry: dict) -> None:
        def compare_and_set(current_entry: dict | None) -> dict:
            if (current_entry or {}) != self._latest:
                raise RuntimeError(f"another stream is using {self.checkpoint_folder}")
            return entry

        self._latest = self._checkpoint.update(compare_and_set)
