"""Sinks for change streams. All are idempotent, so a batch can safely be redelivered."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.layout import BATCH_NO, COMMIT_TIME, ChangeLayout
from rowtide.operators.changes import (
    ApplyMode,
    latest_change_per_key,
    keyless,
    with_null_position,
)
from rowtide.scratch import materialize, temporary_steps
from rowtide.session import run_concurrently
from rowtide.sources import Source
from rowtide.streaming.batch import (
    UPCOMING_BATCH_NO,
    Batch,
    Sink,
    Target,
    Transform,
    UpcomingBatches,
    get_sink_targets,
)
from rowtide.tables import KeyedTable, StoredTable, TotalsTable
from rowtide.tables.stored import DraftParts


def console_sink(batch: Batch) -> None:
    """Print the first rows of each batch. Supports sink options ``numRows`` and ``truncate``."""
    print(f"Batch {batch.number}, through {batch.offset}")
    batch.rows.show(
        int(batch.options.get("numRows", 20)), batch.options.flag("truncate", True)
    )


class AllOf:
    """Fans each batch out to several sinks concurrently. The batch commits once all succeed."""

    def __init__(self, *sinks: Sink) -> None:
        self.sinks = sinks
        self.targets = [target for sink in sinks for target in get_sink_targets(sink)]

    def __call__(self, batch: Batch) -> None:
        run_concurrently(
            batch.rows.sparkSession, [partial(sink, batch) for sink in self.sinks]
        )


@dataclass(frozen=True)
class AppendSink:
    """Appends each batch to a table exactly once, after applying ``prepare`` if it is set.

    A plain table is created if it is missing. A :class:`~rowtide.tables.TotalsTable` aggregates
    the rows instead. ``batch_column`` names a leading column for the batch number. Set ``sparse``
    if most batches produce no rows, so that the sink checks for rows before writing a part.
    """

    table: StoredTable
    prepare: Transform | None = field(default=None, repr=False)
    batch_column: str | None = None
    sparse: bool = False

    def with_table_for(self, source: Source) -> Self:
        """Create the table if it is missing, so that it is readable before the first batch."""
        if not self.table.exists:
            self.table.create(self._prepared(source.no_rows(), 0).schema)
        return self

    def __call__(self, batch: Batch) -> None:
        if (unprocessed_df := batch.beyond(self.table.offset)) is None:
            return
        output_df = self._prepared(unprocessed_df, batch.number)
        if not self.table.exists:
            self.table.create(output_df.schema)
        if self.sparse and output_df.isEmpty():
            self.table.advance(batch.offset)
        else:
            self.table.append(output_df, batch.offset)

    def reads_once(self, batch: Batch) -> bool:
        """Return whether processing the batch is a single write of all its rows."""
        return (
            not (self.prepare or self.sparse)
            and batch.beyond(self.table.offset) is batch.rows
        )

    def _prepared(self, df: DataFrame, batch_number: int) -> DataFrame:
        if self.prepare:
            df = self.prepare(df)
        if self.batch_column:
            df = df.select(
                F.lit(batch_number).cast("bigint").alias(self.batch_column), "*"
            )
        return df


def make_quarantine_sink(
    layout: ChangeLayout, quarantine: StoredTable, *, sparse: bool = True
) -> Sink:
    """Return a sink that writes changes with an incomplete key to the quarantine table as is.

    With ``sparse=False``, it scans each batch only once but may write an empty part.
    """
    return AppendSink(quarantine, partial(keyless, layout=layout), sparse=sparse)


@dataclass(frozen=True)
class ReplicaSink:
    """Merges each batch into one or more keyed tables, matching each table's columns by name.

    ``mode`` controls conflict resolution: only ``ApplyMode.ORDERED`` respects log order.
    Each table receives only the changes after its own offset, so it can be reloaded from any
    snapshot between runs. If it falls behind while the stream is running, the next batch fails.
    If a table has a ``batch_no`` column, it records which batch wrote each row.
    """

    tables: Sequence[KeyedTable]
    layout: ChangeLayout
    quarantine: StoredTable
    mode: ApplyMode = ApplyMode.ORDERED

    def __post_init__(self) -> None:
        for table in self.tables:
            if set(table.keys) != set(self.layout.keys):
                raise ValueError(
                    f"{table} is keyed by {table.keys}, not by {self.layout.keys}"
                )

    @property
    def targets(self) -> Sequence[Target]:
        return self.tables

    def __call__(self, batch: Batch) -> None:
        for table in self.tables:
            if batch.leaves_gap_after(table.offset):
                raise RuntimeError(
                    f"{table} would miss the changes after {table.offset}"
                )
        AllOf(self._merge, make_quarantine_sink(self.layout, self.quarantine))(batch)

    @contextmanager
    def write_ahead(self, upcoming: UpcomingBatches) -> Iterator[Sink]:
        """Write each batch's net changes ahead, in one job per table. Batches commit separately."""
        spark = upcoming.rows.sparkSession
        layout = self.layout
        per_batch_layout = replace(layout, keys=(UPCOMING_BATCH_NO, *layout.keys))
        latest_df = latest_change_per_key(upcoming.rows, per_batch_layout, self.mode)
        if BATCH_NO not in latest_df.columns:
            latest_df = latest_df.withColumn(BATCH_NO, F.col(UPCOMING_BATCH_NO))
        if not self.quarantine.exists:
            self.quarantine.create(upcoming.rows.drop(UPCOMING_BATCH_NO).schema)
        with ExitStack() as stack:
            with temporary_steps(spark):
                if len(self.tables) > 1:
                    latest_df = materialize(latest_df)
                writes = [
                    self.quarantine.draft(
                        keyless(upcoming.rows, layout), UPCOMING_BATCH_NO
                    )
                ]
                for table in self.tables:
                    writes.append(
                        table.draft_merges(
                            latest_df, layout.is_delete, UPCOMING_BATCH_NO
                        )
                    )
                drafts = run_concurrently(
                    spark, [partial(stack.enter_context, job) for job in writes]
                )
            yield partial(self._take_drafted, drafts, max(upcoming.ranges))

    def _take_drafted(
        self, all_drafts: Sequence[DraftParts], last_batch_number: int, batch: Batch
    ) -> None:
        def can_commit(drafts: DraftParts) -> bool:
            manifest = drafts.table.manifest
            is_new = batch.beyond(manifest.offset) is batch.rows
            return (
                drafts.fit(manifest)
                and is_new
                and not batch.leaves_gap_after(manifest.offset)
            )

        if not all(map(can_commit, all_drafts)):
            self(batch)
            return
        for drafts in all_drafts:
            drafts.append(batch.number, batch.offset)
        if batch.number == last_batch_number:
            run_concurrently(
                batch.rows.sparkSession, [drafts.table.tidy for drafts in all_drafts]
            )

    def _merge(self, batch: Batch) -> None:
        spark = batch.rows.sparkSession
        is_delete = self.layout.is_delete
        tables_by_offset = defaultdict(list)
        for table in self.tables:
            tables_by_offset[table.offset].append(table)
        for offset, tables in tables_by_offset.items():
            if (unprocessed_df := batch.beyond(offset)) is None:
                continue
            with temporary_steps(spark):
                latest_df = latest_change_per_key(
                    unprocessed_df, self.layout, self.mode
                )
                if BATCH_NO not in latest_df.columns:
                    latest_df = latest_df.withColumn(BATCH_NO, F.lit(batch.number))
                if len(tables) > 1:
                    latest_df = materialize(latest_df)
                merges = [
                    partial(table.merge, latest_df, is_delete, batch.offset)
                    for table in tables
                ]
                run_concurrently(spark, merges)


@dataclass(frozen=True)
class SoftDeleteSink:
    """Like :class:`ReplicaSink`, but a delete keeps the last row image and sets ``is_deleted``.

    Each row stores the commit time (``changed_at``) and log position of its latest change, so a
    late-arriving older change cannot restore or overwrite it.
    """

    table: KeyedTable
    layout: ChangeLayout
    quarantine: StoredTable

    @property
    def targets(self) -> Sequence[Target]:
        return [self.table]

    def create_table(self, initial_df: DataFrame) -> None:
        """Create the table from an initial load, adding this sink's metadata columns."""
        metadata = {
            "is_deleted": F.lit(False),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
        }
        df = with_null_position(initial_df.withColumns(metadata), self.layout)
        self.table.create(df, self.layout.keys, version_by=self.layout.position)

    def __call__(self, batch: Batch) -> None:
        AllOf(self._put, make_quarantine_sink(self.layout, self.quarantine))(batch)

    def _put(self, batch: Batch) -> None:
        flagged_df = latest_change_per_key(batch.rows, self.layout).withColumns(
            {"is_deleted": self.layout.is_delete, "changed_at": F.col(COMMIT_TIME)}
        )
        self.table.put(flagged_df, batch.offset)


@dataclass(frozen=True)
class LiveTotalsSink:
    """Incrementally maintains ``totals`` as the sum of ``amounts`` over the current rows.

    The previous amounts of updated and deleted rows are retracted. They are looked up in ``rows``,
    a replica of the relevant columns, because the log's before images may be missing or wrong.
    """

    rows: KeyedTable
    totals: TotalsTable
    layout: ChangeLayout
    quarantine: StoredTable
    amounts: Transform = field(repr=False)

    def __call__(self, batch: Batch) -> None:
        AllOf(self._apply, make_quarantine_sink(self.layout, self.quarantine))(batch)

    def _apply(self, batch: Batch) -> None:
        if (unprocessed_df := batch.beyond(self.rows.offset)) is None:
            return
        layout = self.layout
        columns = self.rows.manifest.schema.names
        with temporary_steps(unprocessed_df.sparkSession):
            latest_df = materialize(
                latest_change_per_key(unprocessed_df, layout).select(
                    layout.op, *columns
                )
            )
            # Update the totals first, while the replica still has the rows this batch replaces.
            if self.totals.offset == self.rows.offset:
                added_df = self.amounts(latest_df.filter(layout.is_upsert))
                replaced_df = self.amounts(self.rows.rows_with_keys(latest_df))
                self.totals.append(
                    added_df.unionByName(self.totals.negated(replaced_df)), batch.offset
                )
            if self.totals.offset != batch.offset:
                raise RuntimeError(
                    f"a batch must end at {self.totals.offset}, as the totals do"
                )
            self.rows.merge(latest_df, layout.is_delete, batch.offset)
