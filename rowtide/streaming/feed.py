"""Publish a change stream as self-contained JSON events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.lsn import hex_text
from rowtide.layout import (
    AFTER_UPDATE,
    BEFORE_UPDATE,
    COMMIT_TIME,
    DELETE,
    INSERT,
    LSN_TEXT,
    ChangeLayout,
)
from rowtide.operators.running import WindowFrame, running_sum, with_running
from rowtide.scratch import materialize, temporary_steps
from rowtide.streaming.batch import Batch
from rowtide.streaming.sinks import AllOf, AppendSink
from rowtide.tables import StoredTable

KNOWN_OPERATIONS = (DELETE, INSERT, BEFORE_UPDATE, AFTER_UPDATE)
_HEADER_SCHEMA = f"{LSN_TEXT} string, event_no long, n_events long, {COMMIT_TIME} timestamp_ntz, kind string"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def change_events(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return one event per delete, insert and update.

    ``changes`` must hold complete transactions with their commit times. An update's before and
    after images are combined into one event, and duplicates are dropped. ``event_no`` is the
    event's position among the ``n_events`` of its transaction, which may be too large for one task.
    """
    op = F.col(layout.op)
    image = F.struct(*layout.payload(changes))

    def get_image(*op_codes: int) -> Column:
        return F.first(F.when(op.isin(*op_codes), image), ignorenulls=True)

    # Events with the same sequence value are ordered alphabetically by kind.
    kind = (
        F.when(op == DELETE, "delete").when(op == INSERT, "insert").otherwise("update")
    )
    events = (
        changes.filter(op.isin(*KNOWN_OPERATIONS))
        .groupBy(layout.lsn, layout.seq, kind.alias("kind"), COMMIT_TIME)
        .agg(
            get_image(DELETE, BEFORE_UPDATE).alias("old_image"),
            get_image(INSERT, AFTER_UPDATE).alias("new_image"),
        )
    )
    counts = {
        "event_no": running_sum(F.lit(1)),
        "n_later": running_sum(F.lit(1), WindowFrame.AFTER),
    }
    numbered = with_running(
        materialize(events), counts, order=[layout.seq, "kind"], by=[layout.lsn]
    )
    return numbered.select(
        hex_text(layout.lsn).alias(LSN_TEXT),
        "event_no",
        (F.col("event_no") + F.col("n_later")).alias("n_events"),
        COMMIT_TIME,
        "kind",
        "old_image",
        "new_image",
    )


@dataclass(frozen=True)
class EventFeed:
    """A sink that appends each batch's events to ``table`` once, as JSON in the ``event`` column.

    Rows with an unknown operation code produce no event and are written to ``quarantine``.
    """

    table: StoredTable
    layout: ChangeLayout
    quarantine: StoredTable

    def __post_init__(self) -> None:
        if not self.table.exists:
            self.table.create(StructType.fromDDL("event string"))

    def __call__(self, batch: Batch) -> None:
        is_unknown = ~F.col(self.layout.op).isin(*KNOWN_OPERATIONS)
        quarantine_sink = AppendSink(
            self.quarantine, lambda df: df.filter(is_unknown), sparse=True
        )
        AllOf(self._publish, quarantine_sink)(batch)

    def read(self, changes: DataFrame) -> DataFrame:
        """Parse the published events, using the payload schema of ``changes`` for row images."""
        payload = changes.select(*self.layout.payload(changes)).schema
        schema = (
            StructType.fromDDL(_HEADER_SCHEMA)
            .add("old_image", payload)
            .add("new_image", payload)
        )
        events = self.table.read().select(
            F.from_json("event", schema, _JSON_OPTIONS).alias("event")
        )
        return events.select("event.*")

    def _publish(self, batch: Batch) -> None:
        def to_json_events(changes: DataFrame) -> DataFrame:
            events = change_events(changes, self.layout)
            return events.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("event"))

        with temporary_steps(batch.rows.sparkSession):
            AppendSink(self.table, to_json_events)(batch)
