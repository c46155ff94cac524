"""Source specifications: the offset column, its string format and the batching rule."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.types import TimestampNTZType

from rowtide.functions.lsn import format_lsn, hex_text, parse_lsn
from rowtide.functions.values import format_value
from rowtide.layout import CAPTURE_PREFIX, LSN_TEXT
from rowtide.sources.rules import BatchRule, Offset, RowBudget


@dataclass(frozen=True)
class OffsetFormat:
    """Converts offsets to and from strings for storage and display. Offsets compare by value.

    ``from_text`` raises ``ValueError`` on malformed input.
    """

    to_text: Callable[[Offset], str]
    from_text: Callable[[str], Offset]
    column_to_text: Callable[[Column], Column]


LSN_OFFSETS = OffsetFormat(format_lsn, parse_lsn, hex_text)
NUMBER_OFFSETS = OffsetFormat(str, int, lambda column: column.cast("string"))
TIMESTAMP_OFFSETS = OffsetFormat(
    lambda timestamp: timestamp.isoformat(" ", "microseconds"),
    datetime.fromisoformat,
    lambda column: format_value(column, TimestampNTZType()),
)


@dataclass(frozen=True)
class SourceSpec:
    """Describes a table in which new rows always have higher offsets than all existing rows.

    The defaults describe a change table with a binary LSN. Rows with a null offset are never read.

    Attributes:
        offset_column: the monotonically increasing column; rows with the same value always arrive
            together.
        offset_format: the string format of the offsets.
        batch_rule: the rule that determines batch boundaries.
        columns: the column names or expressions to select; defaults to the table's columns.
        text_column: the name of the added column that holds each row's offset as a string.
    """

    offset_column: str = "start_lsn"
    offset_format: OffsetFormat = LSN_OFFSETS
    batch_rule: BatchRule = RowBudget()
    columns: Sequence[Column | str] | None = None
    text_column: str = LSN_TEXT

    def for_columns(self, column_names: Sequence[str]) -> SourceSpec:
        """Return this spec, using the capture-prefixed offset column if the table has one."""
        prefixed_name = f"{CAPTURE_PREFIX}{self.offset_column}"
        return (
            replace(self, offset_column=prefixed_name)
            if prefixed_name in column_names
            else self
        )
