"""Source tables that can be polled incrementally by an offset column."""

from rowtide.sources.rules import Backlog, BatchRule, EqualShares, FixedEnds, RowBudget
from rowtide.sources.source import Source, TableSource, parquet_table
from rowtide.sources.spec import (
    LSN_OFFSETS,
    NUMBER_OFFSETS,
    TIMESTAMP_OFFSETS,
    OffsetFormat,
    SourceSpec,
)

__all__ = [
    "LSN_OFFSETS",
    "NUMBER_OFFSETS",
    "TIMESTAMP_OFFSETS",
    "Backlog",
    "BatchRule",
    "EqualShares",
    "FixedEnds",
    "OffsetFormat",
    "RowBudget",
    "Source",
    "SourceSpec",
    "TableSource",
    "parquet_table",
]
