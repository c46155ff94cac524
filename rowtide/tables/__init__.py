"""The Parquet tables that streams write to, and the table of stream offsets."""

from rowtide.tables.keyed import KeyedTable, TotalsTable
from rowtide.tables.manifest import Buckets
from rowtide.tables.offsets import OffsetTable
from rowtide.tables.stored import StoredTable
from rowtide.tables.warehouse import Warehouse

__all__ = [
    "Buckets",
    "KeyedTable",
    "OffsetTable",
    "StoredTable",
    "TotalsTable",
    "Warehouse",
]
