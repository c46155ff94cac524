"""Change table layout: primary key, CDC metadata columns and operation codes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.lsn import hex_text

# CDC operation codes.
DELETE = 1
INSERT = 2
BEFORE_UPDATE = 3
AFTER_UPDATE = 4

# Prefix that native database CDC adds to a change table's metadata column names.
CAPTURE_PREFIX = "__$"

# Columns derived from the metadata when changes are read.
LSN_TEXT = "strlsn"
SEQ_TEXT = "seq_text"
COMMIT_TIME = "lsn_time"
BATCH_NO = "batch_no"


@dataclass(frozen=True)
class ChangeLayout:
    """The primary key and metadata column names of a change table.

    All other columns form the *payload*, the image of the changed row. A *transaction* is the set
    of rows with the same ``lsn``. *Log order* is (``lsn``, ``seq``, ``op``); rows that match on
    all three are duplicates of the same change.
    """

    keys: tuple[str, ...]
    lsn: str = "start_lsn"
    seq: str = "seqval"
    op: str = "op_code"
    mask: str = "update_mask"
    unused: tuple[str, ...] = ("end_lsn", "command_id")

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("keys must be a sequence of one or more column names")

    @classmethod
    def capture_table(cls, keys: Sequence[str]) -> ChangeLayout:
        """Return a layout with SQL Server's change table column names."""
        return cls(
            keys=tuple(keys),
            lsn="__$start_lsn",
            seq="__$seqval",
            op="__$operation",
            mask="__$update_mask",
            unused=("__$end_lsn", "__$command_id"),
        )

    @classmethod
    def detect(cls, columns: Sequence[str], keys: Sequence[str]) -> ChangeLayout:
        """Return the SQL Server layout if ``columns`` has its LSN column, else the default."""
        capture_layout = cls.capture_table(keys)
        return capture_layout if capture_layout.lsn in columns else cls(tuple(keys))

    @property
    def sort_keys(self) -> list[str]:
        """The key columns in reverse order, as Spark sorts fastest on a high-cardinality column."""
        return list(reversed(self.keys))

    @property
    def position(self) -> list[str]:
        """The columns that identify a change and define log order."""
        return [self.lsn, self.seq, self.op]

    @property
    def metadata(self) -> list[str]:
        return [*self.position, self.mask, *self.unused]

    def payload(self, changes: DataFrame) -> list[str]:
        """Return the row image columns, including the key, in schema order."""
        excluded = {*self.metadata, LSN_TEXT, COMMIT_TIME}
        return [name for name in changes.columns if name not in excluded]

    def values(self, changes: DataFrame) -> list[str]:
        """Return the non-key payload columns."""
        return [name for name in self.payload(changes) if name not in self.keys]

    @property
    def is_delete(self) -> Column:
        return F.col(self.op) == DELETE

    @property
    def is_upsert(self) -> Column:
        return F.col(self.op).isin(INSERT, AFTER_UPDATE)

    @property
    def is_write(self) -> Column:
        """True for deletes and upserts; before-images and unknown codes are no-ops."""
        return F.col(self.op).isin(DELETE, INSERT, AFTER_UPDATE)

    @property
    def has_key(self) -> Column:
        return reduce(and_, map(F.isnotnull, self.keys))

    @property
    def position_text(self) -> list[Column]:
        """The LSN and sequence value formatted as hex strings for reports."""
        return [hex_text(self.lsn).alias(LSN_TEXT), hex_text(self.seq).alias(SEQ_TEXT)]
