"""Evolve a replica's schema when the source schema changes.

A change table has a fixed schema, so when the source is altered the database creates a second one
and writes to both for a while. The replica reads the old one up to a cutover offset, then switches
to the new one.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rowtide.layout import ChangeLayout
from rowtide.sources import Source
from rowtide.streaming.sinks import ReplicaSink
from rowtide.streaming.stream import ChangeStream
from rowtide.tables import KeyedTable, Warehouse

logger = logging.getLogger(__name__)

SCHEMA_VERSION = "schema_version"


class ChangeTable(NamedTuple):
    """One version of a source's change log. Replicas store ``version`` in ``schema_version``."""

    source: Source
    layout: ChangeLayout
    version: int

    @property
    def columns(self) -> dict[str, StructField]:
        """The payload fields, keyed by lowercase column name."""
        empty_df = self.source.no_rows()
        return {
            name.lower(): empty_df.schema[name]
            for name in self.layout.payload(empty_df)
        }


def switch_change_table(
    warehouse: Warehouse,
    replica: KeyedTable,
    old: ChangeTable,
    new: ChangeTable,
    cutover_offset: str,
) -> ChangeStream:
    """Apply ``old`` through ``cutover_offset``, evolve the replica and return a stream for ``new``.

    Added columns are null in older rows and dropped columns are null in newer rows; both are listed
    in the ``schema_change`` report. Every step is idempotent, so repeat the call to restart.

    Raises:
        ValueError: if the key columns or their types would change. Raised before any write.
    """
    old_fields, new_fields = old.columns, new.columns
    keys = [key.lower() for key in replica.keys]
    keys_match = all(
        key in new_fields and new_fields[key].dataType == old_fields[key].dataType
        for key in keys
    )
    if not keys_match or set(old.layout.keys) != set(new.layout.keys):
        raise ValueError(
            f"{new.source.name} changes the key of {replica}, which needs a reload"
        )

    _stream(warehouse, replica, old, stop_at=cutover_offset).catch_up()
    added_fields = [
        field for name, field in new_fields.items() if name not in old_fields
    ]
    dropped_columns = [
        field.name for name, field in old_fields.items() if name not in new_fields
    ]
    replica.add_columns(added_fields)
    report = {
        "added": [field.name for field in added_fields],
        "dropped": dropped_columns,
    }
    logger.info("%s switches to %s: %s", replica, new.source.name, report)
    warehouse.report("schema_change").update(lambda _: report)
    return _stream(
        warehouse, replica, new, start_after=replica.offset or cutover_offset
    )


def _stream(
    warehouse: Warehouse, replica: KeyedTable, change_table: ChangeTable, **bounds: str
) -> ChangeStream:
    source_fields = change_table.columns

    def align_schema(changes_df: DataFrame) -> DataFrame:
        missing_fields = [
            field
            for field in replica.manifest.schema
            if field.name.lower() not in source_fields
        ]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        return changes_df.withColumns(
            null_columns | {SCHEMA_VERSION: F.lit(change_table.version)}
        )

    sink = ReplicaSink(
        [replica], change_table.layout, warehouse.quarantine(change_table.source.name)
    )
    return ChangeStream(
        change_table.source,
        sink,
        warehouse,
        app_name=replica.name,
        transform=align_schema,
        **bounds,
    )
