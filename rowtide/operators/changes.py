"""Filter, route and compact change log records."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.layout import COMMIT_TIME, ChangeLayout
from rowtide.operators.skew import HotKeys, salted_join, top_row_per_key


class ApplyMode(Enum):
    """Which change takes precedence when a batch both deletes and upserts a key."""

    ORDERED = "ordered"
    """The latest change in log order wins. Only this mode is correct regardless of batching."""

    DELETES_FIRST = "deletes_first"
    """Apply all deletes, then all upserts: a row that is inserted and then deleted is retained."""

    UPSERTS_FIRST = "upserts_first"
    """Apply all upserts, then all deletes: a row that is deleted and then reinserted is lost."""


def filter_offset_range(
    df: DataFrame,
    offset_col: str,
    after: Column | bytes | None = None,
    through: Column | bytes | None = None,
) -> DataFrame:
    """Filter to rows with ``after < offset_col <= through``; None leaves that side unbounded.

    Adjacent ranges have no overlaps or gaps. Both bounds are pushed down to the source.
    """
    if after is not None:
        df = df.filter(F.col(offset_col) > F.lit(after))
    if through is not None:
        df = df.filter(F.col(offset_col) <= F.lit(through))
    return df


def with_commit_time(
    df: DataFrame, lsn_times: DataFrame, lsn_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``lsn_time``, the commit time of the LSN in ``lsn_col``, or null if it is unknown.

    ``lsn_times`` is the database's mapping from ``start_lsn`` to ``tran_end_time``. It grows with
    the log, so Spark broadcasts it only if its measured size is small. ``hot_keys``, the LSNs of
    large transactions, are salted across tasks. They are detected automatically if not provided.
    """
    commit_times = lsn_times.select("start_lsn", "tran_end_time").toDF(
        lsn_col, COMMIT_TIME
    )
    joined_df = salted_join(df, commit_times, [lsn_col], "left", hot_keys)
    return joined_df.select(*df.columns, COMMIT_TIME)


def with_null_position(df: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Add null position columns to initial load rows so that they sort before all changes."""
    column_types = zip(layout.position, ("binary", "binary", "int"))
    return df.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in column_types}
    )


def filter_applicable_changes(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return the changes that can be applied: deletes and upserts with no null key columns."""
    return changes.filter(layout.is_write & layout.has_key)


def keyless(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return the deletes and upserts that cannot match a row because a key column is null."""
    return changes.filter(layout.is_write & ~layout.has_key)


def route_changes(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return each change's ``route`` (upsert, delete, quarantine or ignored) and its payload."""
    route = (
        F.when(~layout.is_write, "ignored")
        .when(~layout.has_key, "quarantine")
        .when(layout.is_delete, "delete")
        .otherwise("upsert")
    )
    return changes.select(route.alias("route"), *layout.payload(changes))


def newest_first(layout: ChangeLayout) -> list[Column]:
    """Return the reverse log order. Inserts sort before deletes with the same sequence value."""
    return [F.desc(name) for name in layout.position]


def latest_change_per_key(
    changes: DataFrame, layout: ChangeLayout, mode: ApplyMode = ApplyMode.ORDERED
) -> DataFrame:
    """Return the change that ``mode`` applies last for each key, with all of its columns."""
    order = newest_first(layout)
    if mode is ApplyMode.DELETES_FIRST:
        order = [layout.is_upsert.desc(), *order]
    elif mode is ApplyMode.UPSERTS_FIRST:
        order = [layout.is_delete.desc(), *order]
    return top_row_per_key(
        filter_applicable_changes(changes, layout), layout.sort_keys, order
    )


def conflate(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return the latest insert or update for each key, ignoring deletes."""
    return latest_change_per_key(changes.filter(layout.is_upsert), layout)


def net_effect(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return each key's latest change, with ``is_delete`` and its change count, ``n_changes``.

    Duplicate changes are counted once. Counting uses only the key and position columns, so only
    the latest row images are shuffled.
    """
    distinct_changes = (
        filter_applicable_changes(changes, layout)
        .select(*layout.keys, *layout.position)
        .distinct()
    )
    counts = distinct_changes.groupBy(*layout.sort_keys).agg(
        F.count("*").alias("n_changes")
    )
    joined_df = latest_change_per_key(changes, layout).join(counts, layout.sort_keys)
    return joined_df.select(
        *changes.columns, layout.is_delete.alias("is_delete"), "n_changes"
    )


def flag_superseded_upserts(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return upserts with a complete key, flagged as ``superseded`` if the key is later deleted.

    Checking the key's latest delete is sufficient, so each upsert joins to one row instead of to
    every delete of its key. A delete with the same sequence value as the upsert is the first half
    of the same update and doesn't supersede it.
    """
    log_position = F.struct(layout.lsn, layout.seq)
    writes = filter_applicable_changes(changes, layout)
    latest_deletes = (
        writes.filter(layout.is_delete)
        .groupBy(*layout.keys)
        .agg(F.max(log_position).alias("_deleted"))
    )
    upserts = writes.filter(layout.is_upsert)
    joined_df = salted_join(upserts, latest_deletes, layout.keys, "left")
    is_superseded = F.coalesce(F.col("_deleted") > log_position, F.lit(False))
    return joined_df.select(*changes.columns, is_superseded.alias("superseded"))


def compact(changes: DataFrame, layout: ChangeLayout, through: bytes) -> DataFrame:
    """Compact the log without changing its effect on any table.

    Up to and including offset ``through``, only the latest change per key is kept. Later changes
    are only deduplicated.
    """
    compacted_df = latest_change_per_key(
        filter_offset_range(changes, layout.lsn, through=through), layout
    )
    return compacted_df.unionByName(
        filter_offset_range(changes, layout.lsn, after=through).distinct()
    )


def format_changes(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Format changes for reports: log position as text, operation code and payload."""
    return changes.select(*layout.position_text, layout.op, *layout.payload(changes))
