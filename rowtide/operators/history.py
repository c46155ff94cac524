"""Reconstruct the history of a keyed table from its initial load and change log."""

from __future__ import annotations

from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.lsn import hex_text
from rowtide.functions.values import decimal_sum, typed_literal
from rowtide.layout import BEFORE_UPDATE, COMMIT_TIME, DELETE, INSERT, ChangeLayout
from rowtide.operators.changes import (
    filter_applicable_changes,
    newest_first,
    filter_offset_range,
    with_commit_time,
)
from rowtide.operators.frames import union_by_name
from rowtide.operators.running import next_row, running_sum, with_running
from rowtide.operators.skew import top_row_per_key
from rowtide.operators.slices import with_bucket_index


def with_initial_load(
    changes: DataFrame, initial_load: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Union ``changes`` with the initial load, represented as inserts whose null LSN sorts first."""
    initial_inserts = initial_load.withColumn(layout.op, F.lit(INSERT))
    return union_by_name([changes, initial_inserts]).select(*changes.columns)


def row_versions(
    changes: DataFrame,
    initial_load: DataFrame,
    lsn_times: DataFrame,
    layout: ChangeLayout,
) -> DataFrame:
    """Build SCD Type 2 history: one row per key version, with its LSN and commit time range.

    Each initial row and each upsert is a version, numbered per key in ``version_no``. The key's
    next change closes it, and ``ended_by`` records that change's type. The end columns are null
    for a current version.
    """
    payload_cols = layout.payload(changes)
    writes = filter_applicable_changes(changes, layout).select(
        *layout.position, *payload_cols
    )
    timestamped_writes = with_commit_time(writes, lsn_times, layout.lsn)
    history = with_running(
        with_initial_load(timestamped_writes, initial_load, layout),
        {
            "version_no": running_sum(layout.is_upsert.cast("int")),
            "next": next_row(*layout.position, COMMIT_TIME),
        },
        order=layout.position,
        by=layout.keys,
        drop_copies=True,
        cut_like=with_initial_load(writes, initial_load, layout),
    )
    next_op = F.col("next")[layout.op]
    return history.filter(layout.is_upsert).select(
        *payload_cols,
        "version_no",
        hex_text(layout.lsn).alias("from_lsn"),
        hex_text(F.col("next")[layout.lsn]).alias("to_lsn"),
        F.when(next_op == DELETE, "delete")
        .when(next_op != DELETE, "upsert")
        .alias("ended_by"),
        F.col(COMMIT_TIME).alias("from_time"),
        F.col("next")[COMMIT_TIME].alias("to_time"),
    )


def offset_at(lsn_times: DataFrame, timestamp: datetime) -> bytes | None:
    """Return the highest LSN committed at or before ``timestamp``, or None if there is none."""
    cutoff = typed_literal(timestamp, lsn_times.schema["tran_end_time"].dataType)
    return (
        lsn_times.filter(F.col("tran_end_time") <= cutoff)
        .agg(F.max("start_lsn"))
        .first()[0]
    )


def plan_rollback(
    changes: DataFrame, layout: ChangeLayout, target_lsn: bytes
) -> DataFrame:
    """Return the action needed for each key to roll a table back to ``target_lsn``.

    The key's first change after that offset determines ``undo_action``: restore for a
    before-image, remove for an insert, and unknown for an after-image with no before-image.
    """
    has_before_image = F.col(layout.op).isin(DELETE, BEFORE_UPDATE)
    later_changes = filter_offset_range(changes, layout.lsn, after=target_lsn).filter(
        (layout.is_write | has_before_image) & layout.has_key
    )
    first_changes = top_row_per_key(
        later_changes, layout.keys, [F.asc(name) for name in layout.position]
    )
    undo_action = (
        F.when(has_before_image, "restore")
        .when(F.col(layout.op) == INSERT, "remove")
        .otherwise("unknown")
    )
    old_values = {
        name: F.when(has_before_image, F.col(name)) for name in layout.values(changes)
    }
    return first_changes.withColumns(old_values).select(
        *layout.payload(changes),
        undo_action.alias("undo_action"),
        hex_text(layout.lsn).alias("first_lsn"),
    )


def closing_totals(
    changes: DataFrame,
    initial_load: DataFrame,
    lsn_times: DataFrame,
    layout: ChangeLayout,
    group_col: str,
    amount_col: str,
) -> DataFrame:
    """Compute end-of-day active row counts and ``amount_col`` totals per key column ``group_col``.

    A day closes at the highest LSN committed on or before it. To avoid rebuilding the table for
    each day, every row version emits a positive delta on its start day and a negative delta on
    its end day. The totals are the cumulative sums of those deltas.
    """
    # Only one row per calendar day is collected to the driver.
    daily_max_lsns = sorted(
        lsn_times.filter(F.isnotnull("tran_end_time"))
        .groupBy(F.col("tran_end_time").cast("date"))
        .agg(F.max("start_lsn"))
        .collect()
    )
    days = F.lit([day.isoformat() for day, _ in daily_max_lsns]).cast("array<date>")
    closing_lsns = list(accumulate((lsn for _, lsn in daily_max_lsns), max))

    writes = filter_applicable_changes(changes, layout).select(
        *layout.keys, *layout.position, amount_col
    )
    bucketed = with_bucket_index(
        with_initial_load(writes, initial_load, layout),
        "day_no",
        layout.lsn,
        closing_lsns,
    )

    # From here on, each key (and later each group) has at most one row per day.
    closing_rows = top_row_per_key(
        bucketed, [*layout.keys, "day_no"], newest_first(layout)
    )
    next_change_day = F.lead("day_no").over(
        Window.partitionBy(*layout.keys).orderBy("day_no")
    )
    versions = closing_rows.withColumn("gone_on", next_change_day).filter(
        layout.is_upsert
    )
    start_delta = F.struct("day_no", F.lit(1).alias("n_rows"), amount_col)
    end_delta = F.struct(
        F.col("gone_on").alias("day_no"),
        F.lit(-1).alias("n_rows"),
        (-F.col(amount_col)).alias(amount_col),
    )
    scale = changes.schema[amount_col].dataType.scale
    daily_deltas = (
        versions.select(group_col, F.inline(F.array(start_delta, end_delta)))
        .filter(F.col("day_no") < len(closing_lsns))
        .groupBy(group_col, "day_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            decimal_sum(amount_col, scale).alias("total"),
        )
    )

    group_window = Window.partitionBy(group_col).orderBy("day_no")
    running_totals = daily_deltas.select(
        group_col,
        F.sequence(
            "day_no", F.lead("day_no", 1, len(closing_lsns)).over(group_window) - 1
        ).alias("day_nos"),
        F.sum("n_rows").over(group_window).alias("n_rows"),
        F.sum("total").over(group_window).alias("total"),
    )
    daily_totals = running_totals.filter(F.col("n_rows") > 0).withColumn(
        "day_no", F.explode("day_nos")
    )
    return daily_totals.select(
        F.get(days, "day_no").alias("closing_day"), group_col, "n_rows", "total"
    )
