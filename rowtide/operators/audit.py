"""Audit a change log for inconsistencies in the log itself or in its target table.

Duplicate changes are counted once, except in checks that look for duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import differing_field_names
from rowtide.functions.lsn import hex_text
from rowtide.functions.values import micros_between
from rowtide.layout import (
    AFTER_UPDATE,
    BEFORE_UPDATE,
    COMMIT_TIME,
    DELETE,
    INSERT,
    LSN_TEXT,
    ChangeLayout,
)
from rowtide.operators.changes import filter_applicable_changes
from rowtide.operators.history import with_initial_load
from rowtide.operators.running import (
    WindowFrame,
    previous_row,
    running_max,
    running_sum,
    with_running,
)
from rowtide.scratch import materialize


def find_change_anomalies(
    changes: DataFrame, initial_df: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Find inserts of existing keys and updates or deletes of missing keys, labeled in ``anomaly``.

    Each indicates a lost change or an incorrect initial load. ``previous_lsn`` is the LSN of the
    key's previous change, if any.
    """
    writes = filter_applicable_changes(changes, layout).select(
        *layout.keys, *layout.position
    )
    timeline = with_running(
        with_initial_load(writes, initial_df, layout),
        {"previous": previous_row(*layout.position)},
        order=layout.position,
        by=layout.keys,
        drop_copies=True,
    )
    op, previous = F.col(layout.op), F.col("previous")
    key_existed = F.coalesce(previous[layout.op] != DELETE, F.lit(False))
    anomaly = (
        F.when((op == INSERT) & key_existed, "insert_on_live")
        .when((op == AFTER_UPDATE) & ~key_existed, "update_on_absent")
        .when((op == DELETE) & ~key_existed, "delete_on_absent")
    )
    return timeline.select(
        *layout.position_text,
        layout.op,
        *layout.keys,
        anomaly.alias("anomaly"),
        hex_text(previous[layout.lsn]).alias("previous_lsn"),
    ).filter(F.isnotnull("anomaly"))


def find_before_image_conflicts(
    changes: DataFrame, initial_df: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Find deletes and before-images that differ from the replica's row at that log position.

    ``differing`` lists the mismatched columns. A before-image for a key missing from the replica
    is not a conflict; :func:`find_change_anomalies` reports those.
    """
    value_cols = layout.values(changes)
    is_before_image = F.col(layout.op) == BEFORE_UPDATE
    # Before-images hold the row's prior state, so they sort first within a sequence value.
    op_order = F.when(is_before_image, 0).otherwise(F.col(layout.op))
    images = changes.filter(
        (layout.is_write | is_before_image) & layout.has_key
    ).select(*layout.keys, *layout.position, op_order.alias("_turn"), *value_cols)
    image = F.struct(*value_cols)
    write_event = F.when(
        layout.is_write, F.struct(*layout.position, image.alias("image"))
    )
    timeline = with_running(
        with_initial_load(images, initial_df, layout),
        {"_written": running_max(write_event, WindowFrame.BEFORE)},
        order=[layout.lsn, layout.seq, "_turn"],
        by=layout.keys,
        drop_copies=True,
    )
    key_existed = F.col("_written")[layout.op] != DELETE
    image_pairs = timeline.filter(
        (layout.is_delete | is_before_image) & key_existed
    ).withColumns({"_logged": image, "_held": F.col("_written.image")})
    return image_pairs.filter(F.col("_logged") != F.col("_held")).select(
        *layout.position_text,
        layout.op,
        *layout.keys,
        differing_field_names("_logged", "_held", value_cols).alias("differing"),
    )


def find_backdated_commits(lsn_times: DataFrame) -> DataFrame:
    """Find commits timestamped before a commit with a lower LSN, with the lag in ``behind_us``."""
    commits = lsn_times.select(
        "start_lsn", F.col("tran_end_time").alias(COMMIT_TIME)
    ).dropna()
    timeline = with_running(
        commits, {"clock_time": running_max(COMMIT_TIME)}, order=["start_lsn"]
    )
    commit_time = F.col(COMMIT_TIME)
    high_watermark = F.col("clock_time")
    return timeline.filter(commit_time < high_watermark).select(
        hex_text("start_lsn").alias(LSN_TEXT),
        commit_time,
        high_watermark,
        micros_between(commit_time, high_watermark).alias("behind_us"),
    )


def find_redelivered_runs(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Find maximal runs of consecutive transactions that each contain a duplicate change."""
    delivery_counts = changes.groupBy(*layout.position).agg(
        F.count("*").alias("copies")
    )
    transactions = delivery_counts.groupBy(layout.lsn).agg(
        F.sum(F.col("copies") - 1).alias("extra_rows"), F.max("copies").alias("copies")
    )
    # Gaps and islands: the running count of duplicate-free transactions is constant within a run.
    is_duplicate_free = F.col("copies") == 1
    numbered_df = with_running(
        materialize(transactions),
        {"run": running_sum(is_duplicate_free.cast("int"))},
        order=[layout.lsn],
    )
    return (
        numbered_df.filter(~is_duplicate_free)
        .groupBy("run")
        .agg(
            hex_text(F.min(layout.lsn)).alias("first_lsn"),
            hex_text(F.max(layout.lsn)).alias("last_lsn"),
            F.count("*").alias("n_transactions"),
            F.sum("extra_rows").alias("n_extra_rows"),
            F.max("copies").alias("max_copies"),
        )
        .drop("run")
    )
