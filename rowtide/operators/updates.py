"""Derive column-level changes from the before- and after-images of updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import differing_field_names
from rowtide.functions.lsn import mask_has_bit
from rowtide.layout import AFTER_UPDATE, BEFORE_UPDATE, ChangeLayout
from rowtide.operators.reconcile import unpivot_differences
from rowtide.operators.skew import top_row_per_key


def pair_update_images(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return one row per update with its position, mask, and ``old`` and ``new`` image structs.

    ``old`` is null if the log has no before-image. Images are deduplicated, which also leaves
    both sides partitioned and sorted for the join.
    """
    join_keys = [layout.lsn, layout.seq]
    image = F.struct(*layout.payload(changes))

    def select_images(op: int, name: str, *extra_cols: str) -> DataFrame:
        deduplicated = top_row_per_key(
            changes.filter(F.col(layout.op) == op), join_keys, [F.col(layout.op)]
        )
        return deduplicated.select(*join_keys, *extra_cols, image.alias(name))

    after_images = select_images(AFTER_UPDATE, "new", layout.mask)
    before_images = select_images(BEFORE_UPDATE, "old")
    return after_images.join(before_images, join_keys, "left")


def changed_cells(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Return one row per update and changed column, with the new key and both values as strings."""
    updates = pair_update_images(changes, layout).filter(F.isnotnull("old"))
    new_key_cols = [f"new.{name}" for name in layout.keys]
    image_pairs = updates.select(layout.lsn, layout.seq, *new_key_cols, "old", "new")
    return unpivot_differences(image_pairs, "old", "new").select(
        *layout.position_text, "column_name", *layout.keys, "old_value", "new_value"
    )


def column_update_stats(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """For each payload column, count the updates that flag it, change it, and set it to null.

    Updates have few distinct patterns, so they are pre-aggregated by pattern before computing
    the per-column counts.
    """
    payload_cols = layout.payload(changes)
    changed_cols = F.when(
        F.isnotnull("old"), differing_field_names("old", "new", payload_cols)
    )
    null_cols = F.concat_ws(
        ",", *[F.when(F.isnull(f"new.{name}"), name) for name in payload_cols]
    )
    pattern_counts = (
        pair_update_images(changes, layout)
        .groupBy(
            layout.mask, changed_cols.alias("changed"), null_cols.alias("left_null")
        )
        .count()
    )

    def count_updates(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def build_column_stats(bit: int, name: str) -> Column:
        is_changed = F.find_in_set(F.lit(name), "changed") > 0
        is_null = F.find_in_set(F.lit(name), "left_null") > 0
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(bit + 1).alias("column_no"),
            count_updates(mask_has_bit(layout.mask, bit)).alias("n_flagged"),
            count_updates(is_changed).alias("n_changed"),
            count_updates(is_changed & is_null).alias("n_nulled"),
        )

    column_stats = F.array(
        *[build_column_stats(bit, name) for bit, name in enumerate(payload_cols)]
    )
    return pattern_counts.agg(column_stats.alias("all")).select(F.inline("all"))
