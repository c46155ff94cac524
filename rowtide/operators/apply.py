"""Apply upserts, deletes and change logs to a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.layout import ChangeLayout
from rowtide.operators.changes import (
    ApplyMode,
    filter_applicable_changes,
    latest_change_per_key,
)
from rowtide.operators.reconcile import join_source_and_target


def delete_keys(
    target_df: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove rows whose key is in ``deletes``. Keys containing a null never match."""
    keys_to_delete = deletes.select(*keys).distinct()
    return target_df.join(keys_to_delete, list(keys), "left_anti").select(
        *target_df.columns
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source_df``, which must have one row per key, replacing matched rows in full."""
    return delete_keys(target_df, source_df, keys).unionByName(
        source_df.select(*target_df.columns)
    )


def apply_changes(
    target_df: DataFrame,
    changes: DataFrame,
    layout: ChangeLayout,
    mode: ApplyMode = ApplyMode.ORDERED,
) -> DataFrame:
    """Return the target table with ``changes`` applied.

    Deleting a missing key is a no-op, updating one inserts it, and a null in an upsert overwrites
    the existing value. Row order and duplicate changes do not affect the result.
    """
    untouched_df = delete_keys(
        target_df, filter_applicable_changes(changes, layout), layout.keys
    )
    upserts = latest_change_per_key(changes, layout, mode).filter(layout.is_upsert)
    return untouched_df.unionByName(upserts.select(*target_df.columns))


def upsert_outcomes(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the :func:`upsert` result with each key's ``outcome``: inserted, replaced or kept."""
    outcome = (
        F.when(F.isnull("source"), "kept")
        .when(F.isnull("target"), "inserted")
        .otherwise("replaced")
    )
    merged_df = join_source_and_target(source_df, target_df, keys).select(
        *keys, F.coalesce("source", "target").alias("row"), outcome.alias("outcome")
    )
    return merged_df.select(*keys, "row.*", "outcome").select(
        *target_df.columns, "outcome"
    )


def apply_outcomes(
    target_df: DataFrame, changes: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Return the final row and ``outcome`` for each key in the table or the change log.

    Existing keys are untouched, deleted, unchanged or updated. New keys are inserted, or no_effect
    if their latest change is a delete. ``is_live`` is false for tombstones, which have only a key.
    """
    image = F.struct(*layout.values(target_df))
    old_df = target_df.select(*layout.keys, image.alias("old"))
    new_df = latest_change_per_key(changes, layout).select(
        *layout.keys, image.alias("new"), layout.is_delete.alias("is_delete")
    )
    is_untouched = F.isnull("new")
    is_new_key = F.isnull("old")
    is_delete = F.col("is_delete")
    outcome = (
        F.when(is_untouched, "untouched")
        .when(is_delete & is_new_key, "no_effect")
        .when(is_delete, "deleted")
        .when(is_new_key, "inserted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    final_image = F.when(is_untouched, F.col("old")).when(~is_delete, F.col("new"))
    merged_df = old_df.join(new_df, list(layout.keys), "full").select(
        *layout.keys, final_image.alias("row"), outcome.alias("outcome")
    )
    flattened_df = merged_df.select(
        *layout.keys, "row.*", "outcome", F.isnotnull("row").alias("is_live")
    )
    return flattened_df.select(*target_df.columns, "outcome", "is_live")


def find_mode_divergence(
    changes: DataFrame, layout: ChangeLayout, batch_col: str
) -> DataFrame:
    """Find keys both deleted and upserted in a batch, and the unordered mode that misapplies each.

    ``batch_col`` identifies the batch. Duplicate changes are counted once.
    """
    distinct_changes = (
        filter_applicable_changes(changes, layout)
        .select(batch_col, *layout.keys, *layout.position)
        .distinct()
    )
    latest_is_delete = F.max_by(layout.is_delete, F.struct(*layout.position))
    wrong_mode = F.when(latest_is_delete, ApplyMode.DELETES_FIRST.value).otherwise(
        ApplyMode.UPSERTS_FIRST.value
    )
    key_stats = distinct_changes.groupBy(batch_col, *layout.keys).agg(
        F.count_if(layout.is_delete).alias("n_deletes"),
        F.count_if(layout.is_upsert).alias("n_upserts"),
        wrong_mode.alias("wrong_mode"),
    )
    return key_stats.filter((F.col("n_deletes") > 0) & (F.col("n_upserts") > 0))
