"""Reconcile two keyed tables, from per-slice counts to cell-level differences.

Comparisons are null-safe, match strings exactly, and use the target's columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rowtide.functions.images import differing_field_names, field_differs
from rowtide.functions.values import format_value
from rowtide.layout import AFTER_UPDATE, DELETE, INSERT, ChangeLayout
from rowtide.operators.frames import union_with_label
from rowtide.operators.intervals import with_interval_totals


class ReconciliationResult(NamedTuple):
    """The outcome of validating a target against its source."""

    n_source: int
    n_target: int
    n_mismatches: int
    passed: bool


def _value_columns(target: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in target.columns if name not in keys]


def _mismatch_status() -> Column:
    """Classify the mismatch between a source and target row, or return null if they match."""
    return (
        F.when(F.isnull("target"), "missing")
        .when(F.isnull("source"), "extra")
        .when(F.col("source") != F.col("target"), "changed")
    )


def join_source_and_target(
    source: DataFrame, target: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join on ``keys``, packing the non-key columns into ``source`` and ``target`` structs.

    The result has one row per key. A struct is null if the key is missing from that side.
    """
    image = F.struct(*_value_columns(target, keys))
    return source.select(*keys, image.alias("source")).join(
        target.select(*keys, image.alias("target")), list(keys), how
    )


def find_mismatches(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return mismatched keys with a ``status`` of missing (from the target), extra or changed.

    For a changed key, ``differing`` lists the mismatched columns in schema order.
    """
    differing_cols = differing_field_names(
        "source", "target", _value_columns(target, keys)
    )
    return (
        join_source_and_target(source, target, keys)
        .withColumn("status", _mismatch_status())
        .filter(F.isnotnull("status"))
        .select(
            *keys,
            "status",
            F.when(F.col("status") == "changed", differing_cols).alias("differing"),
        )
    )


def verdict(source: DataFrame, mismatches: DataFrame) -> ReconciliationResult:
    """Summarize :func:`find_mismatches` output, deriving the target's size without scanning it."""
    status_counts = dict(mismatches.groupBy("status").count().collect())
    n_source = source.count()
    n_target = (
        n_source - status_counts.get("missing", 0) + status_counts.get("extra", 0)
    )
    return ReconciliationResult(
        n_source, n_target, sum(status_counts.values()), passed=not status_counts
    )


def compare_counts_by(
    source: DataFrame, target: DataFrame, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Count rows and mismatches for each value of the key column ``group_col``."""
    status = F.col("status")
    return (
        join_source_and_target(source, target, keys)
        .withColumn("status", _mismatch_status())
        .groupBy(group_col)
        .agg(
            F.count("source").alias("n_source"),
            F.count("target").alias("n_target"),
            F.count_if(status == "missing").alias("n_missing"),
            F.count_if(status == "extra").alias("n_extra"),
            F.count_if(status == "changed").alias("n_changed"),
            (F.count(status) == 0).alias("in_sync"),
        )
    )


def find_mismatched_slices(
    source: DataFrame, target: DataFrame, group_col: str
) -> DataFrame:
    """Return the ``group_col`` values whose rows differ, with ``n_source`` and ``n_target``.

    Each task sums its row hashes per slice, so only partial checksums are shuffled. This is a
    cheap first check for large tables; a hash collision hides a mismatch in about 1 in 2**64 slices.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    columns = target.columns
    row_hash = (
        F.xxhash64(*columns, *map(F.isnull, columns))
        .cast("decimal(20)")
        .alias("row_hash")
    )
    hashes_by_side = {
        "source": source.select(group_col, row_hash),
        "target": target.select(group_col, row_hash),
    }
    is_source = F.col("side") == "source"
    slices = union_with_label(hashes_by_side, "side").groupBy(group_col)
    totals = slices.agg(
        F.count_if(is_source).alias("n_source"),
        F.count_if(~is_source).alias("n_target"),
        F.sum(F.when(is_source, F.col("row_hash")).otherwise(-F.col("row_hash"))).alias(
            "balance"
        ),
    )
    return totals.filter("balance <> 0 OR n_source <> n_target").drop("balance")


def unpivot_differences(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Unpivot the struct columns ``left`` and ``right`` into one row per differing field.

    The other columns are followed by ``column_name``, ``<left>_value`` and ``<right>_value``.
    """

    def build_field_diff(field: StructField) -> Column:
        formatted_values = [
            format_value(F.col(side)[field.name], field.dataType).alias(f"{side}_value")
            for side in (left, right)
        ]
        return F.when(
            field_differs(left, right, field.name), F.struct(*formatted_values)
        ).alias(field.name)

    id_cols = [name for name in pairs.columns if name not in (left, right)]
    diff_cols = [build_field_diff(field) for field in pairs.schema[left].dataType]
    cell_diffs = pairs.unpivot(id_cols, diff_cols, "column_name", "_values").filter(
        F.isnotnull("_values")
    )
    return cell_diffs.select(*id_cols, "column_name", "_values.*")


def cell_differences(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per mismatched cell for keys in both tables, with both values as strings."""
    changed_rows = join_source_and_target(source, target, keys, "inner").filter(
        F.col("source") != F.col("target")
    )
    return unpivot_differences(changed_rows, "source", "target")


def generate_repair_changes(
    source: DataFrame, target: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Generate the minimal changes (operation code and row image) to sync target with source."""
    op = (
        F.when(F.isnull("target"), INSERT)
        .when(F.isnull("source"), DELETE)
        .otherwise(AFTER_UPDATE)
    )
    repairs = (
        join_source_and_target(source, target, layout.keys)
        .filter(~F.equal_null("source", "target"))
        .select(
            op.alias(layout.op),
            *layout.keys,
            F.coalesce("source", "target").alias("row"),
        )
    )
    return repairs.select(layout.op, *layout.keys, "row.*").select(
        layout.op, *target.columns
    )


def run_spot_checks(
    checks: DataFrame,
    bounds: tuple[str, str],
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    column: str,
) -> DataFrame:
    """Compare the tables within each check's inclusive ``bounds`` on the key column ``column``.

    Adds ``n_source``, ``n_target``, ``n_equal`` and ``passed``. The tables are compared once,
    regardless of the number of checks or how much their ranges overlap.
    """
    match_flags = join_source_and_target(source, target, keys).select(
        column,
        F.isnotnull("source").cast("int").alias("n_source"),
        F.isnotnull("target").cast("int").alias("n_target"),
        F.equal_null("source", "target").cast("int").alias("n_equal"),
    )
    n_equal = F.col("n_equal")
    passed = (F.col("n_source") == n_equal) & (F.col("n_target") == n_equal)
    return with_interval_totals(checks, bounds, match_flags, column).withColumn(
        "passed", passed
    )
