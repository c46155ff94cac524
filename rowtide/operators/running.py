"""Skew-resistant running aggregates and lag/lead, computed globally or per key.

A standard window sends each partition to one task: the entire log if it is unpartitioned, or a
hot key's entire history if it is partitioned by key. This module range-partitions the rows into
slices first, evaluates the window within each slice, and then combines the result with the
carry-over from the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.slices import SliceBoundaries


class WindowFrame(Enum):
    """The rows included in a running aggregate, relative to the current row."""

    THROUGH = "earlier rows and this one"
    BEFORE = "earlier rows"
    AFTER = "later rows"
    PREVIOUS = "the row before"
    NEXT = "the row after"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function to combine two partial results."""

    value: Column | str
    span: WindowFrame
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[str, str], Column]

    def over(self, partition_cols: Sequence[str], order: Sequence[str]) -> Column:
        """Return this aggregate as a standard window expression."""
        direction = F.desc if self.span is WindowFrame.AFTER else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        if self.span is WindowFrame.PREVIOUS:
            return F.lag(self.value).over(window)
        if self.span is WindowFrame.NEXT:
            return F.lead(self.value).over(window)
        frame_end = Window.currentRow if self.span is WindowFrame.THROUGH else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def of_other_slices(self, total_col: str) -> RunningAggregate:
        """Return the aggregate that computes carry-over from per-slice totals in ``total_col``."""
        frame = WindowFrame.BEFORE if self.span is WindowFrame.THROUGH else self.span
        return replace(self, value=total_col, span=frame)


def running_sum(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a running sum of the non-null values in ``frame``, or 0 if there are none."""
    return RunningAggregate(
        value,
        frame,
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def running_min(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a running minimum of the non-null values in ``frame``."""
    return RunningAggregate(value, frame, F.min, F.least)


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a running maximum of the non-null values in ``frame``.

    For a struct that starts with the sort columns, this is the frame's last non-null value.
    """
    return RunningAggregate(value, frame, F.max, F.greatest)


def previous_row(*columns: str) -> RunningAggregate:
    """Define a lag over a struct of ``columns``, which must start with the sort columns."""
    return RunningAggregate(F.struct(*columns), WindowFrame.PREVIOUS, F.max, F.coalesce)


def next_row(*columns: str) -> RunningAggregate:
    """Define a lead over a struct of ``columns``, which must start with the sort columns."""
    return RunningAggregate(F.struct(*columns), WindowFrame.NEXT, F.min, F.coalesce)


def with_running(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    order: Sequence[str],
    by: Sequence[str] = (),
    drop_copies: bool = False,
    cut_like: DataFrame | None = None,
) -> DataFrame:
    """Add running ``aggregates`` in ascending ``order`` (nulls first) within each ``by`` group.

    ``df`` is shuffled once but read multiple times, so materialize it if it is expensive. Without
    ``by`` or an ``AFTER`` frame, the result is sorted within and across partitions.

    Args:
        drop_copies: Deduplicate on ``by`` and ``order``. Duplicates must be identical rows.
        cut_like: A cheaper DataFrame to sample for slice boundaries, with a similar distribution
            of ``by`` and ``order``.
    """
    group_hash = F.xxhash64(*by) if by else F.lit(0)
    sample_source = df if cut_like is None else cut_like
    boundaries = SliceBoundaries.of(
        sample_source.select(group_hash.alias("_group"), *order)
    )
    # The hash comes first because Spark sorts fastest with a high-cardinality leading column.
    partition_cols = ["_group", *by, "_slice"]

    # A group that contains no boundary fits in one slice, so it is known to be small.
    is_split = F.col("_group").isin(sorted(set(boundaries.values("_group"))))
    hashed = df.withColumn("_group", group_hash)
    split_groups = hashed.filter(is_split)
    if drop_copies:
        split_groups = split_groups.distinct()
        sliced = boundaries.distribute(
            hashed.filter(~is_split).union(split_groups), "_slice"
        )
        sliced = _drop_sorted_duplicates(sliced, partition_cols, order)
    else:
        sliced = boundaries.distribute(hashed, "_slice")

    local_cols = {
        f"_own_{name}": agg.over(partition_cols, order)
        for name, agg in aggregates.items()
    }
    carries = _compute_slice_carries(
        boundaries.assign(split_groups, "_slice"), aggregates, partition_cols
    )
    joined = sliced.withColumns(local_cols).join(
        F.broadcast(carries), F.struct(*partition_cols) == F.col("_piece"), "left"
    )
    combined_cols = [
        agg.combine(f"_own_{name}", f"_carried_{name}").alias(name)
        for name, agg in aggregates.items()
    ]
    return joined.select(*df.columns, *combined_cols)


def _drop_sorted_duplicates(
    df: DataFrame, partition_cols: list[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows, reusing the sort that the running aggregates already require."""
    is_duplicate = (
        previous_row(*order).over(partition_cols, order).eqNullSafe(F.struct(*order))
    )
    return df.withColumn("_is_copy", is_duplicate).filter("NOT _is_copy")


def _compute_slice_carries(
    df: DataFrame, aggregates: Mapping[str, RunningAggregate], partition_cols: list[str]
) -> DataFrame:
    """For each slice of a split group, compute the carry-over from the group's other slices.

    The result has at most two rows per slice, comparable to the boundary list that every task
    already holds, so it fits in a single task and can be broadcast.
    """
    group_col, *by, slice_col = partition_cols
    total_cols = [
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    ]
    carry_cols = [
        agg.of_other_slices(name)
        .over([group_col, *by], [slice_col])
        .alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    ]
    # Aggregate the group column: a constant would make Spark warn about this small window in every plan.
    per_slice = df.groupBy(*by, slice_col).agg(
        F.max(group_col).alias(group_col), *total_cols
    )
    return per_slice.select(F.struct(*partition_cols).alias("_piece"), *carry_cols)
