"""Evaluate batches of inclusive range queries without a nested loop join.

Spark executes a ``BETWEEN`` join by comparing every interval with every row. These operators
instead sort the interval endpoints together with the rows and read running totals at each
endpoint. The cost scales with input and output size, regardless of interval width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.frames import union_by_name
from rowtide.operators.running import running_sum, with_running
from rowtide.scratch import materialize

# Sort order for entries with the same value, chosen so that both bounds are inclusive.
_LOWER_END, _POINT, _UPPER_END = 0, 1, 2

ROWS_PER_CHUNK = 10_000


def _ends(intervals: DataFrame, bounds: tuple[str, str], column: str) -> DataFrame:
    """Explode each interval into two endpoints in ``column``, keeping its row as a struct.

    ``_tie`` breaks ties between equal endpoints so they can be distributed across tasks.
    """
    endpoints = [
        F.struct(F.col(bound).alias(column), F.lit(kind).alias("_kind"))
        for bound, kind in zip(bounds, (_LOWER_END, _UPPER_END))
    ]
    interval = F.struct(*intervals.columns)
    return intervals.select(
        interval.alias("_interval"),
        F.hash(interval).alias("_tie"),
        F.inline(F.array(*endpoints)),
    )


def _total_at_endpoint(kind: int, total: str) -> Column:
    """Return an aggregate that selects an interval's running total at the given endpoint."""
    return F.max(F.when(F.col("_kind") == kind, F.col(total)))


def with_interval_totals(
    intervals: DataFrame, bounds: tuple[str, str], points: DataFrame, column: str
) -> DataFrame:
    """For each interval, sum the remaining columns of the ``points`` whose ``column`` is in range.

    ``intervals`` must not contain duplicate rows. Null or reversed bounds produce zeros.
    """
    measures = [name for name in points.columns if name != column]
    totals_by_value = (
        points.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.lit(_POINT).alias("_kind"),
        )
    )
    sweep_events = materialize(
        union_by_name([totals_by_value, _ends(intervals, bounds, column)])
    )
    aggregates = {f"_total_{name}": running_sum(name) for name in measures}
    running_totals = with_running(
        sweep_events, aggregates, order=[column, "_kind", "_tie"]
    )
    endpoints = running_totals.filter(F.col("_kind") != _POINT)

    has_valid_bounds = F.col(f"_interval.{bounds[0]}") <= F.col(
        f"_interval.{bounds[1]}"
    )
    interval_totals = [
        F.when(
            has_valid_bounds,
            _total_at_endpoint(_UPPER_END, total)
            - _total_at_endpoint(_LOWER_END, total),
        )
        .otherwise(0)
        .alias(name)
        for name, total in zip(measures, aggregates)
    ]
    return (
        endpoints.groupBy("_interval")
        .agg(*interval_totals)
        .select("_interval.*", *measures)
    )


def with_overlap_counts(
    intervals: DataFrame, bounds: tuple[str, str], name: str
) -> DataFrame:
    """Add the number of other intervals that overlap each interval.

    This counts the intervals that start at or before its end, minus those that end before its
    start. ``intervals`` must have non-null, ordered bounds and no duplicate rows.
    """
    aggregates = {
        "_begun": running_sum((F.col("_kind") == _LOWER_END).cast("int")),
        "_ended": running_sum((F.col("_kind") == _UPPER_END).cast("int")),
    }
    sweep_events = materialize(_ends(intervals, bounds, "_value"))
    endpoints = with_running(
        sweep_events, aggregates, order=["_value", "_kind", "_tie"]
    )
    overlap_count = (
        _total_at_endpoint(_UPPER_END, "_begun")
        - _total_at_endpoint(_LOWER_END, "_ended")
        - 1
    )
    return (
        endpoints.groupBy("_interval")
        .agg(overlap_count.alias(name))
        .select("_interval.*", name)
    )


def range_join(
    intervals: DataFrame, bounds: tuple[str, str], rows: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Join each interval to the rows whose first ``order`` column falls within its bounds.

    ``order`` must uniquely identify each row; ``row_no`` numbers an interval's rows from 1 in that
    order. Rows are ranked once, and each interval is converted to a rank range and equi-joined on
    rank. Large ranges are split into chunks so that no single task has to explode a whole range.
    """
    column = order[0]
    lower = F.col(bounds[0])
    upper = F.col(bounds[1])
    points = rows.filter(F.isnotnull(column)).withColumn("_kind", F.lit(_POINT))
    sweep_events = union_by_name(
        [points, _ends(intervals.filter(lower <= upper), bounds, column)]
    )
    is_point = F.col("_kind") == _POINT
    aggregates = {"_rank": running_sum(is_point.cast("int"))}
    ranked = materialize(
        with_running(
            sweep_events, aggregates, order=[column, "_kind", "_tie", *order[1:]]
        )
    )

    first_rank = F.col("_first")
    last_rank = F.col("_last")
    chunk_start = F.col("_chunk")
    n_partitions = rows.sparkSession.sparkContext.defaultParallelism
    interval_ranks = (
        ranked.filter(~is_point)
        .groupBy("_interval")
        .agg(
            (_total_at_endpoint(_LOWER_END, "_rank") + 1).alias("_first"),
            _total_at_endpoint(_UPPER_END, "_rank").alias("_last"),
        )
        .filter(first_rank <= last_rank)
        .withColumn(
            "_chunk",
            F.explode(F.sequence(first_rank, last_rank, F.lit(ROWS_PER_CHUNK))),
        )
        .repartition(n_partitions, "_interval", "_chunk")
        .withColumn("_chunk_end", F.least(chunk_start + ROWS_PER_CHUNK - 1, last_rank))
        .withColumn("_rank", F.explode(F.sequence(chunk_start, "_chunk_end")))
        .select("_interval", "_rank", (F.col("_rank") - first_rank + 1).alias("row_no"))
    )
    joined = interval_ranks.join(
        ranked.filter(is_point).select("_rank", *rows.columns), "_rank"
    )
    return joined.select("_interval.*", "row_no", *rows.columns)
