"""Forecast hourly transaction counts for change tables from daily and weekly seasonality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rowtide.functions.values import truncate_to_hour, typed_literal
from rowtide.layout import COMMIT_TIME
from rowtide.operators.changes import with_commit_time
from rowtide.operators.frames import union_with_label
from rowtide.operators.skew import NO_HOT_KEYS

# Additive smoothing for ratios of daily totals, so that noise in a low-volume table isn't mistaken
# for weekly seasonality.
QUIET_DAY = 24


def _timestamp_literal(value: datetime) -> Column:
    return typed_literal(value, TimestampNTZType())


def hourly_transactions(
    changes: DataFrame,
    lsn_times: DataFrame,
    lsn_col: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Count the transactions committed per hour in ``[start, end)``, including empty hours."""
    one_hour = timedelta(hours=1)
    hour_spine = changes.sparkSession.range((end - start) // one_hour).select(
        (_timestamp_literal(start) + F.col("id") * F.lit(one_hour)).alias("hour_start"),
        F.lit(0).alias("n"),
    )
    commits = (
        with_commit_time(
            changes.select(lsn_col).distinct(), lsn_times, lsn_col, NO_HOT_KEYS
        )
        .filter(
            (F.col(COMMIT_TIME) >= _timestamp_literal(start))
            & (F.col(COMMIT_TIME) < _timestamp_literal(end))
        )
        .select(truncate_to_hour(COMMIT_TIME).alias("hour_start"), F.lit(1).alias("n"))
    )
    return (
        hour_spine.union(commits)
        .groupBy("hour_start")
        .agg(F.sum("n").alias("n_actual"))
    )


def forecast_hours(series: Mapping[str, DataFrame], train_until: datetime) -> DataFrame:
    """Return the hours from ``train_until`` on with ``predicted``, training only on earlier hours.

    ``series`` maps each ``table_name`` to its :func:`hourly_transactions`. An hour-of-day profile
    is pooled over all days and scaled to the workday or weekend mean. That estimate is clamped to
    within one standard error of the observed mean for the same day type and hour, in case weekends
    have a different profile. Finally, each day of the week is scaled by the ratio of its median
    total to that of its day type. Window sizes depend on the number of hours, not on the log size.
    """

    def table_window(*columns: str) -> WindowSpec:
        return Window.partitionBy("table_name", *columns)

    hour_start = F.col("hour_start")
    train_count = F.col("seen")
    hourly_df = union_with_label(series, "table_name").withColumns(
        {
            "seen": F.when(
                hour_start < _timestamp_literal(train_until), F.col("n_actual")
            ),
            "day": hour_start.cast("date"),
            "hour": F.hour(hour_start),
            "weekday": F.weekday(hour_start),
            "is_weekend": F.weekday(hour_start) >= 5,
        }
    )
    hourly_df = hourly_df.repartition("table_name").withColumn(
        "day_total", F.sum(train_count).over(table_window("day"))
    )

    hour_factor = F.try_divide(
        F.avg(train_count).over(table_window("hour")),
        F.avg(train_count).over(table_window()),
    )
    pooled_estimate = hour_factor * F.avg(train_count).over(table_window("is_weekend"))
    slot_window = table_window("is_weekend", "hour")
    slot_mean = F.avg(train_count).over(slot_window)
    std_error = F.zeroifnull(
        F.try_divide(
            F.stddev(train_count).over(slot_window),
            F.sqrt(F.count(train_count).over(slot_window)),
        )
    )
    baseline = F.greatest(
        slot_mean - std_error, F.least(slot_mean + std_error, pooled_estimate)
    )
    weekday_factor = (
        F.median("day_total").over(table_window("weekday")) + QUIET_DAY
    ) / (F.median("day_total").over(table_window("is_weekend")) + QUIET_DAY)
    # Round so that results are reproducible regardless of floating-point summation order.
    predicted = F.round(
        F.greatest(baseline * F.coalesce(weekday_factor, F.lit(1.0)), F.lit(0.0)), 6
    )
    return hourly_df.select(
        "table_name", hour_start, "n_actual", predicted.alias("predicted")
    ).filter(hour_start >= _timestamp_literal(train_until))
