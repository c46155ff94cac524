"""Measure stream throughput and the latency from source commit to visibility in a target."""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import UTC, datetime, tzinfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from rowtide.functions.values import micros_between, typed_literal
from rowtide.layout import COMMIT_TIME, ChangeLayout
from rowtide.operators.changes import filter_offset_range
from rowtide.plans.transactions import with_transaction_times, transaction_sizes
from rowtide.sources.source import Loader
from rowtide.streaming.batch import Batch, Sink, get_sink_targets
from rowtide.streaming.sinks import AppendSink
from rowtide.tables import StoredTable

MEASUREMENT_SCHEMA = """
    stream_name string, offset string, visible_at timestamp_ntz, seconds double, n_rows bigint,
    n_timed_rows bigint, min_delay double, total_delay double, max_delay double
"""


@dataclass
class MonitoredSink:
    """Wraps a sink and appends one row of metrics per batch to a dedicated ``measurements`` table.

    ``commit_times`` loads the database's LSN-to-time mapping. Its timestamps are timezone-naive, so
    ``source_zone`` specifies the database's time zone. The table can be queried at any time.

    A batch's ``seconds`` is the time elapsed since the previous batch became visible, or since this
    sink was created, so it also includes polling, planning, commits and idle time.
    """

    sink: Sink
    stream_name: str
    layout: ChangeLayout
    commit_times: Loader = field(repr=False)
    measurements: StoredTable
    source_zone: tzinfo = UTC

    def __post_init__(self) -> None:
        self.targets = get_sink_targets(self.sink)
        self._measured_until = time.monotonic()
        if not self.measurements.exists:
            self.measurements.create(StructType.fromDDL(MEASUREMENT_SCHEMA))

    def __call__(self, batch: Batch) -> None:
        self.sink(batch)
        elapsed_seconds = time.monotonic() - self._measured_until
        self._measured_until += elapsed_seconds
        now = datetime.now(self.source_zone).replace(tzinfo=None)
        visible_at = typed_literal(now, TimestampNTZType())
        n_rows = F.col("n_rows")
        delay = micros_between(F.col(COMMIT_TIME), visible_at) / 1e6
        lsn_times = filter_offset_range(
            self.commit_times(), "start_lsn", batch.after, batch.through
        )

        def compute_metrics(df: DataFrame) -> DataFrame:
            return with_transaction_times(
                transaction_sizes(df, self.layout.lsn), lsn_times
            ).agg(
                F.lit(self.stream_name).alias("stream_name"),
                F.lit(batch.offset).alias("offset"),
                visible_at.alias("visible_at"),
                F.lit(elapsed_seconds).alias("seconds"),
                F.sum(n_rows).alias("n_rows"),
                F.zeroifnull(F.sum(F.when(delay.isNotNull(), n_rows))).alias(
                    "n_timed_rows"
                ),
                F.min(delay).alias("min_delay"),
                F.sum(delay * n_rows).alias("total_delay"),
                F.max(delay).alias("max_delay"),
            )

        AppendSink(self.measurements, compute_metrics)(batch)


def latency_report(measurements: DataFrame) -> DataFrame:
    """Return one row per stream with its throughput and its latency in seconds.

    Latency only covers rows with a commit time. ``current_delay_seconds`` is the latency of the
    most recent commit in the latest batch.
    """
    return measurements.groupBy("stream_name").agg(
        F.max_by("offset", "visible_at").alias("last_offset"),
        F.count("*").alias("n_batches"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_timed_rows").alias("n_timed_rows"),
        F.try_divide(F.sum("n_rows"), F.sum("seconds")).alias("rows_per_second"),
        F.min("min_delay").alias("min_delay_seconds"),
        F.try_divide(F.sum("total_delay"), F.sum("n_timed_rows")).alias(
            "mean_delay_seconds"
        ),
        F.max("max_delay").alias("max_delay_seconds"),
        F.max_by("min_delay", "visible_at").alias("current_delay_seconds"),
    )
