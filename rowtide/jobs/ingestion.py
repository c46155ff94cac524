"""Jobs that ingest raw rows without applying them and maintain the stored change log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.lsn import format_lsn, hex_text, parse_lsn
from rowtide.jobs.billing import (
    ADJUSTMENT_RULES,
    ADJUSTMENTS,
    CATCH_UP_BATCH_RULE,
    CUSTOMERS,
    EXTRACT_OFFSET,
    FIRST_POLL_OFFSET,
    BillingContext,
)
from rowtide.layout import COMMIT_TIME, LSN_TEXT
from rowtide.operators.changes import (
    compact,
    filter_offset_range,
    format_changes,
    with_commit_time,
)
from rowtide.operators.running import running_sum, with_running
from rowtide.operators.validation import problem_report, validate
from rowtide.plans.batches import DEFAULT_MAX_EVENTS
from rowtide.plans.consumers import low_watermark
from rowtide.scratch import write_and_read
from rowtide.session import run_concurrently
from rowtide.sources import NUMBER_OFFSETS, BatchRule, RowBudget, SourceSpec
from rowtide.streaming import AppendSink, ChangeStream
from rowtide.streaming.feed import EventFeed

EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value", "props")


def append_history_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Archive the adjustment change log before the source database purges it.

    Every row is appended as is, including duplicates and before-images, with its formatted log
    position and commit time. Returns the history table.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    source = billing.changes("adjustment_changes", batch_rule, commit_times=True)
    sink = AppendSink(billing.warehouse.table("adjustment_history")).with_table_for(
        source
    )
    ChangeStream(source, sink, billing.warehouse, app_name="audit_trail").catch_up()
    history = sink.table.read()
    return history.select(
        *ADJUSTMENTS.position_text,
        ADJUSTMENTS.op,
        hex_text(ADJUSTMENTS.mask).alias("mask_text"),
        "command_id",
        COMMIT_TIME,
        *ADJUSTMENTS.payload(history),
    )


def numeric_offset_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Ingest the events table incrementally, using its increasing ``event_id`` instead of an LSN.

    Later runs with the same ``out_dir`` read only new events. Pass ``RowBudget(n)`` as the
    ``batch_rule`` to limit the rows per batch. Returns the ingested table.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    spec = SourceSpec(
        "event_id", NUMBER_OFFSETS, batch_rule, EVENT_COLUMNS, "offset_text"
    )
    source = billing.source("events", spec)
    sink = AppendSink(billing.warehouse.table("events")).with_table_for(source)
    ChangeStream(source, sink, billing.warehouse, app_name="event_ingest").catch_up()
    return sink.table.read().select(spec.text_column, *EVENT_COLUMNS)


def change_stream_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_events: int = DEFAULT_MAX_EVENTS,
) -> DataFrame:
    """Record how the customer stream is batched, to show how a batch size limit affects a sink.

    Returns one row per transaction received, with its row count, commit time and ``batch_no``.
    """

    def count_rows_per_transaction(df: DataFrame) -> DataFrame:
        return df.groupBy(LSN_TEXT, COMMIT_TIME).agg(F.count("*").alias("n_rows"))

    billing = BillingContext(spark, data_dir, out_dir)
    source = billing.changes(
        "customer_changes", RowBudget(max_events), commit_times=True
    )
    table = billing.warehouse.table("received_transactions")
    sink = AppendSink(
        table, count_rows_per_transaction, batch_column="batch_no"
    ).with_table_for(source)
    ChangeStream(source, sink, billing.warehouse, app_name="batch_viewer").catch_up()
    return table.read().select(
        LSN_TEXT,
        "n_rows",
        COMMIT_TIME,
        "batch_no",
        F.lit(max_events).alias("max_events"),
    )


def quarantine_bad_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine adjustment changes that violate the target's constraints and report the errors.

    Invalid rows are written in full to ``quarantine`` with their errors; the rest go to ``clean``.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    valid, invalid = validate(
        billing.table("adjustment_changes"), ADJUSTMENTS, ADJUSTMENT_RULES
    )
    output_folder = billing.warehouse.output_folder
    writes = [
        partial(write_and_read, invalid, output_folder("quarantine")),
        partial(write_and_read, valid, output_folder("clean")),
    ]
    quarantined, _ = run_concurrently(spark, writes)
    return problem_report(quarantined, ADJUSTMENTS)


def change_range_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    after: str | None = FIRST_POLL_OFFSET,
    through: str = EXTRACT_OFFSET,
) -> DataFrame:
    """Export the adjustment changes between two offsets, numbered and written in log order.

    If ``after`` is None, the export starts at the beginning of the log.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    bounds = parse_lsn(after) if after else None, parse_lsn(through)
    changes, lsn_times = (
        filter_offset_range(df, ADJUSTMENTS.lsn, *bounds)
        for df in billing.tables("adjustment_changes", "lsn_times")
    )
    # Use the file row index as a tiebreaker so the sort can spread duplicates across tasks.
    indexed = changes.withColumn("place", F.col("_metadata.row_index"))
    numbered = with_running(
        with_commit_time(indexed, lsn_times, ADJUSTMENTS.lsn),
        {"row_no": running_sum(F.lit(1))},
        order=[*ADJUSTMENTS.position, "place"],
        cut_like=indexed,
    )
    export = numbered.select(
        "row_no",
        *ADJUSTMENTS.position_text,
        ADJUSTMENTS.op,
        COMMIT_TIME,
        *ADJUSTMENTS.payload(changes),
    )
    return write_and_read(export, billing.warehouse.output_folder("change_export"))


def publish_change_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Publish customer changes as JSON events that other systems can consume without the log.

    Returns the published feed: each event's position in its transaction, commit time, ``kind``,
    and before- and after-images.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    warehouse = billing.warehouse
    name = "customer_events"
    source = billing.changes("customer_changes", batch_rule, commit_times=True)
    feed = EventFeed(warehouse.table(name), CUSTOMERS, warehouse.quarantine(name))
    ChangeStream(source, feed, warehouse, app_name=name).catch_up()
    return feed.read(source.no_rows())


def compact_change_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    through: str = EXTRACT_OFFSET,
) -> DataFrame:
    """Write a compacted adjustment log that gives the same result when applied to any table.

    Up to and including ``through``, only the latest change per key is kept, even if it is a
    delete. Later changes are only deduplicated. Returns the written log.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    compacted = compact(
        billing.table("adjustment_changes"), ADJUSTMENTS, parse_lsn(through)
    )
    folder = billing.warehouse.run_folder("adjustment_changes")
    return format_changes(write_and_read(compacted, folder), ADJUSTMENTS)


def purge_consumed_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customer changes that the slowest consumer has not yet read.

    That consumer's offset and the number of dropped rows are written to the ``purge`` report.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    changes, offsets = billing.tables("customer_changes", "stream_offsets")
    watermark = low_watermark(offsets, "customer_changes")
    folder = billing.warehouse.run_folder("customer_changes")
    unconsumed = write_and_read(
        filter_offset_range(changes, CUSTOMERS.lsn, after=watermark), folder
    )
    n_dropped = (
        filter_offset_range(changes, CUSTOMERS.lsn, through=watermark).count()
        if watermark
        else 0
    )
    billing.report(
        "purge",
        low_mark=format_lsn(watermark) if watermark else None,
        n_dropped=n_dropped,
    )
    return format_changes(unconsumed, CUSTOMERS)
