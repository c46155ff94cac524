"""Jobs that bootstrap a replica, restart it, and replay its quarantined changes."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.billing import (
    ADJUSTMENTS,
    CATCH_UP_BATCH_RULE,
    CRM_APP,
    CUSTOMERS,
    EXTRACT_OFFSET,
    BillingContext,
)
from rowtide.layout import LSN_TEXT, ChangeLayout
from rowtide.operators.changes import filter_applicable_changes, with_null_position
from rowtide.operators.corrections import fill_missing_key_parts
from rowtide.sources import BatchRule
from rowtide.streaming import AllOf, AppendSink, Batch, ChangeStream
from rowtide.streaming.replay import replay_quarantine
from rowtide.tables import KeyedTable

logger = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a crash when testing recovery."""


def _create_replica_with_applied_lsn(
    billing: BillingContext, snapshot_table: str, name: str, layout: ChangeLayout
) -> KeyedTable:
    """Create a replica with an ``applied_lsn`` column, null until a change writes the row."""
    initial_load = billing.table(snapshot_table).withColumn(
        "applied_lsn", F.lit(None).cast("string")
    )
    return billing.stored_copy(name, layout, initial_load)


def _with_applied_lsn(changes: DataFrame) -> DataFrame:
    return changes.withColumn("applied_lsn", F.col(LSN_TEXT))


def _run_crm_replica(
    billing: BillingContext, batch_rule: BatchRule, *, full_mode: bool
) -> DataFrame:
    billing.stored_offsets()
    replica = _create_replica_with_applied_lsn(
        billing, "customer_target", CRM_APP, CUSTOMERS
    )
    run = ChangeStream(
        billing.changes("customer_changes", batch_rule),
        billing.replica_sink(replica, CUSTOMERS),
        billing.warehouse,
        app_name=CRM_APP,
        transform=_with_applied_lsn,
    ).catch_up(full_mode=full_mode)
    billing.report("restart", resumed_from=run.resumed_from, n_batches=run.n_batches)
    return replica.read()


def resume_from_stored_offset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Resume the customer replica from the offset table when it has no checkpoint.

    The starting offset is recorded in the ``restart`` report. For rows written since that offset,
    ``applied_lsn`` is the LSN of the last applied change.
    """
    return _run_crm_replica(
        BillingContext(spark, data_dir, out_dir), batch_rule, full_mode=False
    )


def full_reload_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Rebuild the customer replica from the full change log when its saved progress is unreliable.

    Only this application's checkpoint and stored offset are cleared. Returns the replica, where
    ``applied_lsn`` is the LSN of the last change applied to each row.
    """
    return _run_crm_replica(
        BillingContext(spark, data_dir, out_dir), batch_rule, full_mode=True
    )


def bootstrap_then_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    extract_offset: str = EXTRACT_OFFSET,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Bootstrap a replica from the source extract, then stream only the subsequent changes.

    The extract and its offset are committed atomically, so no change is missed or duplicated and a
    restart does not reload the extract. ``origin`` indicates whether a row came from the extract
    or the change log.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    extract = billing.table("adjustment_source").withColumn("origin", F.lit("extract"))
    replica = billing.stored_copy(
        "adjustment_replica", ADJUSTMENTS, extract, offset=extract_offset
    )
    ChangeStream(
        billing.changes("adjustment_changes", batch_rule),
        billing.replica_sink(replica, ADJUSTMENTS),
        billing.warehouse,
        app_name=replica.name,
        transform=lambda changes: changes.withColumn("origin", F.lit("log")),
        start_after=replica.offset,
    ).catch_up()
    return replica.read()


def _count_changes_per_key(changes: DataFrame) -> DataFrame:
    grouped_by_key = filter_applicable_changes(changes, ADJUSTMENTS).groupBy(
        *ADJUSTMENTS.keys
    )
    return grouped_by_key.agg(F.count("*").alias("n_changes"))


def restart_after_crash(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
    failing_batch: int = 1,
) -> DataFrame:
    """Simulate a crash between writing a batch and committing it, then restart the stream.

    In addition to updating the replica, the stream counts changes per key in ``n_changes`` so that
    a lost or duplicated batch can be detected.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    source = billing.changes("adjustment_changes", batch_rule)
    replica = _create_replica_with_applied_lsn(
        billing, "adjustment_target", "adjustment_drill", ADJUSTMENTS
    )
    counts = billing.warehouse.totals_table("adjustment_change_counts")
    if not counts.exists:
        counts.create(_count_changes_per_key(source.no_rows()).schema, ADJUSTMENTS.keys)
    sink = AllOf(
        billing.replica_sink(replica, ADJUSTMENTS),
        AppendSink(counts, _count_changes_per_key),
    )
    stream = ChangeStream(
        source,
        sink,
        billing.warehouse,
        app_name=replica.name,
        transform=_with_applied_lsn,
    )

    def write_then_fail(batch: Batch) -> None:
        sink(batch)
        if batch.number == failing_batch:
            raise InjectedFailure(f"batch {batch.number} is written but not committed")

    try:
        replace(stream, sink=write_then_fail).catch_up()
    except InjectedFailure as exc:
        logger.warning("restarting from the checkpoint: %s", exc)
        stream.catch_up()

    replica_df = replica.read()
    joined_df = replica_df.join(counts.read(), list(ADJUSTMENTS.keys), "left")
    return joined_df.select(
        *replica_df.columns, F.zeroifnull("n_changes").alias("n_changes")
    )


def replay_quarantined_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Sync the adjustment replica, then repair the keys of quarantined changes and replay them.

    A change with a non-null ``adj_id`` is repaired if exactly one known key matches its non-null
    key columns. Counts are recorded in the ``replay`` report. Returns the replica, where ``origin``
    indicates whether a row came from the target's initial load, the change log or the replay.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    target, changes = billing.tables("adjustment_target", "adjustment_changes")
    initial_load = with_null_position(
        target.withColumn("origin", F.lit("target")), ADJUSTMENTS
    )
    replica = billing.stored_copy(
        "adjustment_mended", ADJUSTMENTS, initial_load, version_by=ADJUSTMENTS.position
    )
    sink = billing.replica_sink(replica, ADJUSTMENTS)
    ChangeStream(
        billing.changes("adjustment_changes", batch_rule),
        sink,
        billing.warehouse,
        app_name=replica.name,
        transform=lambda df: df.withColumn("origin", F.lit("log")),
    ).catch_up()

    def repair_keys(df: DataFrame) -> DataFrame:
        known_keys = target.select(*replica.keys).union(changes.select(*replica.keys))
        return fill_missing_key_parts(df, known_keys, anchor="adj_id").withColumn(
            "origin", F.lit("replay")
        )

    counts = replay_quarantine(replica, sink.quarantine, ADJUSTMENTS, repair_keys)
    billing.report("replay", **counts._asdict())
    return replica.read().drop(*ADJUSTMENTS.position)
