"""Batch jobs that conflate the adjustment log and merge rows into the keyed adjustment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.lsn import hex_text
from rowtide.jobs.billing import (
    ADJUSTMENT_BUCKETS,
    ADJUSTMENTS,
    THREE_POLL_BATCH_RULE,
    BillingContext,
)
from rowtide.operators.apply import (
    apply_outcomes,
    delete_keys,
    find_mode_divergence,
    upsert_outcomes,
)
from rowtide.operators.changes import (
    conflate,
    keyless,
    net_effect,
    format_changes,
    route_changes,
    flag_superseded_upserts,
)
from rowtide.operators.slices import with_bucket_index
from rowtide.scratch import materialize, write_and_read


def bucketed_target_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create or replace the keyed adjustment table with 32 buckets and load it."""
    billing = BillingContext(spark, data_dir, out_dir)
    table = billing.warehouse.keyed_table("adjustment_target")
    table.create(
        billing.table("adjustment_target"), ADJUSTMENTS.keys, buckets=ADJUSTMENT_BUCKETS
    )
    return table.read(with_bucket=True)


def split_operations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition the adjustment log for tools that consume upserts and deletes separately.

    Each row's payload is written to its ``route`` partition: upsert, delete, quarantine (a null
    key column) or ignored (before-images and unknown operation codes).
    """
    billing = BillingContext(spark, data_dir, out_dir)
    routed = route_changes(billing.table("adjustment_changes"), ADJUSTMENTS)
    return write_and_read(routed, billing.warehouse.output_folder("routes"), ["route"])


def conflate_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upsert for each adjustment key, even if the key was later deleted.

    Each row includes the log position and operation code of that insert or update.
    """
    changes = BillingContext(spark, data_dir).table("adjustment_changes")
    return conflate(changes, ADJUSTMENTS).select(
        *ADJUSTMENTS.payload(changes), *ADJUSTMENTS.position_text, ADJUSTMENTS.op
    )


def _select_upserts(changes: DataFrame, *, superseded: bool) -> DataFrame:
    upserts = flag_superseded_upserts(changes, ADJUSTMENTS).filter(
        F.col("superseded") == superseded
    )
    return format_changes(upserts.drop("superseded"), ADJUSTMENTS)


def superseded_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts superseded by a later delete of the same key.

    They may never have been visible in a replica, leaving the log as their only record.
    Duplicates are preserved.
    """
    return _select_upserts(
        BillingContext(spark, data_dir).table("adjustment_changes"), superseded=True
    )


def surviving_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts with no later delete of the same key.

    Together with :func:`superseded_upserts`, this covers every upsert with no null key columns.
    """
    return _select_upserts(
        BillingContext(spark, data_dir).table("adjustment_changes"), superseded=False
    )


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the adjustment log to the net change a downstream replica must apply for each key.

    Returns one row per changed key, with its latest row image, an ``is_delete`` flag and the
    number of conflated changes in ``n_changes``.
    """
    changes = BillingContext(spark, data_dir).table("adjustment_changes")
    return net_effect(changes, ADJUSTMENTS).select(
        *ADJUSTMENTS.payload(changes),
        *ADJUSTMENTS.position_text,
        "is_delete",
        "n_changes",
    )


def put_into_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the source extract into the stored adjustment table without deleting any rows.

    Returns the merged rows, each with its ``outcome``: inserted, replaced or kept.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    table = billing.stored_copy("adjustment_target", ADJUSTMENTS)
    extract = billing.table("adjustment_source")
    outcomes = materialize(upsert_outcomes(table.read(), extract, ADJUSTMENTS.keys))
    table.rewrite(outcomes)
    table.remove_retired()
    return outcomes


def delete_from_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete every row of the stored adjustment table whose key has a delete in the log.

    Later inserts do not restore deleted rows. Returns the remaining rows.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    table = billing.stored_copy("adjustment_target", ADJUSTMENTS)
    deletes = billing.table("adjustment_changes").filter(ADJUSTMENTS.is_delete)
    table.rewrite(delete_keys(table.read(), deletes, ADJUSTMENTS.keys))
    table.remove_retired()
    return table.read()


def apply_backlog_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the entire change log into the stored table in a single batch.

    This is the fastest way to catch up after an outage. The table is committed with the log's
    last offset. Returns each key in the table or the log with its final row and ``outcome``; see
    :func:`~rowtide.operators.apply.apply_outcomes`.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    table = billing.stored_copy("adjustment_target", ADJUSTMENTS)
    changes = billing.table("adjustment_changes")
    last_offset = changes.agg(hex_text(F.max(ADJUSTMENTS.lsn))).first()[0]
    outcomes = materialize(apply_outcomes(table.read(), changes, ADJUSTMENTS))
    quarantine = billing.warehouse.quarantine(table.name)
    quarantine.create(keyless(changes, ADJUSTMENTS), offset=last_offset)
    table.rewrite(outcomes.filter("is_live"), last_offset)
    table.remove_retired()
    return outcomes.drop("is_live")


def apply_mode_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the adjustment keys that would diverge if replicated without conflict handling.

    Returns one row per poll and key with both a delete and an upsert in that poll. ``wrong_mode``
    is the unordered apply mode that would give an incorrect result for the key.
    """
    changes = BillingContext(spark, data_dir).table("adjustment_changes")
    batched = with_bucket_index(
        changes, "batch_no", ADJUSTMENTS.lsn, THREE_POLL_BATCH_RULE.ends
    )
    divergence = find_mode_divergence(batched, ADJUSTMENTS, "batch_no")
    return divergence.withColumn("batch_no", F.col("batch_no").cast("bigint"))
