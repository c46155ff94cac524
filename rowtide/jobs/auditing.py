"""Jobs that reconstruct table history from the change log and detect anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.lsn import format_lsn, parse_lsn
from rowtide.jobs.billing import (
    ADJUSTMENTS,
    CUSTOMERS,
    FIRST_POLL_OFFSET,
    BillingContext,
)
from rowtide.layout import COMMIT_TIME, LSN_TEXT
from rowtide.operators import audit, history, lineage, updates
from rowtide.operators.apply import apply_changes
from rowtide.operators.changes import filter_offset_range
from rowtide.plans.transactions import align_transactions
from rowtide.scratch import write_and_read


def sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect log gaps: inserts of existing keys, and updates or deletes of missing keys.

    Returns one row per anomalous change. Each indicates that an earlier change or a row from the
    initial load is missing.
    """
    changes, target = BillingContext(spark, data_dir).tables(
        "adjustment_changes", "adjustment_target"
    )
    return audit.find_change_anomalies(changes, target, ADJUSTMENTS)


def before_image_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unlogged changes by comparing before-images with the replica.

    Returns one row per delete or before-image that doesn't match the replica's row at that point,
    with the mismatched columns in ``differing``.
    """
    changes, target = BillingContext(spark, data_dir).tables(
        "adjustment_changes", "adjustment_target"
    )
    return audit.find_before_image_conflicts(changes, target, ADJUSTMENTS)


def redelivered_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered LSN ranges, which suggest failed commits upstream.

    Returns one row per run of consecutive transactions with duplicates, with the extra row count.
    """
    return audit.find_redelivered_runs(
        BillingContext(spark, data_dir).table("adjustment_changes"), ADJUSTMENTS
    )


def commit_time_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List commits where the source clock moved backwards.

    ``behind_us`` is each commit's apparent lateness, which a commit-time watermark must allow for.
    """
    return audit.find_backdated_commits(
        BillingContext(spark, data_dir).table("lsn_times")
    )


def row_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full adjustment version history (SCD Type 2) for point-in-time queries.

    Returns one row per initial row or upsert, with its validity range as LSNs and timestamps.
    Current versions have a null ``to_lsn``.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    changes, target, lsn_times = billing.tables(
        "adjustment_changes", "adjustment_target", "lsn_times"
    )
    versions = history.row_versions(changes, target, lsn_times, ADJUSTMENTS)
    return write_and_read(
        versions, billing.warehouse.output_folder("adjustment_versions")
    )


def state_as_of_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time: str = "2025-03-18 12:00:00",
) -> DataFrame:
    """Restore the adjustment table to a point in time.

    Changes are applied through the last LSN committed by ``time``, so no transaction is partially
    applied. The offset is stored with the table so that a stream can resume from it.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    changes, target, lsn_times = billing.tables(
        "adjustment_changes", "adjustment_target", "lsn_times"
    )
    end_lsn = history.offset_at(lsn_times, datetime.fromisoformat(time))
    if end_lsn:
        target = apply_changes(
            target,
            filter_offset_range(changes, ADJUSTMENTS.lsn, through=end_lsn),
            ADJUSTMENTS,
        )
    restored = billing.warehouse.keyed_table("adjustment_restored")
    return restored.create(
        target, ADJUSTMENTS.keys, offset=format_lsn(end_lsn) if end_lsn else None
    ).read()


def undo_change_set(
    spark: SparkSession, data_dir: str, *, back_to: str = FIRST_POLL_OFFSET
) -> DataFrame:
    """Plan a rollback of the adjustment table to an earlier offset without using a backup.

    Returns one row per key changed after that offset. ``undo_action`` is ``restore`` (with the
    before-image), ``remove``, or ``unknown`` if the log has no before-image.
    """
    changes = BillingContext(spark, data_dir).table("adjustment_changes")
    return history.plan_rollback(changes, ADJUSTMENTS, parse_lsn(back_to))


def daily_closing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's end-of-day count and total amount of active adjustments.

    Returns one row per day and client with active rows, whether or not they changed that day.
    """
    changes, target, lsn_times = BillingContext(spark, data_dir).tables(
        "adjustment_changes", "adjustment_target", "lsn_times"
    )
    totals = history.closing_totals(
        changes, target, lsn_times, ADJUSTMENTS, "client_id", "adj_amt"
    )
    return totals.withColumnRenamed("total", "total_amt")


def update_column_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail of customer updates.

    Returns one row per update and changed column, with the old and new values as strings.
    """
    return updates.changed_cells(
        BillingContext(spark, data_dir).table("customer_changes"), CUSTOMERS
    )


def key_move_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace adjustment primary key changes so that stale references can be remapped.

    Returns one row per chain of key changes, with its original key, final key and length.
    """
    changes = BillingContext(spark, data_dir).table("adjustment_changes")
    return lineage.find_key_change_chains(changes, ADJUSTMENTS)


def independent_transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the adjustment log into transaction groups with disjoint key sets.

    Groups can be replayed or rolled back independently. Returns one row per transaction, with its
    group's first LSN and size.
    """
    changes = BillingContext(spark, data_dir).table("adjustment_changes")
    return lineage.conflict_groups(changes, ADJUSTMENTS)


def cross_table_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cross-table transactions, which separate streams would not apply atomically.

    Returns one row per transaction in either log, with its change count per table, a ``spans_both``
    flag and its duration.
    """
    adjustments, customers, lsn_times = BillingContext(spark, data_dir).tables(
        "adjustment_changes", "customer_changes", "lsn_times"
    )
    change_logs = {
        "n_adjustment_changes": (adjustments, ADJUSTMENTS),
        "n_customer_changes": (customers, CUSTOMERS),
    }
    spans_both = (F.least(*change_logs) > 0).alias("spans_both")
    transactions = align_transactions(change_logs, lsn_times)
    return transactions.select(
        LSN_TEXT, *change_logs, spans_both, COMMIT_TIME, "duration_us"
    )
