"""Offset tracking jobs: change log bounds, consumer progress and batch planning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.lsn import hex_to_bytes, hex_text, increment_binary
from rowtide.jobs.billing import ADJUSTMENTS, BILLING_APP, CHANGE_TABLES, BillingContext
from rowtide.layout import LSN_TEXT
from rowtide.operators.frames import union_by_name, union_with_label
from rowtide.plans.batches import (
    DEFAULT_MAX_EVENTS,
    BudgetPolicy,
    split_into_batches,
    index_transactions,
)
from rowtide.plans.consumers import lag, next_offsets
from rowtide.plans.transactions import (
    summarize_log,
    transaction_operations,
    transaction_sizes,
    with_row_positions,
)
from rowtide.scratch import materialize
from rowtide.session import run_concurrently

# A small row budget for experimentation, plus the default.
ROW_BUDGETS = (100, DEFAULT_MAX_EVENTS)


def change_log_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each change table before starting a stream on it.

    Returns one row per table with its first and last LSN, their commit times, and its row and
    transaction counts.
    """
    billing = BillingContext(spark, data_dir)
    commit_times = billing.table("lsn_times")
    txn_sizes = billing.transaction_sizes()
    summaries = {
        name: summarize_log(sizes, commit_times) for name, sizes in txn_sizes.items()
    }
    return union_with_label(summaries, "table_name")


def transaction_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running row counts over the adjustment log so any row count maps to an offset.

    Returns one row per transaction with its size and its first and last row numbers
    (``first_rank`` and ``running_rows``).
    """
    changes = BillingContext(spark, data_dir).table("adjustment_changes")
    txn_index = with_row_positions(transaction_operations(changes, ADJUSTMENTS))
    return txn_index.select(hex_text("offset").alias(LSN_TEXT), "*").drop("offset")


def next_offset_strict(
    spark: SparkSession, data_dir: str, *, budgets: Sequence[int] = ROW_BUDGETS
) -> DataFrame:
    """Compute each consumer's next offset when no batch may exceed the row budget.

    Returns one row per consumer and budget. ``status`` is ``stalled`` when the next transaction
    alone exceeds the budget.
    """
    billing = BillingContext(spark, data_dir)
    return next_offsets(
        billing.table("stream_offsets"), billing.transaction_sizes(), budgets
    )


def next_offset_ranked(
    spark: SparkSession, data_dir: str, *, budgets: Sequence[int] = ROW_BUDGETS
) -> DataFrame:
    """Tell how far each consumer would read next if a batch may overshoot by one transaction.

    One row per consumer and budget. Under this rule, nobody is ever stalled.
    """
    billing = BillingContext(spark, data_dir)
    offsets = billing.table("stream_offsets")
    txn_sizes = billing.transaction_sizes()
    return next_offsets(offsets, txn_sizes, budgets, BudgetPolicy.RANKED)


def next_offset_inclusive(
    spark: SparkSession, data_dir: str, *, budgets: Sequence[int] = ROW_BUDGETS
) -> DataFrame:
    """Compute each consumer's next offset when the budget includes the rows at its current offset.

    Like :func:`next_offset_strict`, but the last consumed transaction counts toward the budget, so
    a large transaction can stall a consumer even after it has been read.
    """
    billing = BillingContext(spark, data_dir)
    offsets = billing.table("stream_offsets")
    txn_sizes = billing.transaction_sizes()
    return next_offsets(offsets, txn_sizes, budgets, recount_last=True)


def _build_batch_plans(
    changes: DataFrame, budgets: Sequence[int], policy: BudgetPolicy
) -> DataFrame:
    txn_index = materialize(
        index_transactions(transaction_sizes(changes, ADJUSTMENTS.lsn))
    )
    n_rows = changes.count()

    def build_plan(budget: int) -> DataFrame:
        return split_into_batches(txn_index, n_rows, budget, policy).select(
            F.lit(budget).alias("max_events"),
            "batch_no",
            hex_text("after").alias("after_lsn"),
            hex_text("through").alias("through_lsn"),
            "n_transactions",
            "n_rows",
        )

    return union_by_name(
        run_concurrently(
            changes.sparkSession, [partial(build_plan, budget) for budget in budgets]
        )
    )


def batch_plan_ranked(
    spark: SparkSession, data_dir: str, *, budgets: Sequence[int] = ROW_BUDGETS
) -> DataFrame:
    """Preview all batches of the adjustment log, where each may overshoot by one transaction.

    One row per budget and batch, with its offset range, transactions and rows.
    """
    changes = BillingContext(spark, data_dir).table("adjustment_changes")
    return _build_batch_plans(changes, budgets, BudgetPolicy.RANKED)


def batch_plan_strict(
    spark: SparkSession, data_dir: str, *, budgets: Sequence[int] = ROW_BUDGETS
) -> DataFrame:
    """Preview all adjustment log batches, keeping each within the budget where possible.

    Returns one row per budget and batch. A transaction that exceeds the budget gets its own batch,
    flagged as ``oversized``.
    """
    changes = BillingContext(spark, data_dir).table("adjustment_changes")
    plans = _build_batch_plans(changes, budgets, BudgetPolicy.STRICT)
    return plans.withColumn("oversized", F.col("n_rows") > F.col("max_events"))


def offset_text_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each known LSN and its successor in the hex string format used by offset tables.

    The successor converts an exclusive bound to an inclusive one. It is null for the maximum
    possible LSN.
    """
    commit_times = BillingContext(spark, data_dir).table("lsn_times")
    encoded_lsns = commit_times.select(
        hex_text("start_lsn").alias(LSN_TEXT),
        hex_text(increment_binary("start_lsn")).alias("next_text"),
    )
    return encoded_lsns.withColumn("next_bytes", hex_to_bytes("next_text"))


def commit_offsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    app_names: Sequence[str] = (BILLING_APP, "warehouse_sync"),
) -> DataFrame:
    """Commit the end offsets of both change tables for ``app_names``, e.g. after a manual load.

    All offsets are upserted in a single commit. Returns the full offset table.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    end_offsets = {
        name: billing.table(name)
        .agg(hex_text(F.max(layout.lsn)).alias("last_offset"))
        .dropna()
        for name, layout in CHANGE_TABLES.items()
    }
    app_name_col = F.explode(F.lit(list(app_names)))
    offsets = billing.stored_offsets()
    offsets.commit_all(
        union_with_label(end_offsets, "table_name").withColumn("app_name", app_name_col)
    )
    return offsets.read()


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each consumer's backlog to identify lagging consumers.

    Returns one row per consumer with its unread row and transaction counts and their oldest and
    newest commit times. If the offset is missing or malformed, the entire log counts as unread.
    """
    billing = BillingContext(spark, data_dir)
    offsets, commit_times = billing.tables("stream_offsets", "lsn_times")
    return lag(offsets, billing.transaction_sizes(), commit_times)
