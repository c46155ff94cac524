"""Profile a change log: most frequently changed keys, daily churn and operation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.lsn import hex_text
from rowtide.functions.values import decimal_sum, truncate_to_hour
from rowtide.layout import AFTER_UPDATE, COMMIT_TIME, INSERT, ChangeLayout
from rowtide.operators.changes import filter_applicable_changes, with_commit_time

# A sketch of 2**16 registers takes 64 KiB and has a standard error of 0.4%.
SKETCH_SIZE_LOG2 = 16


def most_changed_keys(
    changes: DataFrame, layout: ChangeLayout, top_n: int
) -> DataFrame:
    """Return the ``top_n`` keys ranked by change count, with their share of all changes.

    Duplicate changes are counted once. Ties are broken by ascending key.
    """
    deduplicated = (
        filter_applicable_changes(changes, layout)
        .select(*layout.keys, *layout.position)
        .distinct()
    )
    per_transaction = deduplicated.groupBy(*layout.keys, layout.lsn).agg(
        F.count("*").alias("n_changes"), F.count_if(layout.is_delete).alias("n_deletes")
    )
    per_key = per_transaction.groupBy(*layout.keys).agg(
        F.sum("n_changes").alias("n_changes"),
        F.sum("n_deletes").alias("n_deletes"),
        F.count("*").alias("n_transactions"),
    )
    order = [F.desc("n_changes"), *layout.keys]
    top_keys = per_key.orderBy(*order).limit(top_n)
    return top_keys.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"),
        "*",
        (F.col("n_changes") / deduplicated.agg(F.count("*")).scalar()).alias(
            "change_share"
        ),
    )


def _with_commit_day(
    changes: DataFrame, lsn_times: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Return the key, position and ``commit_day`` of applicable changes with a known commit time."""
    writes = filter_applicable_changes(changes, layout).select(
        *layout.keys, *layout.position
    )
    timestamped_writes = with_commit_time(writes, lsn_times, layout.lsn).filter(
        F.isnotnull(COMMIT_TIME)
    )
    return timestamped_writes.select(
        *writes.columns, F.col(COMMIT_TIME).cast("date").alias("commit_day")
    )


def daily_conflation(
    changes: DataFrame, lsn_times: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Count changes and keys per commit day, with the share of writes saved by conflation."""
    per_key = (
        _with_commit_day(changes, lsn_times, layout)
        .distinct()
        .groupBy("commit_day", *layout.keys)
        .agg(
            F.count("*").alias("n"),
            F.max_by(layout.is_delete, F.struct(*layout.position)).alias(
                "ends_deleted"
            ),
        )
    )
    per_day = per_key.groupBy("commit_day").agg(
        F.sum("n").alias("n_changes"),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("n") > 1).alias("n_repeated_keys"),
        F.count_if("ends_deleted").alias("n_net_deletes"),
    )
    n_changes = F.col("n_changes")
    return per_day.withColumn("saved_share", (n_changes - F.col("n_keys")) / n_changes)


def daily_key_estimates(
    changes: DataFrame, lsn_times: DataFrame, layout: ChangeLayout
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct changed keys for each commit day.

    Keys are never shuffled: tasks exchange one HyperLogLog sketch per day, and the cumulative
    union processes one row per day.
    """
    per_day = (
        _with_commit_day(changes, lsn_times, layout)
        .groupBy("commit_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*layout.keys), SKETCH_SIZE_LOG2).alias("keys"),
        )
    )
    cumulative_sketch = F.hll_union_agg("keys").over(Window.orderBy("commit_day"))
    return per_day.select(
        "commit_day",
        "n_rows",
        F.hll_sketch_estimate("keys").alias("keys_on_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("keys_to_date"),
    )


def hourly_operations(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Count rows by ``lsn_time`` hour and operation. Rows with no timestamp share a null hour."""
    op = F.col(layout.op)
    return changes.groupBy(truncate_to_hour(COMMIT_TIME).alias("hour_start")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(layout.is_delete).alias("n_deletes"),
        F.count_if(op == INSERT).alias("n_inserts"),
        F.count_if(op == AFTER_UPDATE).alias("n_updates"),
        F.count_if(~layout.is_write).alias("n_ignored"),
    )


def control_totals(
    changes: DataFrame, layout: ChangeLayout, amount_col: str
) -> DataFrame:
    """Compute the row count, LSN range and total amount per operation to reconcile log copies."""
    return changes.groupBy(layout.op).agg(
        F.count("*").alias("n_rows"),
        hex_text(F.min(layout.lsn)).alias("first_lsn"),
        hex_text(F.max(layout.lsn)).alias("last_lsn"),
        decimal_sum(amount_col, changes.schema[amount_col].dataType.scale).alias(
            "total"
        ),
    )
