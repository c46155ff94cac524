"""Aggregate a change log by transaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.lsn import hex_text
from rowtide.functions.values import micros_between
from rowtide.layout import COMMIT_TIME, LSN_TEXT, ChangeLayout
from rowtide.operators.changes import with_commit_time
from rowtide.operators.frames import union_with_label
from rowtide.operators.running import running_sum, with_running
from rowtide.operators.skew import NO_HOT_KEYS
from rowtide.scratch import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def transaction_sizes(changes: DataFrame, offset_column: str) -> DataFrame:
    """Return each transaction's ``offset`` and ``n_rows``, counting duplicates and all op codes."""
    return changes.groupBy(F.col(offset_column).alias("offset")).agg(
        F.count("*").alias("n_rows")
    )


def with_transaction_times(sizes: DataFrame, lsn_times: DataFrame) -> DataFrame:
    """Add each transaction's commit time as ``lsn_time``."""
    return with_commit_time(sizes, lsn_times, "offset", NO_HOT_KEYS)


def transaction_operations(changes: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Like :func:`transaction_sizes`, but also return ``n_deletes`` and ``n_upserts``."""
    return changes.groupBy(F.col(layout.lsn).alias("offset")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(layout.is_delete).alias("n_deletes"),
        F.count_if(layout.is_upsert).alias("n_upserts"),
    )


def with_row_positions(sizes: DataFrame) -> DataFrame:
    """Add the 1-based log positions of each transaction's first and last row.

    The columns are ``first_rank`` and ``running_rows``, respectively.
    """
    running_totals = with_running(
        materialize(sizes), {"running_rows": running_sum("n_rows")}, order=["offset"]
    )
    return running_totals.withColumn(
        "first_rank", F.col("running_rows") - F.col("n_rows") + 1
    )


def summarize_log(sizes: DataFrame, lsn_times: DataFrame) -> DataFrame:
    """Return one row: first and last LSN, their commit times, and row and transaction counts."""
    stats = sizes.agg(
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.count("*").alias("n_transactions"),
    ).first()
    bounds = {bound: F.lit(stats[bound]).cast("binary") for bound in ("first", "last")}
    lsn = F.col("start_lsn")
    return lsn_times.filter(lsn.isin(*bounds.values())).agg(
        *[hex_text(value).alias(f"{bound}_lsn") for bound, value in bounds.items()],
        *[
            F.max(F.when(lsn == value, F.col("tran_end_time"))).alias(f"{bound}_time")
            for bound, value in bounds.items()
        ],
        *[
            F.lit(stats[name]).cast("bigint").alias(name)
            for name in ("n_rows", "n_transactions")
        ],
    )


def size_quantiles(sizes: DataFrame, per_mille: Sequence[int]) -> DataFrame:
    """Return the approximate transaction size, ``size_rows``, at each ``per_mille`` quantile.

    ``n_transactions`` and ``max_rows`` are exact. The result is empty if there are no transactions.
    """
    probabilities = [level / 1000 for level in per_mille]
    summary = sizes.agg(
        F.lit(list(per_mille)).alias("per_mille"),
        F.percentile_approx("n_rows", probabilities, QUANTILE_ACCURACY).alias(
            "size_rows"
        ),
        F.count("*").alias("n_transactions"),
        F.max("n_rows").alias("max_rows"),
    )
    quantiles = F.inline(F.arrays_zip("per_mille", "size_rows"))
    return summary.select(quantiles, "n_transactions", "max_rows")


def align_transactions(
    logs: Mapping[str, tuple[DataFrame, ChangeLayout]], lsn_times: DataFrame
) -> DataFrame:
    """Return one row per transaction across all logs, with its commit time and duration.

    Each key of ``logs`` becomes a column that counts the transaction's distinct deletes and upserts
    in that log.
    """
    changes = {
        name: df.select(*layout.position)
        .distinct()
        .select(F.col(layout.lsn).alias("start_lsn"), layout.is_write.alias("is_write"))
        for name, (df, layout) in logs.items()
    }
    counts = [
        F.count_if(F.col("is_write") & (F.col("log") == name)).alias(name)
        for name in logs
    ]
    return (
        union_with_label(changes, "log")
        .groupBy("start_lsn")
        .agg(*counts)
        .join(lsn_times, "start_lsn", "left")
        .select(
            hex_text("start_lsn").alias(LSN_TEXT),
            *logs,
            F.col("tran_end_time").alias(COMMIT_TIME),
            micros_between(F.col("tran_begin_time"), F.col("tran_end_time")).alias(
                "duration_us"
            ),
        )
    )
