"""Compute consumer lag and the next offset for each consumer of a set of logs.

``offsets`` is an offset table: ``app_name``, ``table_name`` and ``last_offset``. ``logs`` maps
table names to their :func:`~rowtide.plans.transactions.transaction_sizes`; consumers of other
tables are ignored. Consumers are unioned and sorted with the transactions to avoid joining each
consumer to every transaction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.lsn import hex_text, try_parse_lsn
from rowtide.functions.values import integer_divide
from rowtide.layout import COMMIT_TIME
from rowtide.operators.frames import union_by_name, union_with_label
from rowtide.operators.running import (
    RunningAggregate,
    WindowFrame,
    running_max,
    running_min,
    running_sum,
    with_running,
)
from rowtide.plans.batches import BudgetPolicy
from rowtide.plans.transactions import with_transaction_times
from rowtide.scratch import materialize


def _align_consumer_offsets(
    offsets: DataFrame,
    table_names: Sequence[str],
    transactions: DataFrame,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Sort each consumer directly after the last transaction it read, and add running aggregates.

    A consumer with a missing or malformed offset gets a null ``offset`` and sorts first.
    """
    consumers = offsets.filter(F.col("table_name").isin(list(table_names))).select(
        "table_name",
        try_parse_lsn("last_offset").alias("offset"),
        "app_name",
        F.lit(True).alias("is_consumer"),
    )
    combined = materialize(
        union_by_name([transactions.withColumn("is_consumer", F.lit(False)), consumers])
    )
    return with_running(
        combined, columns, order=["offset", "is_consumer"], by=["table_name"]
    )


def next_offsets(
    offsets: DataFrame,
    logs: Mapping[str, DataFrame],
    budgets: Sequence[int],
    policy: BudgetPolicy = BudgetPolicy.STRICT,
    *,
    recount_last: bool = False,
) -> DataFrame:
    """Return ``next_offset`` and the batch's row count per consumer and row budget ``max_events``.

    ``status`` is first (no offset yet, so only the first transaction is read), advanced, stalled
    (the next transaction doesn't fit) or caught_up. With ``recount_last``, the transaction at the
    consumer's offset counts against the budget again.
    """
    offset = F.col("offset")
    n_rows = F.col("n_rows")
    running_rows = F.col("running_rows")
    columns = {
        "running_rows": running_sum(n_rows),
        "last_read": running_max(
            F.when(~F.col("is_consumer"), F.struct(offset, n_rows))
        ),
    }
    aligned = materialize(
        _align_consumer_offsets(
            offsets, list(logs), union_with_label(logs, "table_name"), columns
        )
    )
    aligned = aligned.withColumn("max_events", F.explode(F.lit(list(budgets))))

    # A batch spans at most two budget-sized buckets, so join each consumer to only those two.
    budget = F.col("max_events")
    rows_read = F.col("read")
    first_rank = F.col("first_rank")
    bucket = integer_divide(running_rows, budget)
    is_recounted = F.lit(recount_last) & (F.col("last_read.offset") == offset)
    consumers = aligned.filter("is_consumer").select(
        "app_name",
        "table_name",
        budget,
        F.explode(F.array(bucket, bucket + 1)).alias("stretch"),
        offset.alias("stored"),
        running_rows.alias("read"),
        F.when(is_recounted, F.col("last_read.n_rows")).otherwise(0).alias("recounted"),
    )
    transactions = (
        aligned.filter(~F.col("is_consumer"))
        .select("table_name", budget, offset, running_rows, n_rows)
        .withColumn("first_rank", running_rows - n_rows + 1)
        .withColumn("stretch", integer_divide(first_rank, budget))
    )
    budget_used = first_rank - 1 - rows_read + F.col("recounted")
    fits_in_batch = F.when(F.isnull("stored"), first_rank == 1).otherwise(
        (first_rank > rows_read) & (budget_used + policy.rows_to_fit(n_rows) <= budget)
    )
    # Materializing gives the optimizer size statistics, so a small consumer set can be broadcast
    # to filter the log without shuffling it.
    consumers = materialize(consumers)
    join_keys = ["table_name", "max_events", "stretch"]
    batch_ends = (
        consumers.join(
            transactions.join(consumers, join_keys, "left_semi"), join_keys, "left"
        )
        .groupBy("app_name", "table_name", budget, "stored", rows_read)
        .agg(
            F.max(F.when(fits_in_batch, F.struct(offset, running_rows))).alias("end"),
            F.bool_or(first_rank > rows_read).alias("is_behind"),
        )
    )
    status = (
        F.when(F.isnull("stored"), "first")
        .when(F.isnotnull("end"), "advanced")
        .when(F.col("is_behind"), "stalled")
        .otherwise("caught_up")
    )
    return batch_ends.select(
        "app_name",
        "table_name",
        budget,
        hex_text(F.coalesce("end.offset", "stored")).alias("next_offset"),
        F.zeroifnull(F.col("end.running_rows") - rows_read).alias("n_rows"),
        status.alias("status"),
    )


def lag(
    offsets: DataFrame, logs: Mapping[str, DataFrame], lsn_times: DataFrame
) -> DataFrame:
    """Return each consumer's pending row and transaction counts and their commit time range."""
    transactions = with_transaction_times(
        union_with_label(logs, "table_name"), lsn_times
    )
    columns = {
        "pending_rows": running_sum("n_rows", WindowFrame.AFTER),
        "n_transactions": running_sum(
            F.isnotnull("n_rows").cast("int"), WindowFrame.AFTER
        ),
        "oldest_time": running_min(COMMIT_TIME, WindowFrame.AFTER),
        "newest_time": running_max(COMMIT_TIME, WindowFrame.AFTER),
    }
    consumers = _align_consumer_offsets(
        offsets, list(logs), transactions, columns
    ).filter("is_consumer")
    return consumers.select(
        "app_name", "table_name", F.isnotnull("offset").alias("has_offset"), *columns
    ).withColumnRenamed("pending_rows", "n_rows")


def low_watermark(offsets: DataFrame, table_name: str) -> bytes | None:
    """Return the minimum valid offset stored for a table, or None if there is none."""
    table_offsets = offsets.filter(F.col("table_name") == table_name)
    return table_offsets.agg(F.min(try_parse_lsn("last_offset"))).first()[0]
