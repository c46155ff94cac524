"""Jobs that collect stream and workload metrics to tune batch sizes, polling and table design."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.values import decimal_sum
from rowtide.jobs.billing import (
    ADJUSTMENTS,
    CATCH_UP_BATCH_RULE,
    CHANGE_TABLES,
    BillingContext,
)
from rowtide.operators import profile
from rowtide.operators.forecast import forecast_hours, hourly_transactions
from rowtide.operators.frames import union_by_name, union_with_label
from rowtide.operators.updates import column_update_stats
from rowtide.plans.batches import DEFAULT_MAX_EVENTS, BudgetPolicy
from rowtide.plans.transactions import size_quantiles
from rowtide.sources import BatchRule, RowBudget
from rowtide.streaming import AppendSink, ChangeStream, StreamGroup
from rowtide.streaming.latency import MonitoredSink, latency_report
from rowtide.streaming.reporting import ProgressLog, ReportingSink


def replication_latency_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Run the adjustment replica and history streams concurrently and collect their metrics.

    Each batch is recorded in the ``<stream>_latency`` table. Returns one row per stream, with its
    throughput in rows per wall-clock second and its commit-to-visibility latency.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    warehouse = billing.warehouse
    lsn_times = billing.growing_table("lsn_times")
    initial_load = billing.table("adjustment_target")
    replica = billing.stored_copy("monitored_replica", ADJUSTMENTS, initial_load)
    history = warehouse.table("monitored_history")
    sinks = {
        replica.name: billing.replica_sink(replica, ADJUSTMENTS),
        history.name: AppendSink(history),
    }
    latency_tables = {name: warehouse.table(f"{name}_latency") for name in sinks}
    with StreamGroup() as group:
        for name, sink in sinks.items():
            source = billing.changes("adjustment_changes", batch_rule)
            monitored_sink = MonitoredSink(
                sink, name, ADJUSTMENTS, lsn_times, latency_tables[name]
            )
            group.add(
                ChangeStream(source, monitored_sink, warehouse, app_name=name).start()
            )
        group.await_backlogs()
        return latency_report(
            union_by_name(table.read() for table in latency_tables.values())
        )


def stream_progress_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_events: int = DEFAULT_MAX_EVENTS,
) -> DataFrame:
    """Stream both change tables concurrently and log Spark's progress report for each batch.

    Each stream is named after its table and appends to ``<table>_received``. A batch accumulates
    whole transactions until it reaches ``max_events`` rows. The reports, including durations, are
    written to the ``stream_progress`` table. Returns each batch's logged offsets and row count.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    warehouse = billing.warehouse
    progress_table = billing.warehouse.table("stream_progress")
    with ProgressLog(progress_table) as progress_log, StreamGroup() as group:
        for name in CHANGE_TABLES:
            source = billing.changes(name, RowBudget(max_events, BudgetPolicy.RANKED))
            append_sink = AppendSink(warehouse.table(f"{name}_received"))
            sink = group.enter_context(
                ReportingSink(name, append_sink, source.no_rows())
            )
            progress_log.watch(sink.query)
            group.add(
                ChangeStream(source, sink, warehouse, app_name="progress_log").start()
            )
        group.await_backlogs()
    table_name = F.col("stream_name").alias("table_name")
    return progress_table.read().select(
        table_name, "batch_no", "start_offset", "end_offset", "n_input_rows"
    )


def change_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Maintain hourly delete, insert and update counts for the adjustment stream.

    The counts are stored in a table with no watermark, so they survive restarts and include
    late-arriving rows. Rows without a commit time are grouped under a null hour.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    source = billing.changes("adjustment_changes", batch_rule, commit_times=True)
    count_by_hour = partial(profile.hourly_operations, layout=ADJUSTMENTS)
    rates = billing.warehouse.totals_table("change_rates")
    if not rates.exists:
        rates.create(count_by_hour(source.no_rows()).schema, ["hour_start"])
    ChangeStream(
        source, AppendSink(rates, count_by_hour), billing.warehouse, app_name="rates"
    ).catch_up()
    return rates.read()


def hot_keys(spark: SparkSession, data_dir: str, *, top: int = 100) -> DataFrame:
    """Rank the most changed adjustment keys, to see how skewed the log is.

    The ``top`` keys, each with its changes, deletes, transactions and share of all changes.
    """
    changes = BillingContext(spark, data_dir).table("adjustment_changes")
    return profile.most_changed_keys(changes, ADJUSTMENTS, top)


def conflation_savings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the target writes saved by conflating each day's changes in one batch.

    Returns one row per commit day, with change and key counts and the ``saved_share`` of writes.
    """
    changes, lsn_times = BillingContext(spark, data_dir).tables(
        "adjustment_changes", "lsn_times"
    )
    return profile.daily_conflation(changes, lsn_times, ADJUSTMENTS)


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the working set size of the adjustment log without shuffling its keys.

    Returns one row per commit day, with approximate daily and cumulative distinct key counts.
    """
    changes, lsn_times = BillingContext(spark, data_dir).tables(
        "adjustment_changes", "lsn_times"
    )
    return profile.daily_key_estimates(changes, lsn_times, ADJUSTMENTS)


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each adjustment column changes, to guide vertical partitioning.

    Returns one row per column, counting the updates that flag it in their update mask, change its
    value, and set it to null.
    """
    return column_update_stats(
        BillingContext(spark, data_dir).table("adjustment_changes"), ADJUSTMENTS
    )


def transaction_size_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    per_mille: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute transaction size quantiles for each change table, to help choose a batch size limit.

    Returns one row per table and ``per_mille``, with the approximate quantile and exact maximum.
    """
    sizes_by_table = BillingContext(spark, data_dir).transaction_sizes()
    quantiles = {
        name: size_quantiles(sizes, per_mille) for name, sizes in sizes_by_table.items()
    }
    return union_with_label(quantiles, "table_name")


def change_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: str = "2025-03-01",
    train_days: int = 23,
    forecast_days: int = 7,
) -> DataFrame:
    """Forecast each change table's hourly transaction count for capacity planning.

    The model is fit on the training period only. Returns one row per table and hour of the
    subsequent forecast period, with the ``predicted`` and actual counts.
    """
    billing = BillingContext(spark, data_dir)
    lsn_times = billing.table("lsn_times")
    start = datetime.fromisoformat(train_from)
    train_until = start + timedelta(days=train_days)
    end = train_until + timedelta(days=forecast_days)
    series = {
        name: hourly_transactions(
            billing.table(name), lsn_times, layout.lsn, start, end
        )
        for name, layout in CHANGE_TABLES.items()
    }
    return forecast_hours(series, train_until)


def balances_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the person and address tables and sum balances by nation and market segment."""
    person, address, nation = BillingContext(spark, data_dir).tables(
        "customer_person", "customer_addr", "nation"
    )
    customers = person.join(address, "c_custkey", "left").join(
        nation, F.col("c_nationkey") == F.col("n_nationkey"), "left"
    )
    nation_name = F.coalesce("n_name", F.lit("UNKNOWN")).alias("n_name")
    return customers.groupBy(nation_name, "c_mktsegment").agg(
        F.count("*").alias("n_customers"),
        F.count_if(F.col("c_acctbal") < 0).alias("n_overdrawn"),
        decimal_sum("c_acctbal", scale=2).alias("total_balance"),
    )
