"""Streaming replication jobs that sync target tables and return them once caught up."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.apps.fan_out import fan_out, get_target_table_names
from rowtide.apps.replicate import replicate_on_record
from rowtide.functions.values import ascii_upper
from rowtide.jobs.billing import (
    ADJUSTMENT_BUCKETS,
    ADJUSTMENTS,
    BILLING_APP,
    CATCH_UP_BATCH_RULE,
    CHANGE_TABLES,
    CUSTOMERS,
    EXTRACT_OFFSET,
    FIRST_POLL_OFFSET,
    THREE_POLL_BATCH_RULE,
    BillingContext,
)
from rowtide.operators.changes import ApplyMode, with_null_position
from rowtide.operators.frames import union_with_label
from rowtide.plans.batches import DEFAULT_MAX_EVENTS
from rowtide.session import run_concurrently
from rowtide.sources import TIMESTAMP_OFFSETS, BatchRule, RowBudget, SourceSpec
from rowtide.streaming import (
    Batch,
    ChangeStream,
    LiveTotalsSink,
    SoftDeleteSink,
    StreamBuilder,
)
from rowtide.streaming.catalog import CatalogHistory, CatalogReplica, HistoryFirstSink
from rowtide.streaming.landed import UnorderedReplica, process_available_files
from rowtide.streaming.sinks import AllOf, make_quarantine_sink
from rowtide.streaming.stream import DEFAULT_POLL_SECONDS
from rowtide.tables import KeyedTable

TABLE_MAP = {
    "adjustment_changes": "adjustment_target",
    "customer_changes": "customer_target",
}
CATCH_UP_OPTIONS = {"equalShares": str(CATCH_UP_BATCH_RULE.n_batches)}


def replicate_table_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_events: int = DEFAULT_MAX_EVENTS,
    poll_seconds: float = DEFAULT_POLL_SECONDS,
    follow: bool = False,
) -> DataFrame:
    """Replicate the adjustment change log to a bucketed table in bounded micro-batches.

    Each batch is merged in log order, changes with incomplete keys are quarantined, and the offset
    is committed. The job runs until it has caught up or, with ``follow``, until its query is
    stopped. Returns the replica.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    replica = billing.stored_copy(
        "adjustment_target", ADJUSTMENTS, buckets=ADJUSTMENT_BUCKETS
    )
    stream = ChangeStream(
        billing.changes("adjustment_changes", RowBudget(max_events)),
        billing.replica_sink(replica, ADJUSTMENTS),
        billing.warehouse,
        app_name=BILLING_APP,
        poll_seconds=poll_seconds,
    )
    if follow:
        stream.follow()
    else:
        stream.catch_up()
    replica.compact()
    replica.remove_retired()
    return replica.read()


def replicate_to_catalog_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    database: str | None = None,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Replicate adjustments and their change history to catalog tables for SQL access.

    Writes ``adjustment`` and ``adjustment_history`` in ``database``, which defaults to a name
    derived from the warehouse path. Returns the current rows, with the number of changes logged
    for each key in ``n_history``.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    catalog_dir = billing.warehouse.output_folder("catalog")
    database = (
        database or f"billing_{hashlib.sha256(catalog_dir.encode()).hexdigest()[:12]}"
    )
    source = billing.changes("adjustment_changes", batch_rule)
    replica = CatalogReplica(spark, f"{database}.adjustment", catalog_dir)
    history = CatalogHistory(spark, f"{database}.adjustment_history", catalog_dir)
    if not replica.exists:
        replica.create(
            billing.table("adjustment_target"), ADJUSTMENTS.keys, ADJUSTMENT_BUCKETS
        )
    if not history.exists:
        history.create(source.schema)
    # Batches are few and large, so writing an empty part is cheaper than scanning to avoid it.
    quarantine = make_quarantine_sink(
        ADJUSTMENTS, billing.warehouse.quarantine(replica.name), sparse=False
    )
    sink = HistoryFirstSink(history, AllOf(replica, quarantine))
    ChangeStream(source, sink, billing.warehouse, app_name=replica.name).catch_up()

    join_keys = ", ".join(replica.keys)
    return spark.sql(f"""
        SELECT live.*, coalesce(n_changes, 0) AS n_history
        FROM {replica.name} AS live
        LEFT JOIN (SELECT {join_keys}, count(*) AS n_changes FROM {history.name} GROUP BY {join_keys})
        USING ({join_keys})
    """).select(*spark.table(replica.name).columns, "n_history")


def replicate_landed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Replicate adjustments from landed log files, tolerating out-of-order and duplicate changes.

    Offset-based polling misses late-arriving transactions below the current offset. This job
    tracks files instead, so a later run with the same ``out_dir`` processes only new files.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    initial_load = with_null_position(billing.table("adjustment_target"), ADJUSTMENTS)
    replica = billing.stored_copy(
        "adjustment_by_files",
        ADJUSTMENTS,
        initial_load,
        version_by=ADJUSTMENTS.position,
    )
    process_available_files(
        billing.landed("adjustment_changes", files_per_batch),
        UnorderedReplica(
            replica, ADJUSTMENTS, billing.warehouse.quarantine(replica.name)
        ),
        billing.warehouse.checkpoint_folder("landed_files", replica.name),
    )
    return replica.read().drop(*ADJUSTMENTS.position)


def replicate_mapped_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table_map: Mapping[str, str] = TABLE_MAP,
    source_options: Mapping[str, str] = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Replicate both change tables concurrently using the config-driven replication app.

    ``source_options`` and ``table_map`` are written to the app's two config files. Returns the
    union of all targets, with each row's ``target_table`` and its key as a string.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    path_options = {"path": data_dir, "warehouse": billing.warehouse.root}
    options = {**source_options, **path_options, "once": "true"}
    load_tasks = [
        partial(billing.stored_copy, target.lower(), CHANGE_TABLES[source])
        for source, target in table_map.items()
    ]
    targets = run_concurrently(spark, load_tasks)
    replicate_on_record(
        spark, options, table_map, billing.warehouse.run_folder("configuration")
    )
    target_dfs = {
        table.name: table.read().select(
            F.concat_ws("|", *table.keys).alias("row_key"), "*"
        )
        for table in targets
    }
    return union_with_label(target_dfs, "target_table")


def replicate_simple_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = THREE_POLL_BATCH_RULE,
) -> DataFrame:
    """Replicate adjustments without conflict resolution: each batch applies deletes, then upserts.

    A row that is inserted and then deleted within one batch remains in the table, so the result
    depends on batch boundaries. Returns the replica.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    initial_load = billing.table("adjustment_target")
    replica = billing.stored_copy("adjustment_simple", ADJUSTMENTS, initial_load)
    ChangeStream(
        billing.changes("adjustment_changes", batch_rule),
        billing.replica_sink(replica, ADJUSTMENTS, ApplyMode.DELETES_FIRST),
        billing.warehouse,
        app_name=replica.name,
    ).catch_up()
    return replica.read()


def fan_out_customer_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fan out one stream to the base, person and address tables, applying upserts before deletes.

    Returns the union of all three tables, labeled by ``target_table``.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    snapshot_tables = {
        "base": "customer_target",
        "person": "customer_person",
        "addr": "customer_addr",
    }
    target_names = dict(
        zip(snapshot_tables, get_target_table_names("customer_changes"))
    )

    def create_target(label: str) -> KeyedTable:
        return billing.stored_copy(
            target_names[label], CUSTOMERS, billing.table(snapshot_tables[label])
        )

    arguments = [
        f"path={data_dir}",
        f"warehouse={billing.warehouse.root}",
        f"batchEnds={FIRST_POLL_OFFSET},{EXTRACT_OFFSET}",
        "once=true",
    ]
    targets = run_concurrently(
        spark, [partial(create_target, label) for label in snapshot_tables]
    )
    fan_out(spark, arguments)
    target_dfs = {label: table.read() for label, table in zip(snapshot_tables, targets)}
    return union_with_label(target_dfs, "target_table")


def with_segment_and_nation(changes: DataFrame, nation: DataFrame) -> DataFrame:
    """Select customer columns for analytics, adding a normalized ``segment`` and nation name."""
    joined_df = changes.join(
        nation, F.col("c_nationkey") == F.col("n_nationkey"), "left"
    )
    segment = ascii_upper(F.trim("c_mktsegment")).alias("segment")
    return joined_df.select(
        *CUSTOMERS.position, "c_custkey", "c_name", "c_acctbal", segment, "n_name"
    )


def transform_and_replicate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_events: int = DEFAULT_MAX_EVENTS,
) -> DataFrame:
    """Build a customer analytics table by transforming changes before they are merged.

    The table starts empty and holds each customer's name, balance, normalized ``segment`` and
    nation. Returns the target table.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    enrich_changes = partial(with_segment_and_nation, nation=billing.table("nation"))
    schema = (
        enrich_changes(billing.table("customer_changes"))
        .drop(*CUSTOMERS.position)
        .schema
    )
    target = billing.stored_copy("customer_profile", CUSTOMERS, schema)
    stream = (
        StreamBuilder(billing.warehouse)
        .options({"path": data_dir, "appName": target.name, "stageBacklog": "true"})
        .source_table("customer_changes")
        .spec(SourceSpec())
        .max_events(max_events)
        .transform(enrich_changes)
        .target_table(target.name)
        .sink(billing.replica_sink(target, CUSTOMERS))
        .build()
    )
    stream.catch_up()
    return target.read()


def timestamp_offset_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start_after: str = "2025-03-01 00:00:00",
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Replicate a table with no change log by polling a timestamp column and upserting newer rows.

    This approach cannot detect deletes. ``pulled`` flags the rows written by the stream.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    initial_load = billing.table("adjustment_target").withColumn("pulled", F.lit(False))
    replica = billing.stored_copy("adjustment_by_time", ADJUSTMENTS, initial_load)

    def upsert_batch(batch: Batch) -> None:
        replica.put(batch.rows.withColumn("pulled", F.lit(True)), batch.offset)

    spec = SourceSpec(
        "vld_frm_dt", TIMESTAMP_OFFSETS, batch_rule, text_column="offset_text"
    )
    ChangeStream(
        billing.source("adjustment_source", spec),
        upsert_batch,
        billing.warehouse,
        app_name=replica.name,
        start_after=start_after,
    ).catch_up()
    return replica.read()


def apply_soft_deletes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Replicate customers with soft deletes, setting ``is_deleted`` instead of removing rows.

    Returns every key that was loaded or changed, with its latest row image and the commit time of
    that change in ``changed_at``.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    replica = billing.warehouse.keyed_table("customer_with_deleted")
    sink = SoftDeleteSink(
        replica, CUSTOMERS, billing.warehouse.quarantine(replica.name)
    )
    if not replica.exists:
        sink.create_table(billing.table("customer_target"))
    source = billing.changes("customer_changes", batch_rule, commit_times=True)
    ChangeStream(source, sink, billing.warehouse, app_name=replica.name).catch_up()
    return replica.read().drop(*CUSTOMERS.position)


def entity_amounts(adjustments: DataFrame) -> DataFrame:
    """Return each adjustment's contribution to its entity's row, credit and amount totals."""
    return adjustments.select(
        "client_id",
        "bill_ent_id",
        F.lit(1).cast("bigint").alias("n_rows"),
        F.equal_null("is_cr_adj", F.lit(1)).cast("bigint").alias("n_credits"),
        F.zeroifnull("adj_amt").cast("decimal(38,4)").alias("total_amt"),
    )


def live_totals_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Incrementally maintain the row count, credit count and total amount per billing entity.

    Each batch adds its new rows to the stored totals and retracts the rows it replaces or deletes,
    avoiding a full recompute. Returns the totals for entities that still have rows.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    amounts = billing.table("adjustment_target").select(
        *ADJUSTMENTS.keys, "is_cr_adj", "adj_amt"
    )
    replica = billing.stored_copy("adjustment_amounts", ADJUSTMENTS, amounts)
    totals = billing.warehouse.totals_table("entity_totals")
    if not totals.exists:
        totals.create(entity_amounts(amounts), ["client_id", "bill_ent_id"])
    quarantine = billing.warehouse.quarantine(totals.name)
    ChangeStream(
        billing.changes("adjustment_changes", batch_rule),
        LiveTotalsSink(replica, totals, ADJUSTMENTS, quarantine, entity_amounts),
        billing.warehouse,
        app_name="live_totals",
    ).catch_up()
    return totals.read()
