"""Check every job with an exact result against its reference SQL, on normal and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowtide.jobs import (
    auditing,
    auditing_sql,
    checking,
    checking_sql,
    ingestion,
    ingestion_sql,
    merging,
    merging_sql,
    monitoring,
    monitoring_sql,
    partitioning,
    partitioning_sql,
    progress,
    progress_sql,
    recovery,
    recovery_sql,
    replication,
    replication_sql,
)
from rowtide.jobs.billing import CHANGE_TABLES
from tests.jobs.support import assert_equals_sql, connect_duckdb

STATEMENTS = {
    replication.replicate_table_stream: replication_sql.REPLICATED_ADJUSTMENTS,
    replication.replicate_landed_files: replication_sql.REPLICATED_ADJUSTMENTS,
    replication.replicate_mapped_tables: replication_sql.COMBINED_REPLICAS,
    replication.replicate_simple_stream: replication_sql.ADJUSTMENTS_WITH_DELETES_FIRST,
    replication.fan_out_customer_stream: replication_sql.FANNED_OUT_CUSTOMERS,
    replication.transform_and_replicate_stream: replication_sql.CUSTOMER_PROFILES,
    replication.timestamp_offset_stream: replication_sql.ADJUSTMENTS_PULLED_BY_TIME,
    replication.apply_soft_deletes: replication_sql.SOFT_DELETED_CUSTOMERS,
    replication.live_totals_stream: replication_sql.ENTITY_TOTALS,
    recovery.resume_from_stored_offset: recovery_sql.RESUMED_CUSTOMERS,
    recovery.full_reload_stream: recovery_sql.RELOADED_CUSTOMERS,
    recovery.bootstrap_then_stream: recovery_sql.BOOTSTRAPPED_ADJUSTMENTS,
    recovery.restart_after_crash: recovery_sql.ADJUSTMENTS_WITH_CHANGE_COUNTS,
    ingestion.append_history_stream: ingestion_sql.ADJUSTMENT_HISTORY,
    ingestion.numeric_offset_stream: ingestion_sql.INGESTED_EVENTS,
    ingestion.change_stream_batches: ingestion_sql.RECEIVED_TRANSACTIONS,
    ingestion.quarantine_bad_changes: ingestion_sql.CHANGE_PROBLEMS,
    ingestion.change_range_export: ingestion_sql.EXPORTED_CHANGES,
    ingestion.compact_change_log: ingestion_sql.COMPACTED_LOG,
    ingestion.purge_consumed_changes: ingestion_sql.UNCONSUMED_CHANGES,
    progress.change_log_bounds: progress_sql.LOG_BOUNDS,
    progress.transaction_running_counts: progress_sql.TRANSACTION_INDEX,
    progress.next_offset_strict: progress_sql.STRICT_NEXT_OFFSETS,
    progress.next_offset_ranked: progress_sql.RANKED_NEXT_OFFSETS,
    progress.next_offset_inclusive: progress_sql.INCLUSIVE_NEXT_OFFSETS,
    progress.batch_plan_ranked: progress_sql.RANKED_BATCH_PLANS,
    progress.batch_plan_strict: progress_sql.STRICT_BATCH_PLANS,
    progress.offset_text_codec: progress_sql.NEXT_POSSIBLE_OFFSETS,
    progress.commit_offsets: progress_sql.COMMITTED_OFFSETS,
    progress.consumer_lag: progress_sql.CONSUMER_LAG,
    partitioning.partition_by_distinct_values: partitioning_sql.KEY_TEXT_CHUNKS,
    partitioning.partition_equal_ranges: partitioning_sql.EQUAL_ID_RANGES,
    partitioning.partition_ranges_by_category: partitioning_sql.MONTHLY_ID_RANGES,
    partitioning.partition_by_date_scan: partitioning_sql.CHANGES_BY_DATE_RANGE,
    partitioning.partition_cached_ranges: partitioning_sql.CACHED_RANGE_LOADS,
    merging.split_operations: merging_sql.ROUTED_CHANGES,
    merging.conflate_upserts: merging_sql.LATEST_UPSERTS,
    merging.superseded_upserts: merging_sql.SUPERSEDED_UPSERTS,
    merging.surviving_upserts: merging_sql.SURVIVING_UPSERTS,
    merging.net_changes: merging_sql.NET_CHANGES,
    merging.put_into_target: merging_sql.PUT_OUTCOMES,
    merging.delete_from_target: merging_sql.NEVER_DELETED_ROWS,
    merging.apply_backlog_batch: merging_sql.BACKLOG_OUTCOMES,
    merging.apply_mode_divergence: merging_sql.MODE_DIVERGENCE,
    checking.replicate_and_validate: checking_sql.REPLICA_MISMATCHES,
    checking.await_marker_rows: checking_sql.MARKER_STATUS,
    checking.reconcile_counts: checking_sql.DRIFT_PER_ENTITY,
    checking.reconcile_checksums: checking_sql.DRIFTED_ENTITIES,
    checking.reconcile_cells: checking_sql.DRIFTED_CELLS,
    checking.reconcile_key_ranges: checking_sql.SPOT_CHECKS,
    checking.repair_change_set: checking_sql.REPAIRS,
    checking.fan_out_consistency: checking_sql.FAN_OUT_MISMATCHES,
    checking.lookup_by_key: checking_sql.POINT_LOOKUPS,
    checking.lookup_by_range: checking_sql.RANGE_LOOKUPS,
    auditing.sequence_anomalies: auditing_sql.IMPOSSIBLE_CHANGES,
    auditing.before_image_conflicts: auditing_sql.OLD_IMAGE_CONFLICTS,
    auditing.redelivered_ranges: auditing_sql.REDELIVERED_RUNS,
    auditing.commit_time_regressions: auditing_sql.BACKDATED_COMMITS,
    auditing.row_version_history: auditing_sql.ROW_VERSIONS,
    auditing.state_as_of_time: auditing_sql.RESTORED_ADJUSTMENTS,
    auditing.undo_change_set: auditing_sql.UNDO_ACTIONS,
    auditing.daily_closing_totals: auditing_sql.CLOSING_TOTALS,
    auditing.update_column_diffs: auditing_sql.CHANGED_CELLS,
    auditing.key_move_lineage: auditing_sql.KEY_MOVE_CHAINS,
    auditing.cross_table_transactions: auditing_sql.ALIGNED_TRANSACTIONS,
    monitoring.stream_progress_log: monitoring_sql.BATCH_PROGRESS,
    monitoring.change_rate_stream: monitoring_sql.HOURLY_OPERATIONS,
    monitoring.hot_keys: monitoring_sql.HOT_KEYS,
    monitoring.conflation_savings_daily: monitoring_sql.DAILY_CONFLATION,
    monitoring.column_change_counts: monitoring_sql.COLUMN_ACTIVITY,
    monitoring.balances_by_nation: monitoring_sql.BALANCES_PER_NATION,
    replication.replicate_to_catalog_table: replication_sql.ADJUSTMENTS_WITH_HISTORY_COUNTS,
    recovery.replay_quarantined_changes: recovery_sql.ADJUSTMENTS_AFTER_REPLAY,
    ingestion.publish_change_events: ingestion_sql.CUSTOMER_EVENTS,
}


def _skewed_log_sql(table: str, keys: tuple[str, ...]) -> str:
    """Build SQL that skews a change log and duplicates one change 500 times.

    One hot key and one large transaction each get a third of the rows.
    """
    is_hot = "hash(start_lsn, seqval) % 3 = 0"
    hot_key = ", ".join(f"if({is_hot}, {2**63 - 1}, {key}) AS {key}" for key in keys)
    is_bulk = "hash(start_lsn) % 3 = 0"
    return f"""
    WITH skewed AS (
        SELECT * REPLACE ({hot_key},
            if({is_bulk}, unhex('00010000000000000000'), start_lsn) AS start_lsn,
            if({is_bulk}, unhex(md5(start_lsn || seqval)[:20]), seqval) AS seqval)
        FROM {table}
    ),
    copied AS (FROM skewed WHERE op_code = 4 ORDER BY start_lsn DESC, seqval LIMIT 1)
    SELECT * FROM (FROM skewed UNION ALL SELECT copied.* FROM copied, range(500))
    ORDER BY hash(seqval, op_code)
    """


# Queries that inject synthetic edge cases into the sample tables. Unlisted tables are unchanged.
VARIANTS = {
    "ordinary": {},
    "hostile": {
        **{
            name: _skewed_log_sql(name, layout.keys)
            for name, layout in CHANGE_TABLES.items()
        },
        "lsn_times": """
            SELECT start_lsn, tran_begin_time,
                   if(hash(start_lsn) % 7 = 0, NULL,
                      tran_end_time - to_days((hash(start_lsn) % 3)::INT)) AS tran_end_time
            FROM lsn_times WHERE start_lsn < unhex(repeat('ff', 10))
            UNION ALL SELECT unhex(repeat('ff', 10)), NULL, NULL
        """,
        "adjustment_checks": f"""
            FROM adjustment_checks UNION ALL BY NAME
            SELECT -1 AS check_id, {1 - 2**63} AS adj_id_from, {2**63 - 1} AS adj_id_to,
                   {2**63 - 1} AS marker_adj_id
        """,
        "events": "SELECT * REPLACE (event_id // 7 - 50 AS event_id) FROM events",
    },
    "nothing logged": {
        name: f"FROM {name} LIMIT 0"
        for name in ("adjustment_changes", "customer_changes", "lsn_times", "events")
    },
}


@pytest.fixture(scope="module", params=VARIANTS)
def folder(request, billing_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    connection = connect_duckdb(billing_dir)
    for (name,) in connection.sql("SHOW TABLES").fetchall():
        relation = connection.sql(VARIANTS[request.param].get(name, f"FROM {name}"))
        relation.write_parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected job. Jobs run concurrently, as one leaves most cores idle."""
    jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            job: pool.submit(lambda job: job(spark, folder).toArrow(), job)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(job, results, folder):
    assert_equals_sql(results[job].result(), STATEMENTS[job], folder)
