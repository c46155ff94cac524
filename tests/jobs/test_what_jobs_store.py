"""Check the state that jobs persist in the warehouse and how they behave when rerun."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowtide.jobs import (
    auditing,
    checking,
    ingestion,
    merging,
    progress,
    recovery,
    replication,
)
from rowtide.jobs.billing import BILLING_APP, CRM_APP
from rowtide.jobs.billing_sql import ADJUSTMENT, hex_sql
from rowtide.jobs.recovery_sql import BOOTSTRAPPED_ADJUSTMENTS
from rowtide.jobs.replication_sql import (
    ADJUSTMENTS_PULLED_BY_TIME,
    REPLICATED_ADJUSTMENTS,
)
from rowtide.sources import EqualShares
from tests.jobs.support import assert_equals_sql, connect_duckdb
from tests.support import as_multiset

SINGLE_BATCH = EqualShares(1)


@pytest.fixture
def run(spark, billing_dir, warehouse):
    return lambda job, **kwargs: job(spark, billing_dir, warehouse.root, **kwargs)


@pytest.fixture
def ask(billing_dir):
    """Return a function that runs a scalar SQL query against the input tables."""
    return lambda sql: connect_duckdb(billing_dir).execute(sql).fetchone()[0]


def last_offset(query_scalar, table="adjustment_changes"):
    return query_scalar(f"SELECT {hex_sql('max(start_lsn)')} FROM {table}")


def count_null_key_changes(query_scalar):
    null_key_filter = f"op_code IN (1, 2, 4) AND NOT ({ADJUSTMENT.has_key})"
    return query_scalar(
        f"SELECT count(*) FROM adjustment_changes WHERE {null_key_filter}"
    )


def test_multi_batch_stream_writes_buckets_and_commits_offset(
    run, ask, warehouse, billing_dir
):
    batch_size = ask("SELECT count(*) // 9 FROM adjustment_changes")
    result_df = run(replication.replicate_table_stream, max_events=batch_size)
    assert_equals_sql(result_df.toArrow(), REPLICATED_ADJUSTMENTS, billing_dir)
    assert all("/bucket_no=" in path for path in result_df.inputFiles())
    assert warehouse.keyed_table("adjustment_target").unused_folders() == []
    assert warehouse.offsets.get(BILLING_APP, "adjustment_changes") == last_offset(ask)
    assert warehouse.quarantine(
        "adjustment_target"
    ).read().count() == count_null_key_changes(ask)


def test_apply_backlog_is_idempotent(run, ask, warehouse):
    table = warehouse.keyed_table("adjustment_target")
    run(merging.apply_backlog_batch)
    first_run_rows = as_multiset(table.read())
    rerun_df = run(merging.apply_backlog_batch)
    assert {row.outcome for row in rerun_df.collect()} <= {
        "untouched",
        "unchanged",
        "no_effect",
    }
    assert (as_multiset(table.read()), table.offset) == (
        first_run_rows,
        last_offset(ask),
    )
    assert warehouse.quarantine(table.name).read().count() == count_null_key_changes(
        ask
    )


def test_upsert_persists_reported_rows(run, warehouse):
    reported_rows = as_multiset(run(merging.put_into_target).drop("outcome"))
    run(merging.put_into_target)
    assert (
        as_multiset(warehouse.keyed_table("adjustment_target").read()) == reported_rows
    )


def test_resume_advances_only_its_own_offset_and_restart_is_noop(
    run, ask, warehouse, billing_dir
):
    offset_rows = connect_duckdb(billing_dir).execute("FROM stream_offsets").fetchall()
    offsets = {(app, table): offset for app, table, offset in offset_rows}
    offsets["earlier", "stream"] = "0x00"
    warehouse.offsets.commit("earlier", "stream", "0x00")
    run(recovery.resume_from_stored_offset, batch_rule=SINGLE_BATCH)
    key = (CRM_APP, "customer_changes")
    end = last_offset(ask, "customer_changes")
    assert warehouse.report("restart").read() == {
        "resumed_from": offsets[key],
        "n_batches": 1,
    }
    assert {row[:2]: row[2] for row in warehouse.offsets.read().collect()} == {
        **offsets,
        key: end,
    }

    run(recovery.resume_from_stored_offset, batch_rule=SINGLE_BATCH)
    assert warehouse.report("restart").read() == {"resumed_from": end, "n_batches": 0}


def test_full_reload_replays_change_log_and_is_idempotent(run, warehouse):
    first = as_multiset(run(recovery.full_reload_stream, batch_rule=SINGLE_BATCH))
    assert (
        as_multiset(run(recovery.full_reload_stream, batch_rule=SINGLE_BATCH)) == first
    )
    assert warehouse.report("restart").read() == {"resumed_from": None, "n_batches": 1}


def test_restart_skips_initial_load(run, warehouse):
    table = warehouse.keyed_table("adjustment_replica")
    run(recovery.bootstrap_then_stream, batch_rule=SINGLE_BATCH)
    manifest_before = table.manifest
    run(recovery.bootstrap_then_stream, batch_rule=SINGLE_BATCH)
    assert table.manifest == manifest_before


def test_simulated_crash_triggers_exactly_one_restart(run, ask, warehouse, caplog):
    run(recovery.restart_after_crash, batch_rule=EqualShares(2))
    assert caplog.text.count("restarting from the checkpoint: batch 1 is written") == 1
    assert warehouse.offsets.get(
        "adjustment_drill", "adjustment_changes"
    ) == last_offset(ask)


def test_validation_reports_row_counts_and_pass_status(run, ask, warehouse):
    n_mismatches = run(checking.replicate_and_validate, batch_rule=SINGLE_BATCH).count()
    assert warehouse.report("validation").read() == {
        "n_source": ask("SELECT count(*) FROM adjustment_source"),
        "n_target": warehouse.keyed_table("adjustment_validated").read().count(),
        "n_mismatches": n_mismatches,
        "passed": n_mismatches == 0,
    }


def test_every_change_is_either_quarantined_or_clean(
    run, spark, warehouse, billing_dir
):
    run(ingestion.quarantine_bad_changes)
    invalid_df, valid_df = map(
        spark.read.parquet, map(warehouse.output_folder, ("quarantine", "clean"))
    )
    changes_df = spark.read.parquet(f"{billing_dir}/adjustment_changes.parquet")
    assert as_multiset(invalid_df.drop("problems").union(valid_df)) == as_multiset(
        changes_df
    )


def test_full_export_preserves_row_order_across_files(run, ask, warehouse):
    run(ingestion.change_range_export, after=None, through=last_offset(ask))
    paths = sorted(Path(warehouse.output_folder("change_export")).glob("part-*"))
    row_numbers = [
        row_no for path in paths for row_no in pq.read_table(path)["row_no"].to_pylist()
    ]
    assert len(paths) > 1
    assert row_numbers == list(
        range(1, ask("SELECT count(*) FROM adjustment_changes") + 1)
    )


def test_purge_can_be_rerun_and_reports_dropped_count(run, ask, warehouse):
    run(ingestion.purge_consumed_changes)
    n_retained = run(ingestion.purge_consumed_changes).count()
    n_dropped = warehouse.report("purge").read()["n_dropped"]
    assert n_retained + n_dropped == ask("SELECT count(*) FROM customer_changes")


def test_restore_to_before_first_change_returns_initial_load(run, ask, warehouse):
    restored_df = run(auditing.state_as_of_time, time="1999-01-01")
    assert restored_df.count() == ask("SELECT count(*) FROM adjustment_target")
    assert warehouse.keyed_table("adjustment_restored").offset is None


def test_commit_offsets_is_idempotent(run):
    assert as_multiset(run(progress.commit_offsets)) == as_multiset(
        run(progress.commit_offsets)
    )


def test_jobs_sharing_a_warehouse_match_sql_or_raise_on_conflict(run, billing_dir):
    for job, sql in [
        (replication.replicate_table_stream, REPLICATED_ADJUSTMENTS),
        (recovery.bootstrap_then_stream, BOOTSTRAPPED_ADJUSTMENTS),
        (replication.timestamp_offset_stream, ADJUSTMENTS_PULLED_BY_TIME),
    ]:
        assert_equals_sql(run(job).toArrow(), sql, billing_dir)
    with pytest.raises(ValueError, match="belongs to another job"):
        run(merging.put_into_target)


def test_replay_accounts_for_all_quarantined_rows_and_is_idempotent(
    run, ask, warehouse
):
    first = as_multiset(
        run(recovery.replay_quarantined_changes, batch_rule=SINGLE_BATCH)
    )
    counts = warehouse.report("replay").read()
    table = warehouse.keyed_table("adjustment_mended")
    assert sum(counts.values()) == count_null_key_changes(ask) > counts["n_left"]
    assert warehouse.quarantine(table.name).read().count() == counts["n_left"]
    manifest_before = table.manifest
    assert (
        as_multiset(run(recovery.replay_quarantined_changes, batch_rule=SINGLE_BATCH))
        == first
    )
    assert (table.manifest, table.offset) == (manifest_before, last_offset(ask))
