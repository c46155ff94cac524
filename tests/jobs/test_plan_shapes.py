"""Check shuffle counts and column pruning in job plans for tables too large to broadcast."""

import re

import pytest

from rowtide.jobs import auditing, checking, merging, monitoring, partitioning, progress
from tests.support import explain_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def job_name(value):
    return getattr(value, "__name__", None)


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (merging.conflate_upserts, 1),
        (merging.net_changes, 3),
        (merging.apply_mode_divergence, 2),
        (auditing.undo_change_set, 1),
        (auditing.update_column_diffs, 2),
        (checking.reconcile_cells, 2),
        (checking.reconcile_checksums, 1),
    ],
    ids=job_name,
)
def test_partitionings_are_reused(spark, billing_dir, job, n_shuffles):
    assert (
        len(re.findall(r"\(\d+\) Exchange", explain_plan(job(spark, billing_dir))))
        == n_shuffles
    )


@pytest.mark.parametrize(
    "job",
    [
        auditing.sequence_anomalies,
        auditing.daily_closing_totals,
        merging.apply_mode_divergence,
        monitoring.conflation_savings_daily,
        monitoring.hot_keys,
        partitioning.partition_bounds_approx,
    ],
    ids=job_name,
)
def test_key_based_jobs_prune_string_columns(spark, billing_dir, job):
    schemas = re.findall("ReadSchema: .*", explain_plan(job(spark, billing_dir)))
    assert schemas and not any("string" in schema for schema in schemas)


@pytest.mark.parametrize(
    "job",
    [
        checking.lookup_by_range,
        checking.reconcile_key_ranges,
        merging.superseded_upserts,
    ],
    ids=job_name,
)
def test_inequality_conditions_avoid_nested_loop_and_cartesian_joins(
    spark, billing_dir, job
):
    plan = explain_plan(job(spark, billing_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_small_consumer_table_uses_broadcast_semi_join(spark, billing_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    plan = explain_plan(progress.next_offset_strict(spark, billing_dir))
    assert "BroadcastHashJoin LeftSemi" in plan


def test_point_lookups_scan_change_log_once(spark, billing_dir):
    plan = explain_plan(checking.lookup_by_key(spark, billing_dir))
    assert len(re.findall("ReadSchema: .*op_code", plan)) == 1
