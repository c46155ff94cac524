"""Check that streaming jobs avoid redundant scans of their change tables."""

from rowtide.jobs import replication
from rowtide.jobs.replication_sql import ADJUSTMENTS_WITH_HISTORY_COUNTS
from rowtide.streaming import AppendSink
from rowtide.streaming.catalog import CatalogReplica
from tests.jobs.support import assert_equals_sql
from tests.support import explain_plan, spy_on


def test_catalog_replica_and_quarantine_sinks_do_not_scan_change_log(
    spark, billing_dir
):
    with spy_on(CatalogReplica, "__call__") as merge_spy, spy_on(
        AppendSink, "__call__"
    ) as quarantine_spy:
        result_df = replication.replicate_to_catalog_table(spark, billing_dir)
    assert_equals_sql(result_df.toArrow(), ADJUSTMENTS_WITH_HISTORY_COUNTS, billing_dir)
    for sink_spy in (merge_spy, quarantine_spy):
        plans = [explain_plan(call.args[1].rows) for call in sink_spy.call_args_list]
        assert plans and not any("adjustment_changes.parquet" in plan for plan in plans)


def test_catalog_quarantine_is_written_without_is_empty_check(spark, billing_dir):
    with spy_on(type(spark.range(0)), "isEmpty") as is_empty_spy:
        replication.replicate_to_catalog_table(spark, billing_dir)
    assert not is_empty_spy.called
