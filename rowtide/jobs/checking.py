"""Jobs that query a replica and reconcile it with its source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.lsn import parse_lsn
from rowtide.jobs.billing import (
    ADJUSTMENTS,
    CATCH_UP_BATCH_RULE,
    CUSTOMERS,
    EXTRACT_OFFSET,
    BillingContext,
)
from rowtide.operators import reconcile
from rowtide.operators.apply import apply_changes, apply_outcomes
from rowtide.operators.changes import filter_offset_range
from rowtide.operators.frames import union_by_name, union_with_label
from rowtide.operators.intervals import range_join
from rowtide.operators.lookups import first_sightings, marker_status, point_lookups
from rowtide.operators.skew import find_hot_keys, salted_join
from rowtide.scratch import write_and_read
from rowtide.sources import BatchRule
from rowtide.streaming import AppendSink, ChangeStream, Patience

CHECK_BOUNDS = ("adj_id_from", "adj_id_to")
CHECK_CONDITIONS = ("descr", "post_dt", "src_sys_ref_id", "src_sys_rec_id")


def replicate_and_validate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    extract_offset: str = EXTRACT_OFFSET,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Validate replication end to end against a source extract taken at a known offset.

    The stream stops at that offset. Keys that differ between the replica and the extract are
    written to the ``mismatches`` table and returned. Both row counts and the validation result
    are written to the ``validation`` report.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    initial_load = billing.table("adjustment_target")
    table = billing.stored_copy("adjustment_validated", ADJUSTMENTS, initial_load)
    ChangeStream(
        billing.changes("adjustment_changes", batch_rule),
        billing.replica_sink(table, ADJUSTMENTS),
        billing.warehouse,
        app_name=table.name,
        stop_at=extract_offset,
    ).catch_up()

    source = billing.table("adjustment_source")
    diff = reconcile.find_mismatches(source, table.read(), ADJUSTMENTS.keys)
    mismatches = (
        billing.warehouse.table("mismatches").create(diff, offset=extract_offset).read()
    )
    billing.report("validation", **reconcile.verdict(source, mismatches)._asdict())
    return mismatches


def await_marker_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tries: int = 7,
    pause_seconds: float = 15,
    batch_rule: BatchRule = CATCH_UP_BATCH_RULE,
) -> DataFrame:
    """Monitor the stream for the marker rows that signal when each check can run.

    Returns one row per check, showing whether its marker was in the initial load, arrived at
    ``visible_lsn``, or had not arrived by the end of the log. The job fails if the stream makes
    no progress for ``tries`` consecutive polls, ``pause_seconds`` apart.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    checks, target = billing.tables("adjustment_checks", "adjustment_target")
    markers = checks.select("check_id", F.col("marker_adj_id").alias("adj_id"))

    source = billing.changes("adjustment_changes", batch_rule)
    arrivals = billing.warehouse.table("marker_sightings")
    find_arrivals = partial(
        first_sightings, layout=ADJUSTMENTS, requests=markers, column="adj_id"
    )
    sink = AppendSink(arrivals, find_arrivals).with_table_for(source)
    with ChangeStream(
        source, sink, billing.warehouse, app_name="marker_watch"
    ).start() as stream:
        stream.await_backlog(Patience(tries, pause_seconds))
    status = marker_status(markers, target, arrivals.read(), "adj_id")
    return status.withColumnRenamed("adj_id", "marker_adj_id")


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, extra and changed target rows for each billing entity.

    This narrows down where the target has drifted from the extract.
    """
    source, target = BillingContext(spark, data_dir).tables(
        "adjustment_source", "adjustment_target"
    )
    return reconcile.compare_counts_by(source, target, ADJUSTMENTS.keys, "bill_ent_id")


def reconcile_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the billing entities whose checksums differ between the extract and the target.

    No input rows are shuffled, so this is a cheap first check for a large table. Returns one row
    per mismatched entity, with both row counts.
    """
    source, target = BillingContext(spark, data_dir).tables(
        "adjustment_source", "adjustment_target"
    )
    return reconcile.find_mismatched_slices(source, target, "bill_ent_id")


def reconcile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level differences for keys present in both the extract and the target.

    Returns one row per key and mismatched column, with both values as strings.
    """
    source, target = BillingContext(spark, data_dir).tables(
        "adjustment_source", "adjustment_target"
    )
    return reconcile.cell_differences(source, target, ADJUSTMENTS.keys)


def reconcile_key_ranges(
    spark: SparkSession, data_dir: str, *, extract_offset: str = EXTRACT_OFFSET
) -> DataFrame:
    """Run the requested spot checks by comparing the extract and the replica in each ID range.

    The replica is built as of the extract's offset. Returns one row per check, with both row
    counts, the number of matching rows, and whether it ``passed``.
    """
    checks, changes, target, source = BillingContext(spark, data_dir).tables(
        "adjustment_checks",
        "adjustment_changes",
        "adjustment_target",
        "adjustment_source",
    )
    to_apply = filter_offset_range(
        changes, ADJUSTMENTS.lsn, through=parse_lsn(extract_offset)
    )
    replica = apply_changes(target, to_apply, ADJUSTMENTS)
    ranges = checks.select("check_id", *CHECK_BOUNDS)
    results = reconcile.run_spot_checks(
        ranges, CHECK_BOUNDS, source, replica, ADJUSTMENTS.keys, "adj_id"
    )
    return results.drop(*CHECK_BOUNDS).withColumnRenamed("n_target", "n_replica")


def repair_change_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the changes needed to sync the target with the extract, without using the change log.

    Returns one row per mismatched key: an insert, update or delete with its row image.
    """
    billing = BillingContext(spark, data_dir, out_dir)
    source, target = billing.tables("adjustment_source", "adjustment_target")
    repairs = reconcile.generate_repair_changes(source, target, ADJUSTMENTS)
    return write_and_read(repairs, billing.warehouse.output_folder("repairs"))


def fan_out_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the person and address tables have drifted from the base customer table.

    Returns one row per table and missing, extra or changed key, with the ``differing`` columns.
    """
    base, person, address = BillingContext(spark, data_dir).tables(
        "customer_target", "customer_person", "customer_addr"
    )
    mismatches = {
        label: reconcile.find_mismatches(base, target, CUSTOMERS.keys)
        for label, target in {"person": person, "addr": address}.items()
    }
    return union_with_label(mismatches, "target_table")


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the requested point lookups by ID against the replica with all changes applied.

    Returns one row per request and matching adjustment. Null filter conditions are ignored.
    """
    checks, changes, target = BillingContext(spark, data_dir).tables(
        "adjustment_checks", "adjustment_changes", "adjustment_target"
    )
    lower, upper = map(F.col, CHECK_BOUNDS)
    requests = checks.filter(lower == upper).select(
        "check_id", lower.alias("adj_id"), *CHECK_CONDITIONS
    )
    # The replica only needs to be computed for the requested IDs.
    ids = requests.select("adj_id").distinct()
    hot_ids = find_hot_keys(union_by_name([target, changes]), ["adj_id"])
    target, changes = (
        salted_join(df, ids, ["adj_id"], "left_semi", hot_ids).select(df.columns)
        for df in (target, changes)
    )
    # A full outer join scans and filters the log once; an anti-join plus a union would do it twice.
    replica = (
        apply_outcomes(target, changes, ADJUSTMENTS)
        .filter("is_live")
        .select(target.columns)
    )
    return point_lookups(requests, replica, "adj_id", CHECK_CONDITIONS)


def lookup_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows in each requested ID range.

    ``row_no`` numbers a request's rows in key order. Null or reversed bounds match nothing.
    """
    checks, target = BillingContext(spark, data_dir).tables(
        "adjustment_checks", "adjustment_target"
    )
    ranges = checks.select("check_id", *CHECK_BOUNDS)
    matches = range_join(
        ranges, CHECK_BOUNDS, target, ["adj_id", "client_id", "bill_ent_id"]
    )
    return matches.drop(*CHECK_BOUNDS)
