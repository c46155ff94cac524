"""Sinks must be idempotent: replayed or overlapping offset ranges must not change the result."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from rowtide.layout import AFTER_UPDATE, DELETE, INSERT
from rowtide.sources import FixedEnds, SourceSpec, TableSource
from rowtide.streaming import (
    AppendSink,
    ChangeStream,
    LiveTotalsSink,
    ReplicaSink,
    SoftDeleteSink,
)
from rowtide.streaming.catalog import CatalogHistory, CatalogReplica
from rowtide.streaming.feed import EventFeed
from rowtide.streaming.sinks import make_quarantine_sink
from rowtide.tables import Buckets
from tests.support import (
    LAYOUT,
    as_multiset,
    collect_by_key,
    change,
    make_df,
    lsn,
    lsn_text,
    random_log,
    replay,
    make_table_df,
)

LOG = random_log(seed=3, n_transactions=60)
INITIAL_ROWS = dict.fromkeys(range(15, 40), "loaded")
NOON = datetime(2025, 3, 1, 12)


@pytest.fixture
def deliver(warehouse):
    """Return a function that delivers (after, through) transaction ranges to a sink."""

    def deliver_ranges(sink, *ranges, log=LOG):
        commit_times_df = make_df(
            [(lsn(2), NOON)], "start_lsn binary, tran_end_time timestamp_ntz"
        )
        source = TableSource(
            "log", SourceSpec(), lambda: make_df(log), lambda: commit_times_df
        )
        stream = ChangeStream(source, sink, warehouse, app_name="app")
        for batch_id, bounds in enumerate(ranges):
            stream.deliver(batch_id, *map(lsn, bounds))

    return deliver_ranges


def test_append_sink_is_idempotent_and_preserves_source_duplicates(deliver, warehouse):
    history = warehouse.table("history")
    deliver(AppendSink(history), (0, 20), (0, 20), (10, 40), (40, 60))
    assert as_multiset(history.read().drop("strlsn", "lsn_time")) == as_multiset(LOG)


def test_replica_sink_projects_columns_and_quarantines_null_keys_once(
    deliver, warehouse
):
    wide_table = warehouse.keyed_table("wide").create(
        make_table_df(INITIAL_ROWS), ["k"]
    )
    narrow_table = warehouse.keyed_table("narrow").create(
        make_table_df({}).select("k").schema, ["k"]
    )
    quarantine = warehouse.quarantine("wide")
    deliver(
        ReplicaSink([wide_table, narrow_table], LAYOUT, quarantine),
        (0, 30),
        (30, 60),
        (30, 60),
    )

    write_ops = (DELETE, INSERT, AFTER_UPDATE)
    null_key_changes = [
        entry for entry in LOG if entry.k is None and entry.op_code in write_ops
    ]
    assert collect_by_key(wide_table.read()) == replay(LOG, INITIAL_ROWS)
    assert as_multiset(narrow_table.read()) == as_multiset((k,) for k in replay(LOG))
    assert null_key_changes and as_multiset(
        quarantine.read().drop("strlsn", "lsn_time")
    ) == as_multiset(null_key_changes)


def test_valid_batches_advance_quarantine_offset_and_leave_no_files(deliver, warehouse):
    table = warehouse.keyed_table("rows").create(make_table_df(INITIAL_ROWS), ["k"])
    quarantine = warehouse.quarantine("rows")
    valid_changes = [entry for entry in LOG if entry.k is not None]
    deliver(
        ReplicaSink([table], LAYOUT, quarantine), (0, 30), (30, 60), log=valid_changes
    )
    assert (quarantine.offset, quarantine.read().count()) == (lsn_text(60), 0)
    assert not quarantine.manifest.parts and not quarantine.unused_folders()


def test_replica_sink_rejects_offset_gap(deliver, warehouse):
    table = warehouse.keyed_table("rows").create(
        make_table_df(INITIAL_ROWS), ["k"], offset=lsn_text(20)
    )
    with pytest.raises(
        RuntimeError, match=f"would miss the changes after {lsn_text(20)}"
    ):
        deliver(ReplicaSink([table], LAYOUT, warehouse.quarantine("rows")), (30, 60))
    assert collect_by_key(table.read()) == INITIAL_ROWS


def test_replica_sink_rejects_key_mismatch(warehouse):
    table = warehouse.keyed_table("rows").create(make_table_df({}).schema, ["v"])
    with pytest.raises(ValueError, match="keyed by"):
        ReplicaSink([table], LAYOUT, warehouse.quarantine("rows"))


def test_soft_deletes_keep_latest_image_despite_late_arriving_changes(
    deliver, warehouse
):
    log = [
        change(1, 1, AFTER_UPDATE, 1, "older"),
        change(1, 2, INSERT, 2, "only"),
        change(2, 1, DELETE, 1, "last"),
        change(2, 2, DELETE, 3, "never seen"),
    ]
    sink = SoftDeleteSink(
        warehouse.keyed_table("rows"), LAYOUT, warehouse.quarantine("rows")
    )
    sink.create_table(make_table_df({1: "loaded", 4: "loaded"}))
    deliver(sink, (1, 2), (0, 1), log=log)
    assert sorted(sink.table.read().drop(*LAYOUT.position).collect()) == [
        (1, "last", True, NOON),
        (2, "only", False, None),
        (3, "never seen", True, NOON),
        (4, "loaded", False, None),
    ]


def test_live_totals_recover_from_failure_between_writes(deliver, warehouse):
    def select_measures(df):
        return df.select("v", F.lit(1).alias("n_rows"), F.col("k").alias("key_sum"))

    initial_df = make_table_df(INITIAL_ROWS)
    replica = warehouse.keyed_table("rows").create(initial_df, ["k"])
    totals = warehouse.totals_table("totals").create(select_measures(initial_df), ["v"])
    sink = LiveTotalsSink(
        replica, totals, LAYOUT, warehouse.quarantine("totals"), select_measures
    )
    with patch.object(replica, "merge", side_effect=OSError), pytest.raises(OSError):
        deliver(sink, (0, 30))
    deliver(sink, (0, 30), (30, 60), (30, 60))

    expected_df = select_measures(make_table_df(replay(LOG, INITIAL_ROWS)))
    assert as_multiset(totals.read()) == as_multiset(
        expected_df.groupBy("v").sum("n_rows", "key_sum")
    )


@pytest.mark.parametrize(
    ("consumed", "extracted"),
    [(60, 20), (10, 40), (60, None)],
    ids=["older extract, idle log", "newer extract", "no offset"],
)
def test_reloaded_replica_applies_only_changes_after_snapshot(
    warehouse, consumed, extracted
):
    table = warehouse.keyed_table("rows").create(make_table_df({}).schema, ["k"])
    source = TableSource(
        "log", SourceSpec(batch_rule=FixedEnds([lsn(30)])), lambda: make_df(LOG)
    )
    sink = ReplicaSink([table], LAYOUT, warehouse.quarantine("rows"))
    ChangeStream(
        source, sink, warehouse, app_name="app", stop_at=lsn_text(consumed)
    ).catch_up()

    snapshot = dict.fromkeys(range(40), "extracted")
    table.create(
        make_table_df(snapshot), ["k"], offset=extracted and lsn_text(extracted)
    )
    ChangeStream(source, sink, warehouse, app_name="app").catch_up()
    later_changes = [entry for entry in LOG if entry.start_lsn > lsn(extracted or 0)]
    assert collect_by_key(table.read()) == replay(later_changes, snapshot)


def test_catalog_tables_are_queryable_with_sql_after_each_batch(
    spark, deliver, warehouse
):
    replica = CatalogReplica(spark, "Shop.Rows", warehouse.root)
    history = CatalogHistory(spark, "shop.history", warehouse.root)
    replica.create(make_table_df(INITIAL_ROWS), ["k"], Buckets("k", 4))
    history.create(
        make_df(LOG).schema.add("strlsn", "string").add("lsn_time", "timestamp_ntz")
    )
    deliver(replica, (0, 30))
    first_batch = [entry for entry in LOG if entry.start_lsn <= lsn(30)]
    assert collect_by_key(spark.sql("SELECT * FROM shop.rows")) == replay(
        first_batch, INITIAL_ROWS
    )

    for sink in (replica, history):
        with patch.object(sink, "_set_property", side_effect=OSError), pytest.raises(
            OSError
        ):
            deliver(sink, (0, 45))
        deliver(sink, (0, 45), (45, 60), (0, 45))
    actual = collect_by_key(
        spark.sql("SELECT * FROM SHOP.ROWS WHERE k BETWEEN 5 AND 30")
    )
    assert actual == {
        k: v for k, v in replay(LOG, INITIAL_ROWS).items() if 5 <= k <= 30
    }
    assert spark.sql("SELECT v FROM shop.rows WHERE k = 39").collect() == [("loaded",)]
    assert as_multiset(
        spark.table("shop.history").select(make_df(LOG).columns)
    ) == as_multiset(LOG)


@pytest.mark.parametrize("sparse", [True, False])
def test_quarantine_offset_advances_past_batches_without_null_keys(
    deliver, warehouse, sparse
):
    log = [
        change(1, 1, INSERT, 1),
        change(2, 1, DELETE, None),
        change(2, 1, DELETE, None),
    ]
    quarantine = warehouse.quarantine("rows")
    deliver(
        make_quarantine_sink(LAYOUT, quarantine, sparse=sparse),
        (0, 1),
        (1, 2),
        (1, 2),
        (2, 3),
        log=log,
    )
    assert as_multiset(quarantine.read().drop("strlsn", "lsn_time")) == as_multiset(
        log[1:]
    )
    assert quarantine.offset == lsn_text(3)


def test_feed_publishes_each_event_once(deliver, warehouse):
    log = [
        change(2, 1, INSERT, 2, ""),
        change(2, 1, DELETE, None),
        change(2, 2, 7, 1),
    ] * 2
    feed = EventFeed(warehouse.table("events"), LAYOUT, warehouse.quarantine("events"))
    deliver(feed, (0, 2), (0, 2), log=log)
    assert sorted(feed.read(make_df(log)).collect()) == [
        (lsn_text(2), 1, 2, NOON, "delete", (None, None), None),
        (lsn_text(2), 2, 2, NOON, "insert", None, (2, "")),
    ]
    assert feed.quarantine.read().count() == 2
