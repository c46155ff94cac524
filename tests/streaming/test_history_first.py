"""Downstream sinks read each batch from the catalog history, with the same rows as the log."""

import uuid
from unittest.mock import patch

import pytest

from rowtide.layout import AFTER_UPDATE, DELETE, INSERT
from rowtide.sources import FixedEnds, SourceSpec, TableSource, parquet_table
from rowtide.streaming import AllOf, ChangeStream
from rowtide.streaming.catalog import CatalogHistory, CatalogReplica, HistoryFirstSink
from rowtide.streaming.sinks import make_quarantine_sink
from rowtide.tables import Buckets
from tests.support import (
    LAYOUT,
    as_multiset,
    collect_by_key,
    write_parquet_atomically,
    lsn,
    lsn_text,
    random_log,
    replay,
    make_table_df,
)

LOG = random_log(seed=7, n_transactions=40)
INITIAL_ROWS = dict.fromkeys(range(15, 40), "loaded")


@pytest.fixture
def source(spark, tmp_path):
    spec = SourceSpec(batch_rule=FixedEnds([lsn(20)]))
    return TableSource(
        "log",
        spec,
        parquet_table(spark, write_parquet_atomically(tmp_path / "log", LOG)),
    )


@pytest.fixture
def history(spark, warehouse):
    return CatalogHistory(spark, f"shop_{uuid.uuid4().hex}.history", warehouse.root)


@pytest.fixture
def handed_on(source, history, warehouse):
    """Return a function that delivers a transaction range and returns the downstream rows."""

    def deliver_range(after, through):
        batches = []
        sink = HistoryFirstSink(history, batches.append)
        ChangeStream(source, sink, warehouse, app_name="app").deliver(
            0, lsn(after), lsn(through)
        )
        return batches[0].rows

    return deliver_range


def test_new_batch_is_read_from_history(handed_on, history, source):
    history.create(source.schema)
    for after, through in [(0, 20), (20, 40)]:
        batch_df = handed_on(after, through)
        assert as_multiset(batch_df) == as_multiset(
            source.read(lsn(after), lsn(through))
        )
        paths = batch_df.selectExpr("input_file_name()").collect()
        assert all(f"/batch_end={lsn_text(through)}/" in path for (path,) in paths)


def test_replayed_overlapping_and_empty_batches_are_forwarded_in_full(
    handed_on, history, source
):
    history.create(source.schema)
    for after, through in [(0, 20), (0, 20), (10, 40), (0, 30), (40, 50)]:
        assert as_multiset(handed_on(after, through)) == as_multiset(
            source.read(lsn(after), lsn(through))
        )
    assert as_multiset(
        history.spark.table(history.name).drop("strlsn", "batch_end")
    ) == as_multiset(LOG)


def test_history_type_mismatch_does_not_alter_forwarded_rows(
    handed_on, history, source
):
    empty_df = source.no_rows()
    history.create(empty_df.withColumn("k", empty_df.k.cast("string")).schema)
    assert as_multiset(handed_on(0, 40).drop("strlsn")) == as_multiset(LOG)


def test_downstream_failure_causes_no_data_loss_or_duplicates(
    spark, history, source, warehouse
):
    history.create(source.schema)
    replica = CatalogReplica(spark, f"{history.name}_rows", warehouse.root)
    replica.create(make_table_df(INITIAL_ROWS), ["k"], Buckets("k", 4))
    quarantine = warehouse.quarantine("rows")
    sink = HistoryFirstSink(
        history, AllOf(replica, make_quarantine_sink(LAYOUT, quarantine, sparse=False))
    )
    stream = ChangeStream(source, sink, warehouse, app_name="app")
    with patch.object(replica, "_write_version", side_effect=OSError), pytest.raises(
        OSError
    ):
        stream.catch_up()
    assert warehouse.offsets.get("app", "log") is None
    stream.catch_up()

    write_ops = (DELETE, INSERT, AFTER_UPDATE)
    null_key_changes = [
        entry for entry in LOG if entry.k is None and entry.op_code in write_ops
    ]
    assert null_key_changes and as_multiset(
        quarantine.read().drop("strlsn")
    ) == as_multiset(null_key_changes)
    assert collect_by_key(spark.table(replica.name)) == replay(LOG, INITIAL_ROWS)
    assert as_multiset(
        spark.table(history.name).drop("strlsn", "batch_end")
    ) == as_multiset(LOG)
