"""A staged backlog's batches are written together, but must still be committed one at a time."""

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from rowtide.layout import AFTER_UPDATE, DELETE, INSERT
from rowtide.sources import FixedEnds, SourceSpec, TableSource
from rowtide.streaming import ChangeStream, ReplicaSink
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
    spy_on,
    make_table_df,
)

LOG = random_log(seed=5, n_transactions=50)
INITIAL_ROWS = dict.fromkeys(range(15, 40), "loaded")
BATCH_ENDS = [10, 20, 30, 40, 50]


def replay_through(transaction):
    return replay(
        [entry for entry in LOG if entry.start_lsn <= lsn(transaction)], INITIAL_ROWS
    )


@pytest.fixture
def table(warehouse):
    return warehouse.keyed_table("rows").create(
        make_table_df(INITIAL_ROWS), ["k"], buckets=Buckets("k", 3)
    )


@pytest.fixture
def catch_up(warehouse):
    """Return a function that streams a log into tables and calls ``on_commit`` with each offset."""

    def run_stream(*tables, log=LOG, on_commit=lambda offset: None):
        def commit(original_commit, app_name, table_name, offset):
            on_commit(offset)
            original_commit(app_name, table_name, offset)

        spec = SourceSpec(batch_rule=FixedEnds([lsn(end) for end in BATCH_ENDS]))
        source = TableSource("log", spec, lambda: make_df(log), stage_backlog=True)
        sink = ReplicaSink(tables, LAYOUT, warehouse.quarantine("rows"))
        with patch.object(
            warehouse.offsets, "commit", partial(commit, warehouse.offsets.commit)
        ):
            ChangeStream(source, sink, warehouse, app_name="app").catch_up()

    return run_stream


def assert_null_key_changes_quarantined_once(warehouse):
    write_ops = (DELETE, INSERT, AFTER_UPDATE)
    null_key_changes = [
        entry for entry in LOG if entry.k is None and entry.op_code in write_ops
    ]
    assert null_key_changes and as_multiset(
        warehouse.quarantine("rows").read().drop("strlsn")
    ) == as_multiset(null_key_changes)


def test_all_batches_share_one_write_per_table(catch_up, table, warehouse):
    with spy_on(DataFrameWriter, "parquet") as write_spy:
        catch_up(table)
    assert (
        sum(
            call.args[1].startswith(warehouse.root) for call in write_spy.call_args_list
        )
        == 2
    )
    assert collect_by_key(table.read()) == replay(LOG, INITIAL_ROWS)
    assert all("/bucket_no=" in path for path in table.read().inputFiles())
    assert_null_key_changes_quarantined_once(warehouse)


def test_table_state_matches_offset_at_each_commit(catch_up, table, monkeypatch):
    monkeypatch.setattr("rowtide.streaming.stream.BATCHES_AHEAD", 2)
    monkeypatch.setattr("rowtide.tables.stored.PARTS_PER_MERGE", 3)
    states = []
    catch_up(
        table,
        on_commit=lambda offset: states.append(
            (offset, table.offset, collect_by_key(table.read()))
        ),
    )
    assert states == [
        (lsn_text(end), lsn_text(end), replay_through(end)) for end in BATCH_ENDS
    ]
    assert len(table.manifest.parts) < len(BATCH_ENDS)


def test_crash_leaves_no_orphaned_parts_and_restart_adds_no_duplicates(
    catch_up, table, warehouse
):
    def fail_second_commit(offset):
        if offset == lsn_text(20):
            raise OSError("the offset table is away")

    with pytest.raises(OSError, match="is away"):
        catch_up(table, on_commit=fail_second_commit)
    assert collect_by_key(table.read()) == replay_through(20)
    assert (
        not table.unused_folders() and not warehouse.quarantine("rows").unused_folders()
    )
    catch_up(table)
    assert collect_by_key(table.read()) == replay(LOG, INITIAL_ROWS)
    assert_null_key_changes_quarantined_once(warehouse)


def test_unwritable_row_does_not_block_earlier_batches(catch_up, warehouse):
    int_key_table = warehouse.keyed_table("rows").create(
        StructType.fromDDL("k int, v string"), ["k"]
    )
    log = [
        change(end, 0, INSERT, k, "new") for end, k in zip(BATCH_ENDS, [1, 2, 2**40])
    ]
    with pytest.raises(Exception, match="OVERFLOW"):
        catch_up(int_key_table, log=log)
    assert (collect_by_key(int_key_table.read()), int_key_table.offset) == (
        {1: "new", 2: "new"},
        lsn_text(20),
    )


def test_replica_ahead_of_stream_applies_only_newer_changes(
    catch_up, table, warehouse, caplog
):
    snapshot = dict.fromkeys(range(25), "extracted")
    ahead_table = warehouse.keyed_table("ahead").create(
        make_table_df(snapshot), ["k"], offset=lsn_text(35)
    )
    catch_up(table, ahead_table)
    assert "one by one" not in caplog.text
    assert collect_by_key(table.read()) == replay(LOG, INITIAL_ROWS)
    assert collect_by_key(ahead_table.read()) == replay(
        [entry for entry in LOG if entry.start_lsn > lsn(35)], snapshot
    )
