import threading
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowtide.sources import FixedEnds, RowBudget, SourceSpec, TableSource, parquet_table
from rowtide.streaming import ChangeStream, Patience, console_sink
from tests.support import make_inserts, write_parquet_atomically, lsn, lsn_text

TWO_TRANSACTION_BATCHES = FixedEnds([lsn(2), lsn(4)])


class RecordingSink(list):
    """A sink that records each batch's number and transactions, and can fail once on a batch."""

    failing_batch = None

    def __call__(self, batch):
        transactions = {int.from_bytes(row.start_lsn) for row in batch.rows.collect()}
        self.append((batch.number, sorted(transactions)))
        if batch.number == self.failing_batch:
            self.failing_batch = None
            raise OSError("the target is away")


@pytest.fixture
def stream_of(spark, tmp_path, warehouse):
    """Return a factory for streams that read a six-transaction log into a RecordingSink."""
    load = parquet_table(
        spark,
        write_parquet_atomically(tmp_path / "log", make_inserts([1, 2, 2, 9, 1, 3])),
    )

    def make_stream(batch_rule=TWO_TRANSACTION_BATCHES, app_name="app", **kwargs):
        source = TableSource("log", SourceSpec(batch_rule=batch_rule), load)
        return ChangeStream(
            source, RecordingSink(), warehouse, app_name=app_name, **kwargs
        )

    return make_stream


def test_batches_preserve_transactions_and_oversized_one_does_not_stall(
    stream_of, warehouse
):
    stream = stream_of(RowBudget(4))
    stream.catch_up()
    assert stream.sink == [(0, [1]), (1, [2, 3]), (2, [4]), (3, [5, 6])]
    assert warehouse.offsets.read().collect() == [("app", "log", lsn_text(6))]


@pytest.mark.parametrize("page_size", [3, 4])
def test_paginated_plan_delivers_all_batches(monkeypatch, stream_of, page_size):
    monkeypatch.setattr("rowtide.sources.rules.BATCHES_PER_PAGE", page_size)
    stream = stream_of(RowBudget(1))
    stream.catch_up()
    assert stream.sink == [(batch_id, [batch_id + 1]) for batch_id in range(6)]


def test_stream_processes_new_data_and_resumes_after_restart(stream_of, tmp_path):
    stream = stream_of(FixedEnds([]), poll_seconds=0.1)
    with stream.start() as query:
        query.await_backlog()
        write_parquet_atomically(tmp_path / "log", make_inserts([1, 1], first=7))
        query.await_offset(lsn_text(8))
        query.process_available()
    write_parquet_atomically(tmp_path / "log", make_inserts([1], first=9))
    assert not query.is_running()
    assert stream.catch_up().resumed_from == lsn_text(8)
    assert stream.sink == [(0, [1, 2, 3, 4, 5, 6]), (1, [7, 8]), (2, [9])]


def test_paced_stream_processes_one_batch_per_poll(stream_of):
    stream = stream_of(paced=True, poll_seconds=10**6)
    with stream.start() as query:
        query.await_offset(lsn_text(2))
        with pytest.raises(TimeoutError, match=f"stood at {lsn_text(2)} for 3 tries"):
            query.await_backlog(Patience(tries=3, pause_seconds=0.1))
    assert stream.sink == [(0, [1, 2])]


def run_sleeping_tasks(spark, n_tasks: int, milliseconds: int) -> None:
    sleep_expr = F.expr(f"java_method('java.lang.Thread', 'sleep', {milliseconds}L)")
    spark.range(n_tasks, numPartitions=n_tasks).select(sleep_expr).collect()


def test_await_backlog_does_not_time_out_while_tasks_complete(spark, stream_of):
    stream = replace(
        stream_of(FixedEnds([])), sink=lambda _: run_sleeping_tasks(spark, 240, 200)
    )
    with stream.start() as query:
        start_time = time.monotonic()
        query.await_backlog(Patience(tries=50, pause_seconds=0.1))
    assert time.monotonic() - start_time > 6


@pytest.mark.parametrize("stuck", ["sink", "task"])
def test_stalled_batch_times_out_promptly_without_committing(
    spark, stream_of, warehouse, stuck
):
    sink_entered = threading.Event()
    sink_released = threading.Event()

    def blocking_sink(_batch):
        sink_entered.set()
        return (
            sink_released.wait(120)
            if stuck == "sink"
            else run_sleeping_tasks(spark, 1, 120_000)
        )

    with pytest.raises(TimeoutError), replace(
        stream_of(), sink=blocking_sink
    ).start() as query:
        sink_entered.wait(120)
        start_time = time.monotonic()
        query.await_backlog(Patience(tries=3, pause_seconds=0.5))
    assert time.monotonic() - start_time < 15 and spark.streams.active == []
    sink_released.set()
    time.sleep(0.5)
    assert warehouse.offsets.get("app", "log") is None


@pytest.mark.parametrize(
    ("stored", "start_after", "first"),
    [
        (lsn_text(3), None, 4),
        (lsn_text(3), lsn_text(1), 4),
        (None, lsn_text(1), 2),
        ("0x03", None, 1),
    ],
    ids=["stored", "stored over start", "start", "malformed"],
)
def test_starting_offset_without_checkpoint(
    stream_of, warehouse, stored, start_after, first
):
    warehouse.offsets.commit("app" if stored else "APP", "log", stored or lsn_text(5))
    stream = stream_of(FixedEnds([]), start_after=start_after, stop_at=lsn_text(5))
    stream.catch_up()
    assert stream.sink == [(0, list(range(first, 6)))]


def test_uncommitted_batch_is_replayed_regardless_of_offset_table(stream_of, warehouse):
    stream = stream_of()
    stream.sink.failing_batch = 1
    with pytest.raises(OSError, match="the target is away"):
        stream.catch_up()
    assert warehouse.offsets.get("app", "log") == lsn_text(2)

    warehouse.offsets.commit("app", "log", lsn_text(5))
    restarted = stream_of(FixedEnds([lsn(3)]))
    restarted.start().stop()
    restarted.catch_up()
    assert restarted.sink == [(1, [3, 4]), (2, [5, 6])]


def test_full_mode_resets_progress_for_current_app_only(stream_of, warehouse):
    stream = stream_of(FixedEnds([]))
    other_stream = stream_of(FixedEnds([]), app_name="other")
    stream.catch_up()
    other_stream.catch_up()
    assert stream.catch_up(full_mode=True).resumed_from is None
    assert stream.sink == [(0, [1, 2, 3, 4, 5, 6])] * 2
    assert other_stream.catch_up().n_batches == 0


def test_non_advancing_batch_rule_raises(stream_of):
    with pytest.raises(RuntimeError, match="doesn't advance"):
        stream_of(lambda backlog: []).catch_up()


def test_console_sink_prints_transformed_rows_and_respects_options(stream_of, capsys):
    stream = stream_of(
        FixedEnds([]),
        transform=lambda df: df.select("strlsn"),
        sink_options={"numRows": "2"},
    )
    replace(stream, sink=console_sink).catch_up()
    output = capsys.readouterr().out
    assert output.startswith(f"Batch 0, through {lsn_text(6)}")
    assert "only showing top 2 rows" in output and "seqval" not in output
