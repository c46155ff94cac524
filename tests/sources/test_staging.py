"""A staged source must match an unstaged source's backlog, batches and rows, in fewer scans."""

from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.plans.batches import BudgetPolicy
from rowtide.sources import (
    NUMBER_OFFSETS,
    TIMESTAMP_OFFSETS,
    RowBudget,
    SourceSpec,
    TableSource,
    parquet_table,
)
from tests.support import (
    as_multiset,
    make_df,
    make_inserts,
    write_parquet_atomically,
    lsn,
    random_log,
)

# Includes duplicates, null keys and a row with a null offset, which is never read.
LOG = [
    *random_log(seed=11, n_transactions=30),
    make_inserts([1])[0]._replace(start_lsn=None),
]


@pytest.fixture(autouse=True)
def small_files(monkeypatch):
    monkeypatch.setattr("rowtide.sources.source.ROWS_PER_STAGED_FILE", 10)


@pytest.fixture
def load(spark, tmp_path):
    return parquet_table(spark, write_parquet_atomically(tmp_path / "log", LOG))


@pytest.fixture
def staged(load):
    return TableSource("log", SourceSpec(), load, stage_backlog=True)


def summarize_backlog(backlog):
    return backlog.after, backlog.first, backlog.last, backlog.n_rows


def test_batch_planning_does_not_rescan_log(spark, tmp_path):
    load = parquet_table(
        spark,
        write_parquet_atomically(tmp_path / "log", make_inserts([2, 1, 3, 1, 5, 1])),
    )
    backlog = TableSource("log", SourceSpec(), load, stage_backlog=True).poll(None)
    (tmp_path / "log").rename(tmp_path / "out_of_reach")
    assert list(RowBudget(4)(backlog)) == [lsn(end) for end in (1, 3, 4, 5, 6)]


@pytest.mark.parametrize(
    ("policy", "bounds"),
    [
        (BudgetPolicy.STRICT, (None, lsn(20))),
        (BudgetPolicy.RANKED, (None, None)),
        (BudgetPolicy.INCLUSIVE, (lsn(4), None)),
    ],
)
def test_staged_batches_match_unstaged_batches(load, staged, policy, bounds):
    unstaged = TableSource("log", SourceSpec(), load)
    batch_rule = RowBudget(40, policy)
    backlog = staged.poll(*bounds)
    expected = unstaged.poll(*bounds)
    assert summarize_backlog(backlog) == summarize_backlog(expected)
    batch_ends = list(batch_rule(backlog))
    assert len(batch_ends) > 2 and batch_ends == list(batch_rule(expected))
    for offset_range in pairwise([backlog.after, *batch_ends]):
        assert as_multiset(staged.read(*offset_range)) == as_multiset(
            unstaged.read(*offset_range)
        )


def test_empty_log_has_no_backlog(spark, tmp_path):
    load = parquet_table(spark, write_parquet_atomically(tmp_path / "log", []))
    assert TableSource("log", SourceSpec(), load, stage_backlog=True).poll(None) is None
    empty_df = load().limit(0)
    assert (
        TableSource("log", SourceSpec(), lambda: empty_df, stage_backlog=True).poll(
            None
        )
        is None
    )


def test_poll_cleans_up_staged_counts(staged):
    counts_dir = Path(
        staged.poll(None).weights.inputFiles()[0].removeprefix("file://")
    ).parent
    other_dirs = set(counts_dir.parent.glob("counts-*")) - {counts_dir}
    assert staged.poll(lsn(30)) is None
    assert not counts_dir.exists()
    staged.release()
    assert set(counts_dir.parent.glob("counts-*")) == other_dirs


def test_backlog_is_scanned_once_to_count_and_once_to_stage(spark):
    rows_read = spark.sparkContext.accumulator(0)
    log_df = make_df(LOG)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = log_df.mapInArrow(count_rows, log_df.schema)
    source = TableSource(
        "log", SourceSpec(), lambda: instrumented_df, stage_backlog=True
    )
    backlog = source.poll(None)
    assert source.read(None, backlog.last).count() == len(LOG) - 1
    assert rows_read.value == 2 * len(LOG)


@pytest.mark.parametrize(
    ("value", "n_inputs"), [("id", 1), ("0", 200)], ids=["distinct", "copies"]
)
def test_large_transaction_is_split_across_files(spark, monkeypatch, value, n_inputs):
    monkeypatch.setattr("rowtide.sources.source.ROWS_PER_STAGED_FILE", 2_000)
    ids_df = spark.range(0, 20_000, numPartitions=n_inputs)
    df = ids_df.selectExpr(
        "if(id BETWEEN 5000 AND 15000, 5000, id) AS at", f"{value} AS v"
    )
    source = TableSource(
        "rows", SourceSpec("at", NUMBER_OFFSETS), lambda: df, stage_backlog=True
    )
    paths = source.read(None, source.poll(None).last).inputFiles()
    row_counts = [
        pq.read_metadata(path.removeprefix("file://")).num_rows for path in paths
    ]
    assert sum(row_counts) == 20_000 and max(row_counts) < 4_000
    assert source.read(4_999, 5_000).count() == 10_001


def test_staging_preserves_rows_with_microsecond_offsets_maps_and_empty_files(
    monkeypatch,
):
    monkeypatch.setattr("rowtide.sources.source.ROWS_PER_STAGED_FILE", 1)
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, n) for n in range(4)]
    df = make_df(
        [(timestamp,) for timestamp in timestamps] * 3, "at timestamp_ntz"
    ).coalesce(1)
    df = df.withColumns({"tags": F.create_map(F.lit(1), F.lit(2)), "a.b": F.lit(0)})
    spec = SourceSpec("at", TIMESTAMP_OFFSETS)
    source = TableSource("rows", spec, lambda: df, stage_backlog=True)
    source.poll(None)
    for after, through in pairwise([None, *timestamps]):
        actual = source.read(after, through).drop("strlsn").collect()
        assert actual == [(through, {1: 2}, 0)] * 3
