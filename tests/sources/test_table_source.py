from collections import Counter
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rowtide.sources import (
    LSN_OFFSETS,
    NUMBER_OFFSETS,
    TIMESTAMP_OFFSETS,
    EqualShares,
    SourceSpec,
    TableSource,
    parquet_table,
)
from tests.support import (
    as_multiset,
    make_df,
    make_inserts,
    write_parquet_atomically,
    largest_task_share,
    lsn,
    lsn_text,
    explain_plan,
)

LOG = make_inserts([2, 1, 3, 1, 1, 1, 2, 1, 1, 4])


@pytest.fixture
def source(spark, tmp_path):
    return TableSource(
        "log",
        SourceSpec(),
        parquet_table(spark, write_parquet_atomically(tmp_path / "log", LOG)),
    )


def test_poll_detects_new_rows(source, tmp_path):
    backlog = source.poll(lsn(1))
    assert (backlog.first, backlog.last, backlog.n_rows) == (lsn(2), lsn(10), 15)
    assert source.poll(lsn(10)) is None
    write_parquet_atomically(tmp_path / "log", make_inserts([5], first=200))
    assert source.poll(lsn(10)).n_rows == 5


def test_offset_range_filter_is_pushed_down(source):
    df = source.read(lsn(1), lsn(3))
    assert Counter(row.strlsn for row in df.collect()) == {
        lsn_text(2): 1,
        lsn_text(3): 3,
    }
    assert "GreaterThan(start_lsn" in explain_plan(df)


def test_backlog_is_read_from_staged_files_deleted_on_release(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowtide.sources.source.ROWS_PER_STAGED_FILE", 4)
    load = parquet_table(spark, write_parquet_atomically(tmp_path / "log", LOG))
    source = TableSource("log", SourceSpec(), load, stage_backlog=True)
    offset_ranges = list(pairwise([None, *map(lsn, range(12))]))
    source.poll(None)
    for after, through in offset_ranges:
        expected = [entry for entry in LOG if entry.start_lsn == through]
        assert as_multiset(source.read(after, through).drop("strlsn")) == as_multiset(
            expected
        )
    (file_uri,) = source.read(*offset_ranges[1]).inputFiles()
    staged_path = Path(file_uri.removeprefix("file://"))
    assert staged_path.exists() and not staged_path.is_relative_to(tmp_path)
    source.release()
    assert not staged_path.exists()


def test_read_adds_commit_time_when_available():
    noon = datetime(2025, 3, 1, 12)
    commit_times_df = make_df(
        [(lsn(2), noon)], "start_lsn binary, tran_end_time timestamp_ntz"
    )
    source = TableSource(
        "log", SourceSpec(columns=["k"]), lambda: make_df(LOG), lambda: commit_times_df
    )
    assert source.schema.names == ["k", "strlsn", "lsn_time"]
    assert as_multiset(source.read(through=lsn(2)).select("lsn_time")) == as_multiset(
        [(None,), (None,), (noon,)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_commit_time_join_avoids_skew_on_large_transaction(spark):
    def to_lsn(column):
        return F.unhex(F.lpad(F.hex(column), 20, "0")).alias("start_lsn")

    log_df = spark.range(0, 60_000, numPartitions=16).select(
        to_lsn(F.least("id", F.lit(30_000)))
    )
    commit_times_df = spark.range(30_001).select(
        to_lsn("id"), F.localtimestamp().alias("tran_end_time")
    )
    source = TableSource("log", SourceSpec(), lambda: log_df, lambda: commit_times_df)
    result_df = source.read(through=source.poll(None).last)
    assert result_df.agg(F.count("*"), F.count("lsn_time")).first() == (60_000, 60_000)
    assert largest_task_share(result_df) < 0.25


@pytest.mark.parametrize(
    ("offset_format", "data_type", "offsets"),
    [
        (LSN_OFFSETS, "binary", [lsn(127), lsn(128), lsn(2**80 - 1)]),
        (NUMBER_OFFSETS, "bigint", [-10, 9, 10]),
        (
            TIMESTAMP_OFFSETS,
            "timestamp_ntz",
            [datetime(2025, 3, 9, 2, 30, 0, n) for n in range(3)],
        ),
    ],
    ids=["lsn", "number", "timestamp"],
)
def test_offsets_compare_by_value_and_round_trip_as_text(
    offset_format, data_type, offsets
):
    df = make_df([(offset,) for offset in [*offsets, None]], f"at {data_type}")
    source = TableSource("rows", SourceSpec("at", offset_format), lambda: df)
    after = offset_format.from_text(offset_format.to_text(offsets[0]))
    assert source.poll(None).n_rows == 3
    assert as_multiset(source.read(after)) == as_multiset(
        (offset, offset_format.to_text(offset)) for offset in offsets[1:]
    )


def test_equal_shares_produces_balanced_batches(spark):
    source = TableSource(
        "rows", SourceSpec("id", NUMBER_OFFSETS), lambda: spark.range(100_000)
    )
    batch_ends = EqualShares(4)(source.poll(None))
    assert batch_ends == pytest.approx([25_000, 50_000, 75_000, 100_000], abs=6_000)
    assert batch_ends[-1] == 99_999
    assert len(EqualShares(4, max_rows=10_000)(source.poll(None))) == 10


def test_source_rejects_missing_offset_column():
    with pytest.raises(ValueError, match="no offset column id"):
        TableSource("log", SourceSpec("id"), lambda: make_df(LOG))
