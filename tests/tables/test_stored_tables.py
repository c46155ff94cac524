from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from rowtide.tables import Buckets, stored
from tests.support import (
    as_multiset,
    collect_by_key,
    make_df,
    explain_plan,
    spy_on,
    make_table_df,
)

DELETE_CONDITION = "v <=> 'gone'"


@pytest.fixture
def table(warehouse):
    return warehouse.keyed_table("rows").create(
        make_table_df({1: "a", 2: "b"}), ["k"], offset="0"
    )


def test_put_upserts_full_rows_and_delete_matches_on_key(table):
    table.put(make_table_df({2: None, 3: "c"}), offset="1")
    table.delete(make_df([(1,), (1,), (9,), (None,)], "k bigint"))
    assert (collect_by_key(table.read()), table.offset) == ({2: None, 3: "c"}, "1")


def test_table_names_are_case_insensitive(table, warehouse):
    assert warehouse.keyed_table("ROWS").manifest == table.manifest
    with pytest.raises(FileNotFoundError):
        warehouse.keyed_table("other").read()


def test_reader_keeps_snapshot_after_rewrite(table):
    snapshot_df = table.read()
    table.rewrite(make_table_df({5: "e"}))
    assert (collect_by_key(snapshot_df), collect_by_key(table.read())) == (
        {1: "a", 2: "b"},
        {5: "e"},
    )


def test_failed_write_leaves_rows_and_offset_unchanged(table):
    failing_df = make_table_df({1: "x"}).withColumn(
        "v", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        table.put(failing_df, offset="1")
    with pytest.raises(ValueError, match="lack these columns: v"):
        table.put(failing_df.drop("v"), offset="1")
    assert (collect_by_key(table.read()), table.offset) == ({1: "a", 2: "b"}, "0")


@pytest.mark.parametrize("buckets", [None, Buckets("k", 3)], ids=["plain", "bucketed"])
@pytest.mark.parametrize("n_loaded", [3, 30_000], ids=["small load", "large load"])
def test_auto_compaction_preserves_rows_and_limits_parts(
    monkeypatch, warehouse, n_loaded, buckets
):
    monkeypatch.setattr(stored, "PARTS_PER_MERGE", 3)
    expected = {k: f"loaded {k * k}" for k in range(n_loaded)}
    table = warehouse.keyed_table("rows").create(
        make_table_df(expected), ["k"], buckets=buckets
    )
    for batch in (
        {0: "gone", 1: "x"},
        {1: "gone", -1: "x"},
        {2: None},
        {1: "back", -1: "gone"},
    ):
        table.merge(make_table_df(batch), F.expr(DELETE_CONDITION))
        expected = {k: v for k, v in (expected | batch).items() if v != "gone"}
    assert len(table.manifest.parts) <= 3
    assert collect_by_key(table.read()) == expected


def test_compaction_scans_once_and_keeps_latest_row_per_key(warehouse):
    table = warehouse.keyed_table("parts")
    table.create(make_table_df({0: "loaded"}), ["k"], buckets=Buckets("k", 3))
    for n in range(1, 5):
        table.merge(
            make_table_df({0: f"v{n}", n: "new", n + 1: "gone"}),
            F.expr(DELETE_CONDITION),
        )
    with spy_on(DataFrameReader, "parquet") as read_spy:
        table.compact()
    assert read_spy.call_count == 1
    assert collect_by_key(table.read()) == {
        0: "v4",
        **dict.fromkeys(range(1, 5), "new"),
    }


def test_small_batch_does_not_rewrite_or_shuffle_large_table(spark, warehouse):
    df = spark.range(50_000).select(F.col("id").alias("k"), F.xxhash64("id").alias("v"))
    table = warehouse.keyed_table("rows").create(df, ["k"], buckets=Buckets("k", 4))
    (initial_part,) = table.manifest.parts
    table.put(df.filter("k = 7"))
    assert table.manifest.parts[0] == initial_part
    assert "BroadcastHashJoin LeftAnti" in explain_plan(table.read())
    assert all("/bucket_no=" in path for path in table.read().inputFiles())
    table.compact()
    assert len(table.manifest.parts) == 1


def test_lookup_prunes_buckets_and_includes_latest_batch(warehouse):
    table = warehouse.keyed_table("rows")
    table.create(
        make_table_df(dict.fromkeys(range(20), "old")), ["k"], buckets=Buckets("k", 4)
    )
    table.put(make_table_df({7: "new"}))
    assert table.lookup(k=7).collect() == [(7, "new")]
    assert table.lookup(k=7, v="old").collect() == []
    assert "PartitionFilters: [isnotnull(bucket_no" in explain_plan(table.lookup(k=7))


def test_bucket_column_must_be_part_of_key(warehouse):
    with pytest.raises(ValueError, match="bucket column"):
        warehouse.keyed_table("rows").create(
            make_table_df({}), ["k"], buckets=Buckets("v")
        )


def test_stale_version_does_not_overwrite_rows_or_undo_deletes(warehouse):
    schema = "k bigint, v string, version int"
    table = warehouse.keyed_table("rows")
    table.create(
        make_df([(1, "a", None), (2, "b", None)], schema), ["k"], version_by=["version"]
    )
    table.merge(
        make_df([(1, "new", 5), (2, "gone", 5)], schema), F.expr(DELETE_CONDITION)
    )
    table.compact()
    table.put(make_df([(1, "late", 4), (2, "late", 4), (3, "late", 4)], schema))
    assert collect_by_key(table.read()) == {1: "new", 3: "late"}


def test_compacted_parts_are_deleted_only_by_run_that_wrote_them(
    monkeypatch, table, warehouse
):
    monkeypatch.setattr(stored, "GRACE_SECONDS", 0)
    (initial_part,) = table.manifest.parts
    reopened_table = warehouse.keyed_table("rows")
    reopened_table.put(make_table_df({3: "c"}))
    reopened_table.compact()
    assert [Path(folder).name for folder in reopened_table.unused_folders()] == [
        initial_part.name
    ]
    assert collect_by_key(table.read()) == {1: "a", 2: "b", 3: "c"}


def test_totals_sum_by_key_and_drop_fully_retracted_keys(warehouse):
    schema = "k string, n bigint, amount bigint"
    totals = warehouse.totals_table("totals")
    totals.create(make_df([("a", 1, 5), ("a", 1, -5), ("b", 1, 7)], schema), ["k"])
    totals.append(make_df([(None, 1, 2), (None, 1, 3)], schema))
    totals.append(totals.negated(make_df([("b", 1, 7)], schema)))
    assert as_multiset(totals.read()) == as_multiset([("a", 2, 0), (None, 2, 5)])
