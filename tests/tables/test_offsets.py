from functools import partial

import pytest
from pyspark.sql import functions as F

from rowtide.session import run_concurrently
from rowtide.tables import OffsetTable
from rowtide.tables.journal import RETAINED_VERSIONS, Journal
from rowtide.tables.offsets import SCHEMA
from tests.support import as_multiset, make_df

INITIAL_OFFSETS = [
    ("app", "log", "1"),
    ("APP", "log", "malformed"),
    ("idle", "log", None),
]


@pytest.fixture
def offsets(warehouse):
    warehouse.offsets.commit_all(make_df(INITIAL_OFFSETS, SCHEMA))
    return warehouse.offsets


def test_commit_upserts_by_case_sensitive_app_and_table(offsets):
    offsets.commit("app", "log", "2")
    offsets.commit("app", "other", "3")
    assert [offsets.get(app, "log") for app in ("app", "APP", "App")] == [
        "2",
        "malformed",
        None,
    ]
    assert as_multiset(offsets.read()) == as_multiset(
        [("app", "log", "2"), ("app", "other", "3"), *INITIAL_OFFSETS[1:]]
    )


def test_clear_removes_only_matching_offset(offsets):
    offsets.clear("app", "log")
    assert offsets.get("app", "log") is None
    assert as_multiset(offsets.read()) == as_multiset(INITIAL_OFFSETS[1:])


def test_failed_commit_raises_and_leaves_offsets_unchanged(offsets):
    error_expr = F.raise_error(F.lit("disk full")).cast("string")
    with pytest.raises(Exception, match="disk full"):
        offsets.commit_all(
            make_df(INITIAL_OFFSETS, SCHEMA).withColumn("last_offset", error_expr)
        )
    assert as_multiset(offsets.read()) == as_multiset(INITIAL_OFFSETS)


def test_concurrent_writers_do_not_lose_commits(spark, tmp_path):
    def commit_offsets(app_name):
        offset_table = OffsetTable(spark, str(tmp_path))
        for table_name in "xyz":
            offset_table.commit(app_name, table_name, "1")

    run_concurrently(spark, [partial(commit_offsets, app_name) for app_name in "abcd"])
    assert OffsetTable(spark, str(tmp_path)).read().count() == 12


def test_journal_expires_only_its_own_old_versions(spark, tmp_path):
    Journal(spark, str(tmp_path)).update(lambda _: {"n": 0})
    journal = Journal(spark, str(tmp_path))
    for _ in range(RETAINED_VERSIONS + 5):
        journal.update(lambda document: {"n": document["n"] + 1})
    versions = sorted(int(path.stem) for path in tmp_path.glob("*.json"))
    assert journal.read() == {"n": RETAINED_VERSIONS + 5}
    assert versions == [1, *range(7, RETAINED_VERSIONS + 7)]
