"""Tests for the history and audit operators, using a small change log with two keys."""

from datetime import datetime

import pytest

from rowtide.layout import AFTER_UPDATE, BEFORE_UPDATE, DELETE, INSERT
from rowtide.operators import audit, history, updates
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

INITIAL_ROWS = {1: "loaded"}
CHANGE_LOG = [
    change(1, 1, BEFORE_UPDATE, 1, "loaded"),
    change(1, 1, AFTER_UPDATE, 1, "edited"),
    *[change(2, 1, DELETE, 1, "edited without a trace")] * 3,
    *[change(3, 1, AFTER_UPDATE, 2, "never inserted")] * 2,
    change(4, 1, INSERT, 1, "reborn"),
]


def at(hour: int) -> datetime:
    return datetime(2025, 3, 1, hour)


@pytest.fixture
def times():
    entries = [(lsn(1), at(9)), (lsn(2), at(12)), (lsn(3), None), (lsn(4), at(11))]
    return make_df(entries, "start_lsn binary, tran_end_time timestamp_ntz")


def test_row_version_is_valid_until_next_change_to_key(times):
    assert as_multiset(
        history.row_versions(
            make_df(CHANGE_LOG), make_table_df(INITIAL_ROWS), times, LAYOUT
        )
    ) == as_multiset(
        [
            (1, "loaded", 1, None, lsn_text(1), "upsert", None, at(9)),
            (1, "edited", 2, lsn_text(1), lsn_text(2), "delete", at(9), at(12)),
            (1, "reborn", 3, lsn_text(4), None, None, at(11), None),
            (2, "never inserted", 1, lsn_text(3), None, None, None, None),
        ]
    )


def test_current_versions_match_sequential_replay(times):
    log = random_log(seed=1)
    versions_df = history.row_versions(
        make_df(log), make_table_df(INITIAL_ROWS), times, LAYOUT
    )
    assert collect_by_key(versions_df.filter("to_lsn IS NULL")) == replay(
        log, INITIAL_ROWS
    )


def test_offset_at_returns_max_offset_committed_as_of_timestamp(times):
    assert [history.offset_at(times, at(hour)) for hour in (8, 9, 11)] == [
        None,
        lsn(1),
        lsn(4),
    ]


@pytest.mark.parametrize(
    ("back_to", "expected"),
    [
        (0, [(1, "loaded", "restore", lsn_text(1)), (2, None, "unknown", lsn_text(3))]),
        (3, [(1, None, "remove", lsn_text(4))]),
        (4, []),
    ],
)
def test_rollback_uses_first_change_per_key_after_offset(back_to, expected):
    assert as_multiset(
        history.plan_rollback(make_df(CHANGE_LOG), LAYOUT, lsn(back_to))
    ) == as_multiset(expected)


def test_update_of_missing_key_is_flagged_as_anomaly():
    anomalies_df = audit.find_change_anomalies(
        make_df(CHANGE_LOG), make_table_df(INITIAL_ROWS), LAYOUT
    )
    assert collect_by_key(anomalies_df, value="anomaly") == {2: "update_on_absent"}


def test_unlogged_update_causes_before_image_conflict():
    conflicts_df = audit.find_before_image_conflicts(
        make_df(CHANGE_LOG), make_table_df(INITIAL_ROWS), LAYOUT
    )
    assert conflicts_df.collect() == [(lsn_text(2), lsn_text(1), DELETE, 1, "v")]


def test_consecutive_redelivered_transactions_form_one_run():
    runs_df = audit.find_redelivered_runs(make_df(CHANGE_LOG), LAYOUT)
    assert runs_df.collect() == [(lsn_text(2), lsn_text(3), 2, 3, 3)]


def test_out_of_order_commit_timestamp_is_flagged_as_backdated(times):
    assert audit.find_backdated_commits(times).collect() == [
        (lsn_text(4), at(11), at(12), 3600 * 10**6)
    ]


def test_changed_cells_requires_paired_before_and_after_images():
    log_df = make_df(CHANGE_LOG).selectExpr("*", "CAST(NULL AS binary) AS update_mask")
    cells_df = updates.changed_cells(log_df, LAYOUT)
    assert cells_df.collect() == [
        (lsn_text(1), lsn_text(1), "v", 1, "loaded", "edited")
    ]
