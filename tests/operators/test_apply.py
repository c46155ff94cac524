import pytest

from rowtide import ApplyMode, ChangeLayout, apply_changes
from rowtide.layout import AFTER_UPDATE, BEFORE_UPDATE, DELETE, INSERT
from rowtide.operators.apply import apply_outcomes, delete_keys, upsert
from rowtide.operators.changes import (
    compact,
    conflate,
    filter_offset_range,
    flag_superseded_upserts,
)
from tests.support import (
    LAYOUT,
    as_multiset,
    collect_by_key,
    change,
    make_df,
    lsn,
    random_log,
    replay,
    make_table_df,
)

INITIAL_ROWS = {k: "loaded" for k in range(15, 40)}


def applied(log, initial_rows=None, mode=ApplyMode.ORDERED):
    return collect_by_key(
        apply_changes(make_table_df(initial_rows or {}), make_df(log), LAYOUT, mode)
    )


@pytest.mark.parametrize("seed", range(4))
def test_batch_apply_matches_sequential_replay(seed):
    log = random_log(seed)
    assert applied(log, INITIAL_ROWS) == replay(log, INITIAL_ROWS)


@pytest.mark.parametrize(
    ("log", "expected"),
    [
        pytest.param([], {1: "old"}, id="empty log"),
        pytest.param(
            [change(1, 1, BEFORE_UPDATE, 1, "x")], {1: "old"}, id="lone before-image"
        ),
        pytest.param([change(1, 1, 5, 1, "x")], {1: "old"}, id="unknown code"),
        pytest.param([change(1, 1, INSERT, None, "x")], {1: "old"}, id="null key"),
        pytest.param(
            [change(1, 1, AFTER_UPDATE, 1, None)], {1: None}, id="null overwrites"
        ),
        pytest.param(
            [change(1, 1, INSERT, 1, "new"), change(1, 1, DELETE, 1)],
            {1: "new"},
            id="insert beats delete at one position",
        ),
        pytest.param(
            [change(128, 1, INSERT, 1, "later"), change(127, 9, INSERT, 1, "earlier")],
            {1: "later"},
            id="offsets are unsigned and outrank sequence values",
        ),
    ],
)
def test_apply_changes_edge_cases(log, expected):
    assert applied(log, {1: "old"}) == expected


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (ApplyMode.ORDERED, {2: "reborn"}),
        (ApplyMode.DELETES_FIRST, {1: "short-lived", 2: "reborn"}),
        (ApplyMode.UPSERTS_FIRST, {}),
    ],
)
def test_apply_modes_differ_for_keys_both_deleted_and_upserted(mode, expected):
    log = [
        change(1, 1, INSERT, 1, "first"),
        change(1, 2, AFTER_UPDATE, 1, "short-lived"),
        change(2, 1, DELETE, 1),
        change(2, 2, DELETE, 2),
        change(3, 1, INSERT, 2, "reborn"),
    ]
    assert applied(log, {2: "old"}, mode) == expected


def test_upsert_and_delete_match_on_full_composite_key():
    schema = "a int, b int, v string"
    keys = ["a", "b"]
    target_df = make_df([(1, 1, "x"), (1, 2, "y")], schema)
    upserts_df = make_df([(1, 2, None), (2, 1, "z")], schema)
    assert as_multiset(upsert(target_df, upserts_df, keys)) == as_multiset(
        [(1, 1, "x"), (1, 2, None), (2, 1, "z")]
    )
    deletes_df = make_df(
        [(1, 2, "other"), (1, 2, "again"), (1, None, "x"), (9, 9, "x")], schema
    )
    assert as_multiset(delete_keys(target_df, deletes_df, keys)) == as_multiset(
        [(1, 1, "x")]
    )


def test_apply_outcomes_classifies_each_key():
    target_df = make_table_df({1: "a", 2: "a", 3: None, 4: "a"})
    log = [
        change(1, 2, DELETE, 2, "a"),
        change(1, 3, AFTER_UPDATE, 3, None),
        change(1, 4, AFTER_UPDATE, 4, "a "),
        change(1, 5, INSERT, 5, "a"),
        change(1, 6, DELETE, 6, "a"),
    ]
    outcomes = collect_by_key(
        apply_outcomes(target_df, make_df(log), LAYOUT), value="outcome"
    )
    expected = ["untouched", "deleted", "unchanged", "updated", "inserted", "no_effect"]
    assert outcomes == dict(enumerate(expected, 1))


def test_two_stage_conflation_matches_single_pass():
    log = random_log(seed=5)
    partials_df = conflate(make_df(log[:200]), LAYOUT).union(
        conflate(make_df(log[200:]), LAYOUT)
    )
    expected = replay(entry for entry in log if entry.op_code != DELETE)
    assert (
        collect_by_key(conflate(partials_df, LAYOUT))
        == collect_by_key(conflate(make_df(log), LAYOUT))
        == expected
    )


def test_upsert_is_superseded_only_by_strictly_later_delete():
    log = random_log(seed=6, n_keys=3)
    deletes = [entry for entry in log if entry.op_code == DELETE]
    expected = [
        (
            *entry,
            any(delete.k == entry.k and delete[:2] > entry[:2] for delete in deletes),
        )
        for entry in log
        if entry.op_code in (INSERT, AFTER_UPDATE) and entry.k is not None
    ]
    assert as_multiset(flag_superseded_upserts(make_df(log), LAYOUT)) == as_multiset(
        expected
    )


def test_log_compaction_preserves_final_state():
    log = random_log(seed=7)
    compacted = compact(make_df(log), LAYOUT, through=lsn(140)).collect()
    assert len(compacted) < len(log) / 4
    assert replay(compacted, INITIAL_ROWS) == replay(log, INITIAL_ROWS)


def test_adjacent_offset_ranges_have_no_overlaps_or_gaps():
    log = random_log(seed=8)
    offset_ranges = [(None, lsn(60)), (lsn(60), lsn(128)), (lsn(128), None)]
    batches = [
        filter_offset_range(make_df(log), LAYOUT.lsn, *bounds).collect()
        for bounds in offset_ranges
    ]
    assert as_multiset(row for batch in batches for row in batch) == as_multiset(log)


def test_layout_detects_sql_server_cdc_columns():
    log = random_log(seed=9)
    cdc_df = make_df(log).toDF("__$start_lsn", "__$seqval", "__$operation", "k", "v")
    layout = ChangeLayout.detect(cdc_df.columns, ["k"])
    assert layout.payload(cdc_df) == ["k", "v"]
    assert collect_by_key(apply_changes(make_table_df({}), cdc_df, layout)) == replay(
        log
    )


@pytest.mark.parametrize("keys", ["k", ()])
def test_layout_requires_nonempty_key_list(keys):
    with pytest.raises(ValueError, match="keys"):
        ChangeLayout(keys)
